"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a table; the next one reads it
back from Parquet. All but the last return the columns of ``documents``. What is to
be dropped or changed is staged first: its size is then known, and while it is small
Spark broadcasts it instead of shuffling the texts. Rows are told apart by id and text,
so documents without an id, or with the id of another one, are handled like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.dartminhash import near_duplicates
from shelfscan.llm.disclosure import find_disclosures, sanitised
from shelfscan.llm.leakage import benchmark_leaks
from shelfscan.llm.mixing import mix_sources
from shelfscan.llm.quality import fit_quality, keep_good
from shelfscan.llm.queries import GOOD, table
from shelfscan.session import stage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, table(spark, folder, "labels")), GOOD)


def row_key() -> Column:
    """What tells rows apart, also those without an id or with the id of another text. Equal texts with one id share it."""
    return F.xxhash64("doc_id", "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies: that with the smallest id. Of equal rows one stays."""
    classes = near_duplicates(docs.select(row_key().alias("key"), "text"), "key").where("copies > 1 or links > 0")
    members = stage(classes.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("rows")), "members")
    ids = docs.select(row_key().alias("key"), F.col("doc_id").isNull().alias("missing"), "doc_id").join(members, ["key"])
    first = ids.groupBy("class_id").agg(F.min(F.struct("missing", "doc_id", "key")).getField("key").alias("first"))
    dropped = stage(members.join(first, ["class_id"]).where("key <> first").select("key"), "dropped-copies")
    repeated = stage(members.where("rows > 1").select("key").join(dropped, ["key"], "left_anti"), "repeated-rows")
    kept = docs.withColumn("key", row_key()).join(dropped, ["key"], "left_anti")
    once = kept.join(repeated, ["key"], "left_semi").dropDuplicates(["key"])
    return kept.join(repeated, ["key"], "left_anti").unionByName(once).select(*docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs.select(row_key().alias("key"), "text"), table(spark, folder, "benchmark"), "key").select("key").distinct()
    return docs.withColumn("key", row_key()).join(stage(leaks, "leaks"), ["key"], "left_anti").select(*docs.columns)


def sanitised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind in brackets."""
    found = (find_disclosures(docs.select(row_key().alias("key"), "text"), "key").where("size(spans) > 0")
             .select("key", F.transform("spans", lambda s: F.struct(s["start"], s["rank"], s["end"])).alias("_spans"))
             .dropDuplicates(["key"]))
    text = F.when(F.col("_spans").isNotNull(), sanitised(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    clean = docs.withColumn("key", row_key()).join(stage(found, "spans"), ["key"], "left").withColumn("text", text)
    changed = F.when(F.col("_spans").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, by target weights of the sources."""
    return mix_sources(docs)


STAGES = [("quality", good_documents), ("near_duplicates", distinct_documents), ("decontamination", unleaked_documents),
          ("personal_data", sanitised_documents), ("mixing", mixed_documents)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus-{name}")
    return docs
