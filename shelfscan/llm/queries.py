"""The text operators applied to whole tables of documents.

Each function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.collocations import collocations
from shelfscan.llm.dartminhash import near_duplicates
from shelfscan.llm.disclosure import KINDS, TERM, find_disclosures
from shelfscan.llm.language import fit_languages, label_languages
from shelfscan.llm.lattice import score_documents
from shelfscan.llm.leakage import benchmark_leaks
from shelfscan.llm.licences import find_licences
from shelfscan.llm.mixing import mix_sources
from shelfscan.llm.packing import pack_documents
from shelfscan.llm.quality import fit_quality, score_quality

#: Documents at least this likely to be good are kept.
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """A stable part of the documents, from 0 to ``parts - 1``, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def subword_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learned from four fifths of them."""
    scores = score_documents(table(spark, folder, "documents"), fold(5) != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs, fold(4) != 2)
    return label_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, also with other numbers, names or units."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mix_sources(table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents show."""
    return find_licences(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, or words that disclose it."""
    found = find_disclosures(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["rank"] != KINDS.index(TERM))
    return found.select("doc_id", *(number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"), fold(5) != 0)
    return score_quality(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"), "passage")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The training sequences that documents are cut into, with a checksum of their tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = pack_documents(table(spark, folder, "documents"), tokenizer_file, end=2)
    return sequences.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand out most."""
    return collocations(table(spark, folder, "documents"))
