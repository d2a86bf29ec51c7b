"""Mixing sources to target weights, to the exact word.

Every document gets a random key from a hash of its id, which orders its source.
Sizes are summed along that order, and each source is cut where its budget is
used up; a source whose budget exceeds its size repeats for whole epochs first.

No source passes through one task: the keys fall evenly into fixed ranges, sums
per (source, range) give every range its offset, and only within a range are
documents sorted. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import stage

#: The random key's first bits number 4096 ranges per source; only within one are documents sorted.
RANGE_BITS = 12
WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MOST_EPOCHS = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.filter(F.split(plain, " "), lambda word: word != "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    Sources by name, null last, take the ``weights`` in turn. Together they get
    ``share`` times all sizes. No target exceeds ``most_epochs`` times its source;
    what is above goes to the others by weight. The level that a unit of weight
    gets follows from the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"),
                           (F.col("source_size") * most_epochs).alias("most"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return (weighed.withColumn("level", rest / weight_left)
            .select("source", "source_size", F.coalesce(F.least("most", level * F.col("weight")), "most").alias("target")))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS,
                seed: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts words, ``target`` is the source's budget and ``taken`` the words
    that the mix takes from this document, repeats included: full epochs, then the
    words up to the budget. Sums of ``taken`` meet each target to the word. The same
    table gives the same mix. A null source is a source; null and empty texts have
    size 0; documents without an id are ordered by their size, and equal rows count
    each for themselves.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col("size"))
    sized = stage(docs.select(F.col(doc_id), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
                  .select(F.col(doc_id).alias("id"), "source", "size", key.alias("key"),
                          F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int").alias("range")), "sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    order = Window.partitionBy("source", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0)))
    same = lambda a, b, *more: [a["source"].eqNullSafe(b["source"]), *(a[c] == b[c] for c in more)]
    placed = placed.join(offsets, same(placed, offsets, "range")).select(placed["*"], "offset")
    placed = placed.join(targets, same(placed, targets)).select(placed["*"], "source_size", "target")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    left = budget - epochs * F.col("source_size") - F.col("offset") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select(F.col("id").alias(doc_id), "source", "size", "source_size", "target", taken.alias("taken"))
