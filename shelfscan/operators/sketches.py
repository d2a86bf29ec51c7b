"""Approximate aggregates over the large raw exports.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
approximate percentile (a Greenwald-Khanna style summary); both merge
map-side, so each run's answer costs one pass and a sketch-sized shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.clean import as_run

RUN = "scrapy_time"


def approx_distinct_products(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per run: exact row count and estimated distinct products and styles."""
    return as_run(raw).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("product_id", relative_sd).cast("double").alias("products"),
        F.approx_count_distinct("style_id", relative_sd).cast("double").alias("styles"),
    )


def approx_price_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: number of parsed prices and approximate quartiles and 90th percentile."""
    priced = as_run(raw).select(RUN, S.parse_price("product_price").alias("price")).where(
        F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return priced.groupBy(RUN).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        RUN, "n", *[F.get("q", i).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def heavy_hitter_colors(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Colours carried by at least ``share`` of the raw lines that have a colour, with their counts.

    The counts combine map-side, so one scan of the table and a shuffle of one
    row per colour and partition give exact counts; N is the sum of those counts.
    """
    counts = raw.where(F.col("color").isNotNull()).groupBy("color").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * F.lit(share)).select(
        "color", F.col("rows").cast("double").alias("rows"))


# --- stored summaries of runs ------------------------------------------------------

#: Sketches of 2^14 registers: at most some 16 kB a run, with a standard error of 0.8%.
SKETCH_BITS = 14
RUN_SKETCHES = "run_id bigint, month date, products binary"


def run_sketches(history: DataFrame) -> DataFrame:
    """One summary per run: its month and a sketch of its distinct products, of bounded size."""
    runs = history.where(F.col(RUN).isNotNull()).groupBy(S.run_id(RUN).alias("run_id"))
    return runs.agg(F.min(F.trunc(RUN, "month")).alias("month"), F.hll_sketch_agg("product_id", SKETCH_BITS).alias("products"))


def products_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct products of every period of whole months that begins and ends with a run, from stored summaries alone."""
    months = [r.month for r in summaries.select("month").distinct().collect()]  # values of the run calendar
    every = F.array(*map(F.lit, months)).cast("array<date>")
    covering = (summaries.withColumn("from_month", F.explode(F.filter(every, lambda m: m <= F.col("month"))))
                .withColumn("to_month", F.explode(F.filter(every, lambda m: m >= F.col("month")))))
    periods = covering.groupBy("from_month", "to_month").agg(
        F.count(F.lit(1)).alias("runs"), F.hll_union_agg("products").alias("all"), F.min("month").alias("first"), F.max("month").alias("last"))
    return periods.select("from_month", "to_month", "runs", F.hll_sketch_estimate("all").cast("double").alias("products"))
