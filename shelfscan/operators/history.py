"""Operators over the stored catalogue history.

"Latest" picks one row per product: among the product's rows of its latest run,
the lowest price (nulls last), then fit, colour, name, size number and size
model ascending with nulls last. It is computed with aggregations (max run per
product, then ``min_by`` over an ordering key) rather than a window, so a
product with very many rows never lands whole in one task: both steps combine
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.functions import scalars as S

RUN = "scrapy_time"
ATTRIBUTES = ["style_id", "color_id", "product_name", "color", "fit", "product_price",
              "size_number", "size_model", "cotton", "polyester", "spandex", "elasterell"]
PICK_ORDER = ["product_price", "fit", "color", "product_name", "size_number", "size_model"]


def typed_history(stored: DataFrame) -> DataFrame:
    """Stored history rows in the typed layout: integer percentages, the run as a timestamp."""
    return stored.select(
        "product_id", "style_id", "color_id", "product_name", "color", "fit",
        F.col("product_price").cast("double").alias("product_price"),
        "size_number", "size_model",
        *[F.col(m).cast("int").alias(m) for m in schemas.MATERIALS],
        S.run_time(F.col(RUN).cast("string")).alias(RUN) if stored.schema[RUN].dataType == schemas.S
        else F.col(RUN),
    )


def nulls_last_key(columns: list[str]) -> Column:
    """An ascending ordering key that puts nulls after values, column by column."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def pick_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls last), all remaining columns breaking ties."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    key = nulls_last_key(order + rest)
    payload = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.min_by(payload, key).alias("r")).select(*keys, "r.*")


def keep_last(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key set: the last by ``order`` (ascending, nulls first), all other columns breaking ties.

    An aggregation (``max_by``) rather than a window, so it combines map-side.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    key = F.struct(*[F.col(c) for c in order + rest])
    payload = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(payload, key).alias("r")).select(*keys, "r.*")


def latest_rows(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All rows of each product's latest run."""
    keys = keys or ["product_id"]
    latest = history.groupBy(*keys).agg(F.max(RUN).alias(RUN))
    return history.join(latest, keys + [RUN], "left_semi")


def latest_products(history: DataFrame) -> DataFrame:
    """Each product's most recent row (typed history in, 14 columns out)."""
    picked = pick_rows(latest_rows(history), ["product_id"], PICK_ORDER)
    return picked.select(*schemas.HISTORY_COLUMNS)


def catalog_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """The catalogue as it stood at ``as_of``: each product's latest row at or before it."""
    return latest_products(history.where(F.col(RUN) <= as_of))


def run_products(history: DataFrame) -> DataFrame:
    """Distinct (run, product) pairs."""
    return history.where(F.col("product_id").isNotNull()).select(RUN, "product_id").distinct()


def run_prices(history: DataFrame) -> DataFrame:
    """A product's price in a run: its lowest non-null price there."""
    return (history.where(F.col("product_price").isNotNull())
            .groupBy("product_id", RUN).agg(F.min("product_price").alias("price")))


def history_dedup(stored: DataFrame) -> DataFrame:
    """Stored rows with exact whole-row duplicates removed (text compared as stored)."""
    return stored.distinct()


# Validation rules, in the order they are checked.
VALIDATION_RULES = ("bad_product_id", "bad_style_id", "bad_color_id", "bad_time", "no_price", "bad_percent")


def validation_reason(stored: DataFrame) -> Column:
    """The first rule a stored history row fails, or null when it passes."""
    pid = F.col("product_id")
    bad_percent = F.lit(False)
    for m in schemas.MATERIALS:
        bad_percent = bad_percent | ~F.coalesce(F.col(m).between(0, 100), F.lit(False))
    return (
        F.when(~F.coalesce(pid.rlike(r"^[0-9]{10}\z"), F.lit(False)), "bad_product_id")
        .when(~F.coalesce(F.col("style_id") == F.left(pid, F.lit(7)), F.lit(False)), "bad_style_id")
        .when(~F.coalesce(F.col("color_id") == F.right(pid, F.lit(3)), F.lit(False)), "bad_color_id")
        .when(S.run_time(RUN).isNull(), "bad_time")
        .when(~F.coalesce(F.col("product_price") > 0, F.lit(False)), "no_price")
        .when(bad_percent, "bad_percent")
    )


def history_validation(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (passing rows, failing rows with their reason)."""
    checked = stored.withColumn("reason", validation_reason(stored))
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull())
    return passing, failing


def history_bloat_check(history: DataFrame) -> DataFrame:
    """Runs holding whole-row repeats: rows, distinct rows, repeats, and whether the run was loaded whole twice."""
    counted = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_run = counted.groupBy(RUN).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("copies").alias("lo"),
        F.max("copies").alias("hi"),
    )
    return per_run.where(F.col("rows") > F.col("distinct_rows")).select(
        RUN, F.col("rows").cast("bigint").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
        ((F.col("lo") == F.col("hi")) & (F.col("lo") >= 2)).alias("full_copy"),
    )


def multi_row_products(history: DataFrame) -> DataFrame:
    """Products with several distinct rows in one run, and the columns that differ between them."""
    distinct = history.distinct()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ATTRIBUTES:
        # More than one value (a null counts as one): two different values, or a null beside a value.
        # Plain min/max/count combine map-side; no distinct-count expansion is needed.
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"), F.count(c).alias(f"n_{c}")]
    grouped = distinct.groupBy(RUN, "product_id").agg(*aggs).where(F.col("rows") >= 2)

    def varies(c):
        return (F.col(f"lo_{c}") != F.col(f"hi_{c}")) | ((F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("rows")))

    differing = F.array_compact(F.array(*[F.when(varies(c), F.lit(c)) for c in ATTRIBUTES]))
    return grouped.select(RUN, "product_id", "rows", F.array_sort(differing).alias("differing"))


def current_catalog(history: DataFrame) -> DataFrame:
    """Current state per product: latest attributes, first and last sighting, runs seen, active."""
    latest = latest_products(history)
    seen = run_products(history).groupBy("product_id").agg(
        F.min(RUN).alias("first_seen"), F.max(RUN).alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("runs_seen"))
    newest = history.agg(F.max(RUN)).scalar()
    return (
        latest.join(seen, ["product_id"])
        .select("product_id", "style_id", "color_id", "product_name", "color", "fit", "product_price",
                "first_seen", "last_seen", "runs_seen", (F.col("last_seen") == newest).alias("active"))
    )


def run_state(run_rows: DataFrame) -> DataFrame:
    """Current-state rows of one run's typed history rows: its pick per product, seen once."""
    picked = pick_rows(run_rows, ["product_id"], PICK_ORDER)
    return picked.select("product_id", "style_id", "color_id", "product_name", "color", "fit", "product_price",
                         F.col(RUN).alias("first_seen"), F.col(RUN).alias("last_seen"),
                         F.lit(1).alias("runs_seen"))


def merge_run(current: DataFrame | None, run_rows: DataFrame, single_run: bool = False) -> DataFrame:
    """Upsert typed history rows (one run, or several) into a current-state table.

    New products are inserted; known ones take the run's attributes when the run
    is newer than their last sighting, extend their sighting range and count the
    run once. The result has no ``active`` flag; ``with_active`` adds it.
    """
    incoming = run_state(run_rows) if single_run else current_catalog(run_rows).drop("active")
    if current is None:
        merged = incoming
    else:
        a, b = current.drop("active").alias("a"), incoming.alias("b")
        newer = F.col("b.last_seen") >= F.coalesce(F.col("a.last_seen"), F.col("b.last_seen"))
        attr = ["style_id", "color_id", "product_name", "color", "fit", "product_price"]
        joined = a.join(b, F.col("a.product_id") == F.col("b.product_id"), "full")
        both = F.col("a.product_id").isNotNull() & F.col("b.product_id").isNotNull()
        only_b = F.col("a.product_id").isNull()

        def pick(c):
            return F.when(only_b | (both & newer), F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)

        merged = joined.select(
            F.coalesce("a.product_id", "b.product_id").alias("product_id"),
            *[pick(c) for c in attr],
            F.least("a.first_seen", "b.first_seen").alias("first_seen"),
            F.greatest("a.last_seen", "b.last_seen").alias("last_seen"),
            (F.coalesce("a.runs_seen", F.lit(0)) + F.coalesce("b.runs_seen", F.lit(0))).cast("int").alias("runs_seen"),
        )
    return merged


def with_active(state: DataFrame) -> DataFrame:
    """Mark the products seen in the newest run of a current-state table."""
    newest = state.agg(F.max("last_seen")).scalar()
    return state.withColumn("active", F.col("last_seen") == newest)
