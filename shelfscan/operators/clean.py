"""Cleaning raw variant lines into typed catalogue rows, and audits of the raw values.

Clean rows are whole-row distinct over the 14 history columns, and each
material is the product's maximum within its run. Because the materials are a
function of (run, product_id), grouping by the other eleven columns and then
spreading the per-product maximum gives exactly the distinct rows. The grouping
combines map-side, so the many exact repeats of raw exports (and the rows of a
best-selling product) collapse before anything is shuffled; the per-product
window then runs over that small distinct set only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.profile import DEFAULT, SiteProfile

RUN = "scrapy_time"
KEY_COLUMNS = ["product_id", "style_id", "color_id", "product_name", "color", "fit",
               "product_price", "size_number", "size_model", RUN]


def as_run(df: DataFrame) -> DataFrame:
    """scrapy_time as a run timestamp, whether it arrives as text or already typed."""
    if isinstance(df.schema[RUN].dataType, T.StringType):
        return df.withColumn(RUN, S.run_time(RUN))
    return df


def typed_lines(raw: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Raw lines with a product id, their scalar fields cleaned and materials read."""
    raw = as_run(raw).where(F.col("product_id").isNotNull())
    materials = S.material_columns("composition", profile)
    return raw.select(
        "product_id", "style_id", "color_id",
        S.name_slug("product_name").alias("product_name"),
        S.attribute_slug("color").alias("color"),
        S.attribute_slug("fit").alias("fit"),
        S.parse_price("product_price").alias("product_price"),
        S.size_number("size", profile).alias("size_number"),
        S.size_model("size", profile).alias("size_model"),
        *[c.alias(name) for name, c in materials.items()],
        RUN,
    )


def clean_catalog(raw: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Typed, distinct catalogue rows (the 14 history columns) from raw variant lines."""
    mats = profile.material_columns
    grouped = typed_lines(raw, profile).groupBy(*KEY_COLUMNS).agg(*[F.max(m).alias(m) for m in mats])
    per_product = Window.partitionBy(RUN, "product_id")
    return grouped.select(
        *KEY_COLUMNS[:-1],
        *[F.max(m).over(per_product).alias(m) for m in mats],
        RUN,
    )


def material_max(raw: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run and product, each tracked material's highest percentage over its raw lines."""
    lines = typed_lines(raw, profile)
    return lines.groupBy(RUN, "product_id").agg(*[F.max(m).alias(m) for m in profile.material_columns])


def material_percentages(raw: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per distinct composition text: how many raw rows carry it and its tracked percentages."""
    counted = raw.where(F.col("composition").isNotNull()).groupBy("composition").agg(
        F.count(F.lit(1)).alias("rows"))
    mats = S.material_columns("composition", profile)
    return counted.select("composition", "rows", *[c.alias(n) for n, c in mats.items()])


def composition_audit(raw: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """How much of each composition text the material rules capture.

    stated: the sum of every number directly followed by '%'; captured: the sum of
    the tracked percentages; missed: the difference.
    """
    per_text = material_percentages(raw, profile)
    numbers = F.regexp_extract_all("composition", F.lit(r"(\d+(?:\.\d+)?)%"), 1)
    stated = F.aggregate(numbers, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    captured = sum((F.col(m) for m in profile.material_columns), F.lit(0))
    return per_text.select(
        "composition", "rows", stated.alias("stated"), captured.cast("int").alias("captured"),
    ).withColumn("missed", F.col("stated") - F.col("captured"))


def price_token_audit(raw: DataFrame) -> DataFrame:
    """Per distinct raw price token (null included): rows, the parsed price and whether it parsed."""
    counted = raw.groupBy("product_price").agg(F.count(F.lit(1)).alias("rows"))
    price = S.parse_price("product_price")
    return counted.select("product_price", "rows", price.alias("price"), price.isNotNull().alias("ok"))


def run_metrics(raw: DataFrame, clean: DataFrame | None = None, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run: raw rows and columns, distinct products (null counts once), clean rows and columns."""
    typed = as_run(raw)
    clean = clean if clean is not None else clean_catalog(typed, profile)
    before = typed.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        (F.count_distinct("product_id")
         + F.max(F.col("product_id").isNull().cast("int"))).alias("raw_products"),
    )
    after = clean.groupBy(RUN).agg(F.count(F.lit(1)).alias("clean_rows"))
    return before.join(after, [RUN], "left").select(
        RUN, "raw_rows", F.lit(len(schemas.RAW_COLUMNS)).alias("raw_columns"),
        F.col("raw_products").cast("bigint").alias("raw_products"),
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.lit(len(schemas.HISTORY_COLUMNS)).alias("clean_columns"),
    )
