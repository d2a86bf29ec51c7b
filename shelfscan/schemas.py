"""Explicit schemas at every table boundary; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PAGE_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("scrapy_time", S),
    T.StructField("url", S),
    T.StructField("html", S),
])

CRAWL_RUNS = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("scrapy_time", S),
    T.StructField("listing_url", S),
    T.StructField("finished_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [
    "fit", "composition", "product_id", "product_safety", "size", "style_id",
    "color_id", "product_name", "product_price", "color", "scrapy_time",
]
RAW = T.StructType([T.StructField(c, S) for c in RAW_COLUMNS])

# Raw lines of all sources together: exported earlier, or collected from pages.
RAW_ARCHIVE = T.StructType([T.StructField(c, S) for c in ["source", "seed_id", *RAW_COLUMNS[:-1]]]
                           + [T.StructField("scrapy_time", T.TimestampNTZType())])

HISTORY_COLUMNS = [
    "product_id", "style_id", "color_id", "product_name", "color", "fit",
    "product_price", "size_number", "size_model", "cotton", "polyester",
    "spandex", "elasterell", "scrapy_time",
]
MATERIALS = ["cotton", "polyester", "spandex", "elasterell"]

# The stored history of the earlier database, as it was written.
STORED_HISTORY = T.StructType(
    [T.StructField(c, S) for c in ["product_id", "style_id", "color_id", "product_name", "color", "fit"]]
    + [T.StructField("product_price", T.DoubleType())]
    + [T.StructField(c, S) for c in ["size_number", "size_model"]]
    + [T.StructField(c, T.DoubleType()) for c in MATERIALS]
    + [T.StructField("scrapy_time", S)]
)

# A clean catalogue row, as the history keeps it.
CLEAN = T.StructType(
    [T.StructField(c, S) for c in ["product_id", "style_id", "color_id", "product_name", "color", "fit"]]
    + [T.StructField("product_price", T.DoubleType())]
    + [T.StructField(c, S) for c in ["size_number", "size_model"]]
    + [T.StructField(c, T.IntegerType()) for c in MATERIALS]
    + [T.StructField("scrapy_time", T.TimestampNTZType())]
)

HISTORY = T.StructType(CLEAN.fields + [T.StructField("run_id", T.LongType())])

REJECTS = T.StructType([
    T.StructField("scrapy_time", T.TimestampNTZType()),
    T.StructField("url", S),
    T.StructField("reason", S),
])

KNOWN_LABELS = T.StructType([
    T.StructField("label", S),
    T.StructField("target_column", S),
])
