"""Extraction from a column of captured HTML.

``parse_pages`` is the single pass of Python over the pages: every selector of
the site profile is answered in one walk per page, the HTML is dropped, and
only small arrays of matched elements travel on. Everything after it (cards,
swatches, headline, price, description blocks) is built-in array and explode
expressions on those arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscan.functions import scalars as S
from shelfscan.functions.markup import Selector, select
from shelfscan.profile import DEFAULT, SiteProfile
from shelfscan.session import stage_bucketed

ELEMENT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])
ELEMENTS = T.ArrayType(ELEMENT)
#: Pages whose elements are held in Python at once, however many Spark sends together.
PAGES_AT_ONCE = 32


def parsed_schema(selectors: tuple[Selector, ...]) -> T.StructType:
    return T.StructType(
        [T.StructField("capture_id", T.LongType()),
         T.StructField("scrapy_time", T.StringType()),
         T.StructField("url", T.StringType())]
        + [T.StructField(s.name, ELEMENTS) for s in selectors]
    )


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few pages, so that a worker's memory does not grow with the table.

    Elements as Python objects take many times the room of their HTML.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)
        pa.default_memory_pool().release_unused()


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_sending: dict[SparkSession, tuple[int, str]] = {}
_lock = Lock()


@contextmanager
def few_pages_sent(spark: SparkSession) -> Iterator[None]:
    """Let Spark send few pages together to its Python workers in the jobs run inside this block.

    A worker holds the batch it reads and the one before, at Spark's own setting up to
    10,000 pages each. The session's setting comes back when the last of several
    threads leaves the block.
    """
    with _lock:
        inside, before = _sending.get(spark) or (0, spark.conf.get(BATCH_ROWS))
        _sending[spark] = inside + 1, before
        spark.conf.set(BATCH_ROWS, PAGES_AT_ONCE)
    try:
        yield
    finally:
        with _lock:
            inside, before = _sending.pop(spark)
            if inside > 1:
                _sending[spark] = inside - 1, before
            else:
                spark.conf.set(BATCH_ROWS, before)


def _page_parser(selectors: tuple[Selector, ...], out_schema: T.StructType):
    arrow_schema = to_arrow_schema(out_schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            columns: dict[str, list] = {s.name: [] for s in selectors}
            for html in batch.column("html").to_pylist():
                found = select(html, selectors)
                for sel in selectors:
                    columns[sel.name].append(
                        [{"text": text, "attrs": list(attrs.items())} for text, attrs in found[sel.name]]
                    )
            arrays = [batch.column("capture_id"), batch.column("scrapy_time"), batch.column("url")]
            arrays += [pa.array(columns[s.name], type=arrow_schema.field(s.name).type) for s in selectors]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return parse


def spread(captures: DataFrame) -> DataFrame:
    """Deal rows out to all cores when their files give fewer partitions, as one small file does.

    This moves the HTML through a shuffle once. A large table has enough partitions
    and is left as it is.
    """
    cores = captures.sparkSession.sparkContext.defaultParallelism
    return captures.repartition(cores) if captures.rdd.getNumPartitions() < cores else captures


def parse_pages(captures: DataFrame, selectors: tuple[Selector, ...] = DEFAULT.selectors) -> DataFrame:
    """One row per capture row: capture_id, scrapy_time, url and one element array per selector.

    Each element is struct<text, attrs>. The HTML column is read here and nowhere after.
    """
    source = captures.select("capture_id", "scrapy_time", "url", "html")
    schema = parsed_schema(selectors)
    return source.mapInArrow(_page_parser(selectors, schema), schema)


def parsed_captures(captures: DataFrame, profile: SiteProfile = DEFAULT,
                    staged: bool = True) -> DataFrame:
    """Parse every capture once and keep one row per capture.

    ``scrapy_time`` becomes the run as a timestamp; the stamp text is kept as ``stamp``. Copies of a capture (same capture_id)
    count once; deduplication runs on the parsed rows, so the HTML never moves
    through a shuffle. The result is hash-partitioned by (run, url), the key every
    page lookup joins on.

    Listing, seed and variant lookups all read the parsed pages, and Spark does
    not share the parse between them by itself, so by default the result is
    staged once in the shared checkpoint folder (which also keeps its
    partitioning). A stream is never staged.
    """
    parsed = parse_pages(captures, profile.selectors)
    parsed = parsed.withColumnRenamed("scrapy_time", "stamp").withColumn("scrapy_time", S.run_time("stamp"))
    parsed = parsed.repartition("scrapy_time", "url").dropDuplicates(["scrapy_time", "url", "capture_id"])
    if staged and not captures.isStreaming:
        with few_pages_sent(captures.sparkSession):
            parsed = stage_bucketed(parsed, ["scrapy_time", "url"], "parsed-pages")
    return parsed


def listing_captures(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Only the captures of listing pages; the URL test reaches the Parquet scan."""
    return captures.where(S.is_listing_url("url", profile))


def product_captures(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Only the captures of product pages; the URL test reaches the Parquet scan."""
    return captures.where(S.is_product_url("url", profile))


def first_text(arr: str):
    """Text of the first element of a parsed element array, or null."""
    return F.get(F.col(arr), 0).getField("text")


def attribute(element, name: str):
    """An attribute of a parsed element, or null when absent."""
    return element.getField("attrs").getItem(name)


def swatch_array():
    """A page's swatches as array<struct<product_id, color, active>>: inactive first, then active."""
    def item(active: bool):
        return lambda x: F.struct(attribute(x, "data-articlecode").alias("product_id"),
                                  attribute(x, "data-color").alias("color"),
                                  F.lit(active).alias("active"))
    return F.concat(F.transform("swatches", item(False)), F.transform("swatches_active", item(True)))


# --- listing pages -------------------------------------------------------------

def listing_products(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Product cards of each listing page by position.

    Positions run to the longest of the card, name and price lists; a shorter list
    gives null there. ``aligned`` is true when the three lists have equal length.
    Pages without the listing container give no rows.
    """
    pages = parsed.where(S.is_listing_url("url", profile) & (F.size("listing") > 0))
    zipped = F.arrays_zip(
        F.transform("cards", lambda x: F.struct(attribute(x, "data-articlecode").alias("product_id"),
                                                attribute(x, "data-category").alias("product_cat"))).alias("card"),
        F.transform("names", lambda x: x.getField("text")).alias("name"),
        F.transform("prices", lambda x: x.getField("text")).alias("price"),
    )
    aligned = (F.size("cards") == F.size("names")) & (F.size("names") == F.size("prices"))
    return (
        pages.select("scrapy_time", "url", aligned.alias("aligned"), F.posexplode(zipped).alias("position", "z"))
        .select(
            "scrapy_time", "url", "position",
            F.col("z.card.product_id").alias("product_id"),
            F.col("z.card.product_cat").alias("product_cat"),
            F.col("z.name").alias("product_name"),
            F.col("z.price").alias("product_price"),
            "aligned",
        )
    )


def listing_list_sizes(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per listing page: the lengths of its card, name and price lists."""
    return parsed.where(S.is_listing_url("url", profile) & (F.size("listing") > 0)).select(
        "scrapy_time", "url",
        F.size("cards").alias("cards"), F.size("names").alias("names"), F.size("prices").alias("prices"),
    )


# --- product pages -------------------------------------------------------------

def product_pages(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    return parsed.where(S.is_product_url("url", profile))


def color_swatches(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Swatch links of each product page: inactive ones in document order, then active ones."""
    return (
        product_pages(parsed, profile)
        .select("scrapy_time", "url", F.posexplode(swatch_array()).alias("position", "s"))
        .select("scrapy_time", "url", "position",
                F.col("s.product_id").alias("product_id"), F.col("s.color").alias("color"),
                F.col("s.active").alias("active"))
    )


def page_fields_columns(profile: SiteProfile = DEFAULT) -> dict:
    """Short name, price token and price of a parsed product page, as columns."""
    token = S.price_token(first_text("price_value"), profile)
    return {
        "product_name": S.headline_name(first_text("headline"), profile),
        "price_token": token,
        "price": S.parse_price(token),
    }


def product_page_fields(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per product page: short name from the headline, price token, and price as a number."""
    cols = page_fields_columns(profile)
    return product_pages(parsed, profile).select(
        "scrapy_time", "url",
        cols["product_name"].alias("product_name"),
        cols["price_token"].alias("price_token"),
        cols["price"].alias("price"),
    )


def block_pieces(blocks: str = "blocks"):
    """Each description block split into non-empty lines (nothing trimmed)."""
    return F.transform(blocks, lambda b: F.array_remove(F.split(b.getField("text"), "\n"), ""))


def labelled_blocks(blocks: str = "blocks"):
    """Each description block as struct<label, vals>: first line, then the rest."""
    return F.transform(block_pieces(blocks), lambda p: F.struct(
        F.get(p, 0).alias("label"),
        F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))).alias("vals"),
    ))


def description_blocks(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """One row per description block of a product page: label and values, block position from 0."""
    return (
        product_pages(parsed, profile)
        .select("scrapy_time", "url", F.posexplode(labelled_blocks()).alias("block", "b"))
        .select("scrapy_time", "url", "block", F.col("b.label").alias("label"), F.col("b.vals").alias("vals"))
    )


def label_census(blocks: DataFrame, known_labels: DataFrame) -> DataFrame:
    """Per distinct description label: pages and blocks carrying it, and whether the job knows it."""
    counted = blocks.groupBy("label").agg(
        F.count_distinct("scrapy_time", "url").alias("pages"),
        F.count(F.lit(1)).alias("blocks"),
    )
    known = known_labels.select("label", F.lit(True).alias("known")).distinct()
    return counted.join(known, ["label"], "left").select(
        "label", "pages", "blocks", F.coalesce("known", F.lit(False)).alias("known"))


def select_elements(captures: DataFrame, tag: str, cls: str | None = None,
                    within: tuple[str, str | None] | None = None) -> DataFrame:
    """Elements matching (tag, class), optionally inside the first matching container, per capture.

    One row per matching element per capture (copies of a capture count once):
    capture_id, position in document order, text and every attribute.
    """
    container = (within[0].lower(), within[1]) if within else None
    selector = Selector("found", tag.lower(), cls, within=container)
    parsed = parse_pages(captures, (selector,)).dropDuplicates(["capture_id"])
    return (
        parsed.select("capture_id", F.posexplode("found").alias("position", "e"))
        .select("capture_id", "position", F.col("e.text").alias("text"), F.col("e.attrs").alias("attrs"))
    )
