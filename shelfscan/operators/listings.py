"""Analytics over listing pages, captured pages and the crawl manifest.

All of these start from the parsed pages (see ``operators.extract``) or the
manifest table; windows only run over one row per (listing, run), whose number
per listing is bounded by the run calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.extract import (
    description_blocks,
    listing_list_sizes,
    listing_products,
    parse_pages,
    product_page_fields,
)
from shelfscan.operators.variants import variant_expansion
from shelfscan.profile import DEFAULT, SiteProfile

RUN = "scrapy_time"


def listing_rank_changes(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Each listed product's position per run and listing, against the listing's previous captured run."""
    cards = listing_products(parsed, profile).where(F.col("product_id").isNotNull())
    first_pos = cards.groupBy(RUN, "url", "product_id").agg(F.min("position").alias("position"))
    runs = (parsed.where(S.is_listing_url("url", profile)).select(RUN, "url")
            .unionByName(first_pos.select(RUN, "url")).distinct())
    linked = runs.select(RUN, "url", F.lag(RUN).over(Window.partitionBy("url").orderBy(RUN)).alias("prev_run"))
    prev = first_pos.select(F.col(RUN).alias("prev_run"), "url", "product_id",
                            F.col("position").alias("prev_position"))
    return (
        first_pos.join(linked, [RUN, "url"])
        .join(prev, ["prev_run", "url", "product_id"], "left")
        .select(RUN, "url", "product_id", F.col("position").cast("int"),
                F.col("prev_position").cast("int"),
                (F.col("position") - F.col("prev_position")).cast("int").alias("moved"))
    )


def category_assortment(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run and listing category: cards, distinct products and average listed price (aligned pages only)."""
    cards = listing_products(parsed, profile).where(F.col("product_id").isNotNull() & F.col("aligned"))
    return cards.groupBy(RUN, "product_cat").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("product_id").alias("products"),
        F.avg(S.parse_price("product_price")).alias("avg_price"),
    )


def listing_coverage(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run: variants listed, reached through swatches, reachable only by swatch, and listed but not reached."""
    listed = (listing_products(parsed, profile).where(F.col("product_id").isNotNull())
              .select(RUN, F.col("product_id").alias("id"), F.lit(True).alias("l")).distinct())
    reached = (variant_expansion(parsed, profile).where(F.col("variant_id").isNotNull())
               .select(RUN, F.col("variant_id").alias("id"), F.lit(True).alias("r")).distinct())
    both = listed.join(reached, [RUN, "id"], "full")
    return both.groupBy(RUN).agg(
        F.count("l").alias("listed"),
        F.count("r").alias("reached"),
        F.count_if(F.col("r").isNotNull() & F.col("l").isNull()).alias("swatch_only"),
        F.count_if(F.col("l").isNotNull() & F.col("r").isNull()).alias("not_reached"),
    )


def listing_vs_page_price(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Products whose listed price differs from the price on their own page in the same run."""
    listed = (listing_products(parsed, profile).where(F.col("aligned") & F.col("product_id").isNotNull())
              .groupBy(RUN, "product_id").agg(F.min(S.parse_price("product_price")).alias("listing_price")))
    pages = product_page_fields(parsed, profile).select(
        RUN, S.url_article_code("url", profile).alias("product_id"), F.col("price").alias("page_price"))
    return (listed.join(pages, [RUN, "product_id"])
            .where(F.col("listing_price").isNotNull() & F.col("page_price").isNotNull()
                   & (F.col("listing_price") != F.col("page_price")))
            .select(RUN, "product_id", "listing_price", "page_price"))


def misaligned_listings(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Listing pages whose card, name and price lists differ in length."""
    sizes = listing_list_sizes(parsed, profile)
    return sizes.where(~((F.col("cards") == F.col("names")) & (F.col("names") == F.col("prices")))).select(
        RUN, "url", F.col("cards").cast("int"), F.col("names").cast("int"), F.col("prices").cast("int"))


def capture_flags(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per capture row: run, capture_id and whether it is a listing, a product page, an error page."""
    headline = next(s for s in profile.selectors if s.name == "headline")
    parsed = parse_pages(captures, (headline,))
    product = S.is_product_url("url", profile)
    return parsed.select(
        S.run_time(RUN).alias(RUN), "capture_id",
        S.is_listing_url("url", profile).alias("is_listing"),
        product.alias("is_product"),
        (product & (F.size("headline") == 0)).alias("is_error"),
    )


def per_capture(flags: DataFrame) -> DataFrame:
    """One row per (run, capture_id): how many copies arrived and the capture's page kind."""
    return flags.groupBy(RUN, "capture_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("is_listing").cast("int")).alias("listing"),
        F.max(F.col("is_product").cast("int")).alias("product"),
        F.max(F.col("is_error").cast("int")).alias("error"),
    )


def inventory_from_captures(captures: DataFrame) -> DataFrame:
    """Per run, from per-capture rows: capture rows, distinct captures, repeats, and page kinds."""
    return captures.groupBy(RUN).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("captures"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.sum("listing").cast("bigint").alias("listings"),
        F.sum("product").cast("bigint").alias("product_pages"),
        F.sum("error").cast("bigint").alias("error_pages"),
    )


def capture_inventory(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run, what was captured (repeated deliveries included in rows)."""
    return inventory_from_captures(per_capture(capture_flags(captures, profile)))


SUSTAINABLE_LABEL = "More sustainable materials"
# A declaration: some text, then a number directly followed by '%' at the very end.
DECLARATION = r"^(.*?)(\d+(?:\.\d+)?)%$"


def sustainable_materials_census(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                                 label: str = SUSTAINABLE_LABEL) -> DataFrame:
    """Per run and material: pages declaring it in the sustainable-materials block, and the average share."""
    blocks = description_blocks(parsed, profile).where(F.col("label") == F.lit(label))
    values = blocks.select(RUN, "url", F.explode("vals").alias("v")).where(F.col("v").rlike(DECLARATION))
    declared = values.select(
        RUN, "url",
        F.trim(F.regexp_extract("v", DECLARATION, 1)).alias("material"),
        F.regexp_extract("v", DECLARATION, 2).cast("double").alias("percent"),
    )
    return declared.groupBy(RUN, "material").agg(
        F.count_distinct("url").alias("products"), F.avg("percent").alias("avg_percent"))


def run_freshness(manifest: DataFrame) -> DataFrame:
    """Per listing in the crawl manifest: announcements, runs, first and last run, largest gap, last finish."""
    runs = manifest.withColumn(RUN, S.run_time(RUN))
    per_listing = runs.groupBy("listing_url").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.count_distinct(RUN).alias("runs"),
        F.min(RUN).alias("first_run"), F.max(RUN).alias("last_run"),
        F.max("finished_at").alias("last_finished"),
    )
    distinct_runs = runs.select("listing_url", RUN).distinct()
    gap = F.timestamp_diff("MICROSECOND", F.lag(RUN).over(Window.partitionBy("listing_url").orderBy(RUN)),
                           F.col(RUN)) / F.lit(86400.0 * 1e6)
    gaps = distinct_runs.select("listing_url", gap.alias("gap")).groupBy("listing_url").agg(
        F.max("gap").alias("max_gap_days"))
    return per_listing.join(gaps, ["listing_url"], "left").select(
        "listing_url", "announcements", "runs", "first_run", "last_run", "max_gap_days", "last_finished")


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """One row per run and listing: how often it was announced and its first and last finish."""
    return manifest.withColumn(RUN, S.run_time(RUN)).groupBy(RUN, "listing_url").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.min("finished_at").alias("first_finished"),
        F.max("finished_at").alias("last_finished"),
    )


def price_at_capture(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Each listing card beside the latest price that its product's own page showed in that run or an earlier one.

    Pages and cards are first reduced to one row per product and run. So looking back is
    a window over the run calendar, and the cards of a best-selling product are only
    joined to its result, a join that Spark can split.
    """
    cards = listing_products(parsed, profile).where("product_id is not null")
    fields = product_page_fields(parsed, profile).withColumn("product_id", S.url_article_code("url", profile))
    shown = fields.where("price is not null and product_id is not null").groupBy("product_id", RUN).agg(F.min("price").alias("price"))
    wanted = cards.select("product_id", RUN).distinct().withColumn("price", F.lit(None).cast("double"))
    runs = shown.unionByName(wanted).groupBy("product_id", RUN).agg(F.min("price").alias("price"))
    so_far = Window.partitionBy("product_id").orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    page = F.when(F.col("price").isNotNull(), F.struct(F.col(RUN).alias("page_time"), F.col("price").alias("page_price")))
    latest = runs.select("product_id", RUN, F.last(page, ignorenulls=True).over(so_far).alias("page"))
    return cards.join(latest, ["product_id", RUN], "left").select(
        RUN, "url", "position", "product_id", F.when(F.col("aligned"), S.parse_price("product_price")).alias("listing_price"),
        "page.page_time", "page.page_price")


def catalog_with_categories(clean: DataFrame, raw: DataFrame, parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Clean rows with the listing categories of the products that led to them in their run.

    ``raw`` are the lines that ``clean`` was made from, with the listed product of each.
    """
    listed = listing_products(parsed, profile).where("product_id is not null and product_cat is not null")
    listed = listed.select(RUN, F.col("product_id").alias("seed_id"), "product_cat").distinct()
    reached = raw.select(RUN, "seed_id", "product_id").distinct().join(listed, [RUN, "seed_id"])
    categories = reached.groupBy(RUN, "product_id").agg(F.array_sort(F.collect_set("product_cat")).alias("categories"))
    return clean.join(categories, [RUN, "product_id"], "left").select(
        *clean.columns, F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
