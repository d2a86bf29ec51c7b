"""Listing → seed product page → colour variant pages, as set-based joins.

A run's listing pages list products (the seeds). Each seed's product page links
to its colour variants through swatches, and each variant's page holds the
description lines. Every step is an equi-join on (run, url) against the parsed
pages, which are parsed once and partitioned by that key, so a page is never
parsed again however many seeds reach it.

Row multiplicity is kept on purpose: a variant reached from two listed siblings
is collected twice (once per seed visit), a seed listed twice is visited twice,
and a swatch repeated on a seed page multiplies the colour match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.extract import (
    labelled_blocks,
    listing_products,
    page_fields_columns,
    product_pages,
    swatch_array,
)
from shelfscan.operators.reshape import has_label, line_array
from shelfscan.profile import DEFAULT, SiteProfile

RUN = "scrapy_time"


def run_listing_pages(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                      listings: DataFrame | None = None) -> DataFrame:
    """(scrapy_time, url) of the listing pages whose cards seed the job.

    By default every captured listing page of a run; ``listings`` (scrapy_time, url)
    restricts the job to chosen listings, e.g. those a crawl manifest announced.
    """
    if listings is None:
        return parsed.where(S.is_listing_url("url", profile)).select(RUN, "url")
    return listings.select(RUN, "url").distinct()


def seeds(parsed: DataFrame, profile: SiteProfile = DEFAULT, listings: DataFrame | None = None) -> DataFrame:
    """One row per listed card with an article code: the seeds of the variant search."""
    if listings is None:
        pages = parsed.where(S.is_listing_url("url", profile))
    else:
        pages = parsed.join(run_listing_pages(parsed, profile, listings), [RUN, "url"], "left_semi")
    return (
        listing_products(pages, profile)
        .where(F.col("product_id").isNotNull())
        .select(RUN, F.col("url").alias("listing_url"), F.col("position").alias("listing_position"),
                F.col("product_id").alias("seed_id"),
                S.product_url("product_id", profile).alias("seed_url"))
    )


def swatch_edges(parsed: DataFrame, seed_rows: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Each seed visit × each swatch of the seed's page: the variant pages to visit."""
    pages = product_pages(parsed, profile).select(RUN, F.col("url").alias("seed_url"), swatch_array().alias("sw"))
    return (
        seed_rows.join(pages, [RUN, "seed_url"])
        .select(RUN, "listing_url", "listing_position", "seed_id", "seed_url",
                F.posexplode("sw").alias("position", "s"))
        .select(RUN, "listing_url", "listing_position", "seed_id", "seed_url", "position",
                F.col("s.product_id").alias("variant_id"), F.col("s.color").alias("color"),
                S.product_url(F.col("s.product_id"), profile).alias("variant_url"))
    )


def variant_expansion(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                      listings: DataFrame | None = None) -> DataFrame:
    """Every listed product expanded to every colour variant its page links to."""
    edges = swatch_edges(parsed, seeds(parsed, profile, listings), profile)
    captured = parsed.select(RUN, F.col("url").alias("variant_url"), F.lit(True).alias("captured"))
    return (
        edges.join(captured, [RUN, "variant_url"], "left")
        .select(RUN, "seed_id", "position", "variant_id", "color",
                F.coalesce("captured", F.lit(False)).alias("variant_captured"))
    )


def page_checks(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per captured page: the fields the job needs and whether each is there."""
    fields = page_fields_columns(profile)
    labels = profile.label_columns
    composition_label = next(k for k, v in labels.items() if v == "composition")
    code_label = next(k for k, v in labels.items() if v == "product_id")
    return parsed.select(
        RUN, "url", "capture_id",
        (F.size("listing") > 0).alias("has_listing"),
        fields["product_name"].alias("product_name"),
        fields["price_token"].alias("product_price"),
        labelled_blocks().alias("lb"),
        (F.size("swatches") + F.size("swatches_active") > 0).alias("has_swatches"),
    ).select(
        "*",
        has_label(F.col("lb"), composition_label).alias("has_composition"),
        has_label(F.col("lb"), code_label).alias("has_article_code"),
    )


def usable_variant_pages(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Product pages that give lines: headline name, price token, Composition and Art. No. present."""
    checks = page_checks(parsed.where(S.is_product_url("url", profile)), profile)
    return (
        checks.where(F.col("product_name").isNotNull() & F.col("product_price").isNotNull()
                     & F.col("has_composition") & F.col("has_article_code"))
        .select(RUN, F.col("url").alias("variant_url"), "product_name", "product_price",
                line_array(F.col("lb"), profile).alias("lines"))
    )


def collect_variants(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                     listings: DataFrame | None = None) -> DataFrame:
    """Raw variant lines: one per seed visit, variant and description line.

    color comes from the seed page's swatches whose article code equals the line's
    own Art. No.; none gives null, several give several rows.
    """
    seed_rows = seeds(parsed, profile, listings)
    edges = swatch_edges(parsed, seed_rows, profile)
    pages = usable_variant_pages(parsed, profile)
    lines = (
        edges.select(RUN, "seed_id", "seed_url", "variant_url")
        .join(pages, [RUN, "variant_url"])
        .select(RUN, "seed_id", "seed_url", "product_name", "product_price", F.explode("lines").alias("l"))
        .select(RUN, "seed_id", "seed_url", "l.fit", "l.composition", "l.product_id", "l.product_safety",
                "l.size", "product_name", "product_price")
    )
    # Only seed pages' swatches can colour a line; the semi-join reads the page buckets in place.
    seed_pages = seed_rows.select(RUN, F.col("seed_url").alias("url")).distinct()
    seed_swatches = (
        product_pages(parsed, profile).join(seed_pages, [RUN, "url"], "left_semi")
        .select(RUN, F.col("url").alias("seed_url"), F.explode(swatch_array()).alias("s"))
        .select(RUN, "seed_url", F.col("s.product_id").alias("product_id"), F.col("s.color").alias("color"))
    )
    return (
        lines.join(seed_swatches, [RUN, "seed_url", "product_id"], "left")
        .select(
            "seed_id", "fit", "composition", "product_id", "product_safety", "size",
            S.style_id("product_id").alias("style_id"), S.color_id("product_id").alias("color_id"),
            "product_name", "product_price", "color", RUN,
        )
    )


def wanted_pages(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                 listings: DataFrame | None = None) -> DataFrame:
    """Every page a run wants, with the roles it plays: (scrapy_time, url, is_listing, is_seed, is_variant)."""
    listing_pages = run_listing_pages(parsed, profile, listings)
    seed_rows = seeds(parsed, profile, listings)
    edges = swatch_edges(parsed, seed_rows, profile)
    roles = (
        listing_pages.select(RUN, "url", F.lit(1).alias("role"))
        .unionByName(seed_rows.select(RUN, F.col("seed_url").alias("url"), F.lit(2).alias("role")))
        .unionByName(edges.where(F.col("variant_url").isNotNull())
                     .select(RUN, F.col("variant_url").alias("url"), F.lit(3).alias("role")))
    )
    return roles.groupBy(RUN, "url").agg(
        F.bool_or(F.col("role") == 1).alias("is_listing"),
        F.bool_or(F.col("role") == 2).alias("is_seed"),
        F.bool_or(F.col("role") == 3).alias("is_variant"),
    )


def page_lookup(parsed: DataFrame, listings: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Every page a run wanted, resolved to its capture in that run (null capture_id when missing)."""
    wanted = wanted_pages(parsed, profile, listings)
    kind = (F.when(F.col("is_listing"), "listing").when(F.col("is_seed"), "seed").otherwise("variant"))
    return (
        wanted.join(parsed.select(RUN, "url", "capture_id"), [RUN, "url"], "left")
        .select(RUN, "url", kind.alias("kind"), "capture_id")
    )


# Reject reasons, in the order they are checked.
REJECT_REASONS = ("not_captured", "no_listing", "no_headline", "no_price",
                  "no_composition", "no_article_code", "no_swatches")


def page_rejects(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                 listings: DataFrame | None = None) -> DataFrame:
    """Every wanted page a run could not use, with the first reason that applies to its roles.

    A listing must hold the listing container; a variant page needs a headline
    name, a price token, a Composition and an Art. No.; a seed page needs swatches.
    """
    wanted = wanted_pages(parsed, profile, listings)
    checks = page_checks(parsed, profile)
    joined = wanted.join(checks, [RUN, "url"], "left")
    captured = F.col("capture_id").isNotNull()
    variant = F.col("is_variant")
    reason = (
        F.when(~captured, "not_captured")
        .when(F.col("is_listing") & ~F.col("has_listing"), "no_listing")
        .when(variant & F.col("product_name").isNull(), "no_headline")
        .when(variant & F.col("product_price").isNull(), "no_price")
        .when(variant & ~F.col("has_composition"), "no_composition")
        .when(variant & ~F.col("has_article_code"), "no_article_code")
        .when(F.col("is_seed") & ~F.col("has_swatches"), "no_swatches")
    )
    return joined.select(RUN, "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def listing_with_details(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                         raw: DataFrame | None = None) -> DataFrame:
    """Listing cards joined to the details of every colour variant of the same style in the same run."""
    cards = (
        listing_products(parsed.where(S.is_listing_url("url", profile)), profile)
        .where(F.col("product_id").isNotNull())
        .withColumn("style_id", S.style_id("product_id"))
    )
    raw = raw if raw is not None else collect_variants(parsed, profile)
    details = raw.select(RUN, "style_id", "color", "fit", "composition", "size", "product_safety").distinct()
    return cards.join(details, [RUN, "style_id"], "left").select(
        RUN, "url", "position", "product_id", "product_name", "product_price", "style_id",
        "color", "fit", "composition", "size", "product_safety",
    )


def color_misses(raw: DataFrame) -> DataFrame:
    """Collected lines whose colour is null, counted per run, seed and product."""
    return raw.where(F.col("color").isNull()).groupBy(RUN, "seed_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"))


def manifest_completeness(parsed: DataFrame, announced: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per announced (run, listing): whether the listing, its seeds' pages and their variants' pages were captured."""
    listings = announced.select(RUN, "url").distinct()
    captured = parsed.select(RUN, "url", F.lit(True).alias("captured"))
    seed_rows = seeds(parsed, profile, listings)
    per_seed = (seed_rows.groupBy(RUN, "listing_url").agg(F.count(F.lit(1)).alias("seeds")))
    seed_pages = (seed_rows.select(RUN, "listing_url", "seed_id", "seed_url").distinct()
                  .join(captured.withColumnRenamed("url", "seed_url"), [RUN, "seed_url"], "left"))
    seeds_missing = seed_pages.groupBy(RUN, "listing_url").agg(
        F.count_distinct(F.when(F.col("captured").isNull(), F.col("seed_id"))).alias("seed_pages_missing"))
    edges = swatch_edges(parsed, seed_rows, profile).where(F.col("variant_id").isNotNull())
    variants_missing = (edges.select(RUN, "listing_url", "variant_id", "variant_url").distinct()
                        .join(captured.withColumnRenamed("url", "variant_url"), [RUN, "variant_url"], "left")
                        .groupBy(RUN, "listing_url").agg(F.count_distinct(
                            F.when(F.col("captured").isNull(), F.col("variant_id"))).alias("variant_pages_missing")))
    base = listings.join(captured, [RUN, "url"], "left").select(
        RUN, F.col("url").alias("listing_url"), F.coalesce("captured", F.lit(False)).alias("listing_captured"))
    return (base.join(per_seed, [RUN, "listing_url"], "left")
            .join(seeds_missing, [RUN, "listing_url"], "left")
            .join(variants_missing, [RUN, "listing_url"], "left")
            .select(RUN, "listing_url", "listing_captured",
                    F.coalesce("seeds", F.lit(0)).cast("bigint").alias("seeds"),
                    F.coalesce("seed_pages_missing", F.lit(0)).cast("bigint").alias("seed_pages_missing"),
                    F.coalesce("variant_pages_missing", F.lit(0)).cast("bigint").alias("variant_pages_missing")))
