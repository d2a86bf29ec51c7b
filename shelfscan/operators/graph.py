"""Colour families: connected components of the swatch-link graph.

Nodes are article codes; each captured product page links the code in its URL
with every code among its swatches (undirected, over all runs). The links of
each step are staged in the shared checkpoint folder, so the lineage stays short
and a lost executor costs one step. The family of a node is the smallest code in
its component, so the result does not depend on run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.extract import color_swatches, listing_products
from shelfscan.profile import DEFAULT, SiteProfile
from shelfscan.session import stage


def swatch_links(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Undirected edges (src, dst) between a page's own code and each of its swatch codes."""
    swatches = color_swatches(parsed, profile).where(F.col("product_id").isNotNull())
    pairs = swatches.select(S.url_article_code("url", profile).alias("a"), F.col("product_id").alias("b")).where(
        F.col("a").isNotNull()).distinct()
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def page_nodes(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Every article code of a captured product page or one of its swatches."""
    own = parsed.select(S.url_article_code("url", profile).alias("node"))
    linked = color_swatches(parsed, profile).select(F.col("product_id").alias("node"))
    return own.unionByName(linked).where(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node of the node's component.

    Alternates two steps on the links (Kiveris et al., "Connected Components in
    MapReduce and Beyond") until neither changes them: first every node links its
    larger neighbours to the smallest node it knows, then its smaller ones and
    itself. The links end as stars around each component's smallest node, in a
    number of steps that grows with the logarithm of the longest chain. No node's
    neighbours are ever gathered in one row; nodes without links keep themselves.
    """
    links = stage(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .where(F.col("u") != F.col("v")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = stage(_small_star(_large_star(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (nodes.select("node").distinct()
            .join(links.select(F.col("u").alias("node"), "v"), ["node"], "left")
            .select("node", F.coalesce("v", "node").alias("label")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, ["u"])
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(smallest, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def swatch_components(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per article code: its family (smallest code in the component), family size and styles in the family."""
    labels = connected_components(page_nodes(parsed, profile), swatch_links(parsed, profile))
    families = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("family_size"),
        F.count_distinct(S.style_id("node")).cast("int").alias("styles_in_family"))
    return labels.join(families, ["label"]).select(
        F.col("node").alias("product_id"), F.col("label").alias("family"), "family_size", "styles_in_family")


def swatch_family_mismatch(components: DataFrame) -> DataFrame:
    """Families spanning several style codes, and style codes split over several families."""
    mixed = (components.where(F.col("styles_in_family") > 1).groupBy("family")
             .agg(F.array_sort(F.collect_set("product_id")).alias("members"))
             .select(F.lit("mixed_family").alias("kind"), "family", F.lit(None).cast("string").alias("style_id"),
                     F.size("members").cast("bigint").alias("n"), "members"))
    styled = components.withColumn("style_id", S.style_id("product_id"))
    split = (styled.groupBy("style_id")
             .agg(F.count_distinct("family").alias("families"),
                  F.array_sort(F.collect_set("product_id")).alias("members"))
             .where(F.col("families") > 1)
             .select(F.lit("split_style").alias("kind"), F.lit(None).cast("string").alias("family"), "style_id",
                     F.size("members").cast("bigint").alias("n"), "members"))
    return mixed.unionByName(split)


# --- where shoppers land ---------------------------------------------------------------

#: Chance that a shopper follows a swatch instead of starting again.
FOLLOW = 0.85
#: Steps computed between two stored tables, and the relative change at which the shares are exact enough.
STEPS, CLOSE = 8, 5e-5


def listing_reach(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run: the long-run share of product views that falls on each product a shopper can reach from the listings.

    A shopper enters at a listed card, follows one of a page's swatches with probability
    ``FOLLOW`` and else enters anew. All visits start alike, so the share of a product is
    its expected number of views in one visit, over that of all products. These views
    are summed step by step, for all runs at once, until no product gains noticeably.
    """
    cards = listing_products(parsed, profile).where("product_id is not null").groupBy("scrapy_time", "product_id").agg(F.count(F.lit(1)).alias("cards"))
    total = cards.groupBy("scrapy_time").agg(F.sum("cards").alias("all"))
    entries = cards.join(total, ["scrapy_time"]).select("scrapy_time", "product_id", (F.col("cards") / F.col("all")).alias("views"))
    links = (color_swatches(parsed, profile).select("scrapy_time", S.url_article_code("url", profile).alias("product_id"), F.col("product_id").alias("next"))
             .where("next <> product_id").distinct())
    key = ["scrapy_time", "product_id"]
    degree = links.groupBy(*key).agg((FOLLOW / F.count(F.lit(1))).alias("chance"))
    # A link of each product to itself, without a chance, carries on what it has had so far.
    kept = degree.select(*key, F.col("product_id").alias("next"), F.lit(None).cast("double").alias("chance"))
    links = stage(links.join(degree, key).select(*key, "next", "chance").unionByName(kept), "swatch-steps")
    # ``step`` holds the views of the latest step, ``views`` those of all steps so far.
    reached = stage(entries.withColumn("step", F.col("views")), "reach")
    while True:
        for _ in range(STEPS):
            moved = F.coalesce(F.col("step") * F.col("chance"), F.lit(0.0))
            had = F.when(F.col("chance").isNull(), F.col("views")).otherwise(F.lit(0.0))
            reached = (reached.join(links, key, "left").select("scrapy_time", F.coalesce("next", "product_id").alias("product_id"), (had + moved).alias("views"), moved.alias("step"))
                       .groupBy(*key).agg(F.sum("views").alias("views"), F.sum("step").alias("step")))
        reached = stage(reached, "reach")
        if reached.where(F.col("step") > F.col("views") * CLOSE).isEmpty():
            break
    sums = reached.groupBy("scrapy_time").agg(F.sum("views").alias("all"))
    return reached.join(sums, ["scrapy_time"]).select(*key, (F.col("views") / F.col("all")).alias("reach"))
