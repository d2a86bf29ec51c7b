"""Reports straight from captured pages: garment composition, extraction health and listing churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators.extract import labelled_blocks, listing_products, page_fields_columns, product_pages
from shelfscan.operators.reshape import label_values
from shelfscan.profile import DEFAULT, SiteProfile

RUN = "scrapy_time"
# A share at the end of a piece: the text before it, then the number.
SHARE_PATTERN = r"(?s)^(.*?)([0-9]+(?:\.[0-9]+)?)%\z"


def _part_label(piece: Column, profile: SiteProfile) -> Column:
    """The garment part label that a piece starts with, or null."""
    return F.coalesce(*[F.when(piece.startswith(label), F.lit(label)) for label in profile.part_labels])


def garment_composition(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Each product page's composition as rows of garment part, material and percentage.

    A part label holds for the pieces after it, up to the value's next label. All
    materials are kept as written; a piece without a percentage is all material.
    """
    label = next(text for text, column in profile.labels if column == "composition")
    values = (product_pages(parsed, profile)
              .select(RUN, "url", F.posexplode(label_values(labelled_blocks(), label)).alias("line", "value"))
              .select(RUN, "url", "line", F.transform(F.split("value", ","), lambda p: F.trim(p)).alias("pieces"))
              .withColumn("labels", F.transform("pieces", lambda p: _part_label(p, profile))))
    latest = F.transform("pieces", lambda piece, i: F.struct(
        piece.alias("piece"), F.get("labels", i).alias("own"),
        F.try_element_at(F.filter(F.slice("labels", F.lit(1), i + 1), lambda x: x.isNotNull()), F.lit(-1)).alias("label")))
    pieces = (values.select(RUN, "url", "line", F.posexplode(latest).alias("slot", "p")).where(F.col("p.piece") != "")
              .select(RUN, "url", "line", "slot", F.regexp_replace("p.label", ": $", "").alias("part"),
                      F.expr("substring(p.piece, coalesce(length(p.own), 0) + 1)").alias("rest")))
    shared = F.col("rest").rlike(SHARE_PATTERN)
    return pieces.select(
        RUN, "url", "line", "slot", "part",
        F.when(shared, F.trim(F.regexp_extract("rest", SHARE_PATTERN, 1))).otherwise(F.col("rest")).alias("material"),
        F.when(shared, F.regexp_extract("rest", SHARE_PATTERN, 2)).cast("double").alias("percent"))


def extraction_health(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run and collected field: on how many product pages it could be read, and the share in the run before."""
    fields = page_fields_columns(profile)
    readable = {"product_name": fields["product_name"].isNotNull(), "price": fields["price"].isNotNull(),
                "color": F.size("swatches") + F.size("swatches_active") > 0}
    for label, column in profile.labels:
        readable[column] = F.size(label_values(F.col("described"), label)) > 0
    pages = product_pages(parsed, profile).withColumn("described", labelled_blocks())
    runs = pages.groupBy(RUN).agg(F.count(F.lit(1)).alias("pages"), *[F.count_if(c).alias(f) for f, c in readable.items()])
    rows = runs.select(RUN, "pages", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("found")) for f in readable])).alias("f"))
    share = rows.select(RUN, "f.field", "pages", "f.found", (F.col("f.found") / F.col("pages")).alias("share"))
    return share.withColumn("prev_share", F.lag("share").over(Window.partitionBy("field").orderBy(RUN)))


def listing_churn_by_category(parsed: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run and category: products added to, removed from and kept on the listings since each one's last capture.

    Every card list is counted twice, as the present of its own run and as the past
    of the listing's next captured run, so one aggregation compares them.
    """
    order = Window.partitionBy("url").orderBy(RUN)
    runs = (parsed.where(S.is_listing_url("url", profile) & (F.size("listing") > 0)).select(RUN, "url").distinct()
            .select(RUN, "url", F.lag(RUN).over(order).alias("before"), F.lead(RUN).over(order).alias("after")))
    cards = (listing_products(parsed, profile).where(F.col("product_id").isNotNull())
             .groupBy(RUN, "url", "product_id").agg(F.min("product_cat").alias("cat")).join(runs, [RUN, "url"]))
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col(RUN)).alias("run"), F.lit(True).alias("now")),
        F.struct(F.col("after").alias("run"), F.lit(False).alias("now")))
    compared = (cards.select("url", "product_id", "cat", F.explode(sides).alias("s")).where(F.col("s.run").isNotNull())
                .groupBy(F.col("s.run").alias(RUN), "url", "product_id")
                .agg(F.bool_or("s.now").alias("now"), F.bool_or(~F.col("s.now")).alias("past"),
                     F.max_by("cat", "s.now").alias("product_cat")))
    return compared.groupBy(RUN, "product_cat").agg(
        F.count_if(F.col("now") & ~F.col("past")).alias("added"), F.count_if(~F.col("now")).alias("removed"),
        F.count_if(F.col("now") & F.col("past")).alias("kept"))
