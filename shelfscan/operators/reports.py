"""Reports over the typed catalogue history: models, colours, materials and prices.

Every report takes the typed history (see ``operators.history.typed_history``)
and returns a DataFrame. Per-run and per-product questions first reduce to one
value per (run, product) with a map-side-combining aggregation; windows run
only over those reduced rows, whose count per product is bounded by the number
of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.operators.history import latest_products, run_prices, run_products

RUN = "scrapy_time"
MATERIALS = schemas.MATERIALS


def model_count(history: DataFrame) -> DataFrame:
    """Distinct styles, colour variants and product names over the whole history."""
    return history.agg(
        F.count_distinct("style_id").alias("styles"),
        F.count_distinct("product_id").alias("variants"),
        F.count_distinct("product_name").alias("names"),
    )


def color_variety(history: DataFrame) -> DataFrame:
    """Distinct colours, and the average number of distinct colours per style."""
    per_style = (history.where(F.col("style_id").isNotNull()).select("style_id", "color").distinct()
                 .groupBy("style_id").agg(F.count("color").alias("n")))
    colors = history.agg(F.count_distinct("color").alias("colors"))
    avg = per_style.agg(F.avg(F.col("n").cast("double")).alias("avg_colors_per_style"))
    return colors.select("colors", avg.scalar().alias("avg_colors_per_style"))


def top_colors(history: DataFrame, k: int = 10) -> DataFrame:
    """The k colours carried by the most distinct colour variants; ties by colour name."""
    per_color = (history.where(F.col("color").isNotNull()).select("color", "product_id").distinct()
                 .groupBy("color").agg(F.count("product_id").alias("variants")))
    return (per_color.orderBy(F.col("variants").desc(), F.col("color").asc()).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("variants").desc(), F.col("color").asc())))
            .select(F.col("rank").cast("int"), "color", "variants"))


def material_profile(history: DataFrame) -> DataFrame:
    """Per tracked material over the current catalogue: products containing it, average share. Four rows, also for no products."""
    share = {m: F.coalesce(F.col(m), F.lit(0)) for m in MATERIALS}
    totals = latest_products(history).agg(*[F.struct(
        F.lit(m).alias("material"), F.count_if(value > 0).alias("products_with"), F.avg(value.cast("double")).alias("avg_percent"),
        F.count(F.lit(1)).alias("products")).alias(m) for m, value in share.items()])
    return totals.select(F.inline(F.array(*MATERIALS)))


def price_range(history: DataFrame) -> DataFrame:
    """Lowest and highest price, and the number of distinct prices, over all runs."""
    return history.agg(
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.count_distinct("product_price").alias("distinct_prices"),
    )


def catalog_trend(history: DataFrame) -> DataFrame:
    """Run by run: products, styles, colours, average price and average material shares."""
    per_product = history.where(F.col("product_id").isNotNull()).groupBy(RUN, "product_id").agg(
        F.min("product_price").alias("price"),
        *[F.max(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MATERIALS],
    )
    products = per_product.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("price").alias("avg_price"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in MATERIALS],
    )
    counts = history.groupBy(RUN).agg(
        F.count_distinct("style_id").alias("styles"), F.count_distinct("color").alias("colors"))
    return counts.join(products, [RUN], "left").select(
        RUN, F.coalesce("products", F.lit(0)).alias("products"), "styles", "colors", "avg_price",
        *[f"avg_{m}" for m in MATERIALS])


def _price_steps(history: DataFrame) -> DataFrame:
    prices = run_prices(history)
    w = Window.partitionBy("product_id").orderBy(RUN)
    return prices.select("product_id", RUN, "price",
                         F.lag(RUN).over(w).alias("prev_time"), F.lag("price").over(w).alias("prev_price"))


def price_changes(history: DataFrame) -> DataFrame:
    """Every change of a product's price between its consecutive priced runs."""
    steps = _price_steps(history)
    return steps.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "product_id", RUN, "prev_time", "prev_price", "price", (F.col("price") - F.col("prev_price")).alias("change"))


def price_distribution(history: DataFrame) -> DataFrame:
    """Per run and price point: how many distinct products sell at it."""
    return (history.where(F.col("product_price").isNotNull()).select(RUN, "product_price", "product_id").distinct()
            .groupBy(RUN, "product_price").agg(F.count("product_id").alias("products")))


def price_by_fit(history: DataFrame) -> DataFrame:
    """Price statistics per fit over the current catalogue."""
    latest = latest_products(history)
    return latest.groupBy("fit").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("product_price").alias("priced"),
        F.min("product_price").alias("min_price"),
        F.avg("product_price").alias("avg_price"),
        F.max("product_price").alias("max_price"),
    )


def assortment_rollup(history: DataFrame) -> DataFrame:
    """Current products by fit and colour, with a subtotal per fit and a grand total."""
    latest = latest_products(history)
    rolled = latest.rollup("fit", "color").agg(
        F.count(F.lit(1)).alias("products"), F.grouping_id().alias("g"))
    level = F.when(F.col("g") == 0, "fit_color").when(F.col("g") == 1, "fit").otherwise("all")
    return rolled.select(level.alias("level"), "fit", "color", "products")


def assortment_changes(history: DataFrame) -> DataFrame:
    """Per run after the first: products added, dropped and kept compared with the previous run."""
    pairs = run_products(history)
    runs = pairs.select(RUN).distinct()
    order = Window.orderBy(RUN)
    # The run calendar is small (one row per run), so ordering it in one partition is cheap.
    linked = runs.select(RUN, F.lag(RUN).over(order).alias("prev_run"))
    now = pairs.join(linked, [RUN])
    prev = pairs.select(F.col(RUN).alias("prev_run"), "product_id", F.lit(True).alias("was"))
    kept = now.join(prev, ["prev_run", "product_id"], "left")
    current = kept.groupBy(RUN, "prev_run").agg(
        F.count(F.lit(1)).alias("products"), F.count("was").alias("kept"))
    prev_sizes = pairs.groupBy(F.col(RUN).alias("prev_run")).agg(F.count(F.lit(1)).alias("prev_products"))
    return (current.where(F.col("prev_run").isNotNull()).join(prev_sizes, ["prev_run"])
            .select(RUN, "products", (F.col("products") - F.col("kept")).alias("added"),
                    (F.col("prev_products") - F.col("kept")).alias("dropped"), "kept"))


def product_lifespan(history: DataFrame) -> DataFrame:
    """Per product: first and last sighting, runs seen, runs missed in between, span in days."""
    pairs = run_products(history)
    runs = pairs.select(RUN).distinct()
    numbered = runs.select(RUN, F.row_number().over(Window.orderBy(RUN)).alias("n"))
    spans = pairs.join(numbered, [RUN]).groupBy("product_id").agg(
        F.min(RUN).alias("first_seen"), F.max(RUN).alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("runs_seen"),
        F.min("n").alias("lo"), F.max("n").alias("hi"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("first_seen"), F.col("last_seen")) / 86400)
    return spans.select(
        "product_id", "first_seen", "last_seen", "runs_seen",
        ((F.col("hi") - F.col("lo") + 1) - F.col("runs_seen")).cast("int").alias("missed"),
        days.cast("int").alias("span_days"))


def price_validity_intervals(history: DataFrame) -> DataFrame:
    """Each product's price as consecutive validity intervals, the current one open-ended."""
    steps = _price_steps(history)
    starts = steps.withColumn("new", (F.col("prev_price").isNull() | (F.col("price") != F.col("prev_price")))
                              .cast("int"))
    w = Window.partitionBy("product_id").orderBy(RUN)
    grouped = starts.withColumn("interval", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = grouped.groupBy("product_id", "interval").agg(
        F.min(RUN).alias("valid_from"), F.first("price").alias("price"),
        F.count(F.lit(1)).cast("int").alias("observations"))
    nxt = Window.partitionBy("product_id").orderBy("valid_from")
    return intervals.select("product_id", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"),
                            "price", "observations")


def markdown_share(history: DataFrame) -> DataFrame:
    """Per run: products priced, those below their highest price ever, and the share."""
    prices = run_prices(history)
    peak = prices.groupBy("product_id").agg(F.max("price").alias("peak"))
    return prices.join(peak, ["product_id"]).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("price") < F.col("peak")).alias("marked_down"),
    ).withColumn("share", F.col("marked_down") / F.col("products"))


def price_index(history: DataFrame) -> DataFrame:
    """A chained price index: each priced run against the previous priced run, on products priced in both."""
    prices = run_prices(history)
    runs = prices.select(RUN).distinct()
    linked = runs.select(RUN, F.lag(RUN).over(Window.orderBy(RUN)).alias("prev_run"))
    now = prices.join(linked, [RUN])
    prev = prices.select(F.col(RUN).alias("prev_run"), "product_id", F.col("price").alias("prev_price"))
    matched = now.join(prev, ["prev_run", "product_id"]).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("matched"),
        (F.avg("price") / F.avg("prev_price")).alias("ratio"))
    per_run = linked.join(matched, [RUN], "left").select(
        RUN, F.coalesce("matched", F.lit(0)).alias("matched"), F.coalesce("ratio", F.lit(1.0)).alias("ratio"))
    # Chain the ratios over the run calendar: a product of ratios is exp of a sum of logs.
    chained = F.exp(F.sum(F.log("ratio")).over(Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, 0)))
    return per_run.select(RUN, "matched", "ratio", chained.alias("index"))


def colour_share_trend(history: DataFrame) -> DataFrame:
    """Per run and colour: products with a row of that colour and their share of the run's products."""
    totals = run_products(history).groupBy(RUN).agg(F.count(F.lit(1)).alias("products"))
    with_color = (history.where(F.col("color").isNotNull() & F.col("product_id").isNotNull())
                  .select(RUN, "color", "product_id").distinct()
                  .groupBy(RUN, "color").agg(F.count(F.lit(1)).alias("with_color")))
    return with_color.join(totals, [RUN]).select(
        RUN, "color", "with_color", (F.col("with_color") / F.col("products")).alias("share"))


def new_colour_launches(history: DataFrame) -> DataFrame:
    """Colours a style gained after its launch run: when each first appeared and its variants."""
    styled = history.where(F.col("style_id").isNotNull())
    launch = styled.groupBy("style_id").agg(F.min(RUN).alias("launch"))
    colours = styled.where(F.col("color").isNotNull()).groupBy("style_id", "color").agg(
        F.min(RUN).alias("first_seen"), F.count_distinct("product_id").alias("variants"))
    at_launch = (styled.join(launch, ["style_id"]).where(F.col(RUN) == F.col("launch"))
                 .where(F.col("color").isNotNull()).select("style_id", "color").distinct())
    return colours.join(at_launch, ["style_id", "color"], "left_anti").select(
        "style_id", "color", "first_seen", "variants")


def style_color_counts(history: DataFrame) -> DataFrame:
    """Per style and run: the sorted distinct colours and the number of variants."""
    styled = history.where(F.col("style_id").isNotNull())
    colours = (styled.where(F.col("color").isNotNull()).select("style_id", RUN, "color").distinct()
               .groupBy("style_id", RUN).agg(F.array_sort(F.collect_list("color")).alias("colors")))
    variants = styled.groupBy("style_id", RUN).agg(F.count_distinct("product_id").cast("int").alias("n_variants"))
    colors = F.coalesce(F.col("colors"), F.array().cast("array<string>"))
    return variants.join(colours, ["style_id", RUN], "left").select(
        "style_id", RUN, F.size(colors).cast("int").alias("n_colors"), "n_variants", colors.alias("colors"))


def snapshot_diff(history: DataFrame, run_a=None, run_b=None) -> DataFrame:
    """Product-by-product comparison of two runs (default: the last two)."""
    runs = history.select(RUN).distinct()
    if run_b is None:
        run_b = runs.agg(F.max(RUN)).scalar()
    if run_a is None:
        run_a = runs.where(F.col(RUN) < run_b).agg(F.max(RUN)).scalar()
    compared = [c for c in schemas.HISTORY_COLUMNS if c not in ("product_id", RUN)]
    a = latest_products(history.where(F.col(RUN) == run_a)).alias("a")
    b = latest_products(history.where(F.col(RUN) == run_b)).alias("b")
    joined = a.join(b, F.col("a.product_id") == F.col("b.product_id"), "full")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("a.product_id").isNull(), "added")
              .when(F.col("b.product_id").isNull(), "removed").otherwise("changed"))
    out = joined.select(
        F.coalesce("a.product_id", "b.product_id").alias("product_id"), change.alias("change"),
        F.when(change == "changed", F.array_sort(differs)).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def size_profile(history: DataFrame) -> DataFrame:
    """Per size worn over the current catalogue: products, those measured, model heights."""
    latest = latest_products(history)
    height = F.col("size_number").try_cast("int")
    return latest.groupBy("size_model").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("size_number").alias("measured"),
        F.min(height).alias("min_height"),
        F.avg(height).alias("avg_height"),
        F.max(height).alias("max_height"),
    )


def material_blend_mix(history: DataFrame) -> DataFrame:
    """Current products by which tracked materials they contain ('cotton+spandex', 'none')."""
    latest = latest_products(history)
    names = F.array_compact(F.array(*[F.when(F.col(m) > 0, F.lit(m)) for m in MATERIALS]))
    blend = F.when(F.size(names) > 0, F.array_join(names, "+")).otherwise("none")
    total = latest.agg(F.count(F.lit(1))).scalar()
    return latest.groupBy(blend.alias("blend")).agg(F.count(F.lit(1)).alias("products")).withColumn(
        "share", F.col("products") / total)


def name_variants(history: DataFrame) -> DataFrame:
    """Styles sold under more than one product name."""
    names = (history.where(F.col("style_id").isNotNull() & F.col("product_name").isNotNull())
             .select("style_id", "product_name").distinct()
             .groupBy("style_id").agg(F.array_sort(F.collect_list("product_name")).alias("names")))
    return names.where(F.size("names") >= 2).select("style_id", F.size("names").cast("int").alias("n_names"), "names")


def style_price_spread(history: DataFrame) -> DataFrame:
    """Per style and run: how far prices differ across the style's colour variants.

    Each variant's price in the run is its lowest non-null price there; styles
    whose variants sell at several prices show how colour drives price.
    """
    prices = run_prices(history).where(F.col("product_id").isNotNull()).withColumn(
        "style_id", F.left(F.col("product_id"), F.greatest(F.length("product_id") - 3, F.lit(0))))
    return prices.groupBy("style_id", RUN).agg(
        F.count(F.lit(1)).alias("variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.max("price") - F.min("price")).alias("spread"),
        F.count_distinct("price").alias("distinct_prices"),
    )


def colour_price_premium(history: DataFrame) -> DataFrame:
    """Per colour over the current catalogue: its products' average price against their styles' averages.

    premium is the average, over the colour's priced products, of the product's
    price minus the average price of its style; a positive premium means the
    colour sells above its styles' usual price.
    """
    latest = latest_products(history).where(F.col("product_price").isNotNull() & F.col("style_id").isNotNull())
    styles = latest.groupBy("style_id").agg(F.avg("product_price").alias("style_avg"))
    return (latest.where(F.col("color").isNotNull()).join(styles, ["style_id"])
            .groupBy("color").agg(
                F.count(F.lit(1)).alias("products"),
                F.avg("product_price").alias("avg_price"),
                F.avg(F.col("product_price") - F.col("style_avg")).alias("premium")))


def size_availability(history: DataFrame) -> DataFrame:
    """Per style and run: the model sizes shown across its colour variants, sorted, and how many."""
    rows = history.where(F.col("style_id").isNotNull() & F.col("size_model").isNotNull())
    sizes = (rows.select("style_id", RUN, "size_model").distinct()
             .groupBy("style_id", RUN).agg(F.array_sort(F.collect_list("size_model")).alias("sizes")))
    return sizes.select("style_id", RUN, F.size("sizes").cast("int").alias("n_sizes"), "sizes")
