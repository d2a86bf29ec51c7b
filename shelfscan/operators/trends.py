"""Reports that follow the range over time: markdowns, launches and the weekly market.

Each one first reduces the history to one row per product and run, week or month,
with map-side combining. What is then gathered per product is at most one entry
per run or month of the calendar, however many rows the product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.operators.history import run_prices
from shelfscan.session import stage

RUN = "scrapy_time"
MAIN_COLORS = 10


def fit_price_trend(history: DataFrame) -> DataFrame:
    """Per run and fit: its products, those with a price, and their average lowest price.

    A product's price in a run is its lowest over all its rows; a product with two
    fits counts in both. A missing fit is a row of its own.
    """
    products = history.groupBy(RUN, "product_id").agg(
        F.min("product_price").alias("price"), F.collect_set(F.struct("fit")).alias("fits"))
    price = F.when(F.col("product_id").isNotNull(), F.col("price"))
    return (products.select(RUN, "product_id", price.alias("price"), F.explode("fits").alias("f"))
            .groupBy(RUN, F.col("f.fit").alias("fit"))
            .agg(F.count("product_id").alias("products"), F.count("price").alias("priced"), F.avg("price").alias("avg_price")))


def _follow(state: Column, seen: Column) -> Column:
    """The state after one more price: the last price, the open markdown and those that ended."""
    price, regular = seen["price"], state["regular"]
    lasts = regular.isNotNull() & (price < regular)
    opens = regular.isNull() & F.coalesce(price < state["last"], F.lit(False))
    ends = regular.isNotNull() & ~lasts
    ended = F.array(F.struct(state["started"].alias("started"), seen["run"].alias("ended"), regular.alias("regular_price"),
                             state["lowest"].alias("lowest_price"), state["n"].alias("observations")))
    return F.struct(
        price.alias("last"),
        F.when(lasts, regular).when(opens, state["last"]).alias("regular"),
        F.when(lasts, state["started"]).when(opens, seen["run"]).alias("started"),
        F.when(lasts, F.least(state["lowest"], price)).when(opens, price).alias("lowest"),
        F.when(lasts, state["n"] + 1).when(opens, F.lit(1)).otherwise(F.lit(0)).alias("n"),
        F.when(ends, F.concat(state["done"], ended)).otherwise(state["done"]).alias("done"))


def markdown_episodes(history: DataFrame) -> DataFrame:
    """Every markdown of every product: begin, end, regular price, lowest price and priced runs.

    A price below the one before opens a markdown from that earlier price; the first
    price at or above it ends the markdown. Further cuts belong to the open one.
    """
    prices = (run_prices(history).where(F.col(RUN).isNotNull()).groupBy("product_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.col(RUN).alias("run"), "price"))).alias("prices")))
    episode = ("struct<started:timestamp_ntz,ended:timestamp_ntz,regular_price:double,"
               "lowest_price:double,observations:int>")
    start = F.struct(
        F.lit(None).cast("double").alias("last"), F.lit(None).cast("double").alias("regular"),
        F.lit(None).cast("timestamp_ntz").alias("started"), F.lit(None).cast("double").alias("lowest"),
        F.lit(0).alias("n"), F.array().cast(f"array<{episode}>").alias("done"))

    def still_open(state: Column) -> Column:
        last = F.struct(state["started"].alias("started"), F.lit(None).cast("timestamp_ntz").alias("ended"),
                        state["regular"].alias("regular_price"), state["lowest"].alias("lowest_price"),
                        state["n"].alias("observations"))
        return F.when(state["regular"].isNotNull(), F.concat(state["done"], F.array(last))).otherwise(state["done"])

    return (prices.select("product_id", F.explode(F.aggregate("prices", start, _follow, still_open)).alias("e"))
            .select("product_id", "e.*"))


def launch_cohorts(history: DataFrame) -> DataFrame:
    """Of the products first seen in each month, how many were on sale in every later month that has a run."""
    seen = history.where(F.col(RUN).isNotNull()).select(
        "product_id", F.trunc(F.to_date(RUN), "month").alias("month")).distinct()
    months = seen.agg(F.collect_set("month").alias("months")).select("months").scalar()
    products = (seen.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.collect_set("month").alias("active")).withColumn("cohort", F.array_min("active")))
    active = (products.select("cohort", F.explode("active").alias("month")).groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = active.where(F.col("month") == F.col("cohort")).select("cohort", F.col("active").alias("products"))
    grid = (sizes.withColumn("months", months).select("cohort", "products", F.explode("months").alias("month"))
            .where(F.col("month") >= F.col("cohort")))
    age = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    found = F.coalesce("active", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", age.cast("int").alias("age"), "products", found.alias("active"),
        (found / F.col("products")).alias("share"))


def weekly_market_report(history: DataFrame) -> DataFrame:
    """Per week (from Monday): how many models, which colours, what materials and at what prices.

    The rows are first reduced to one per week, product, style and colour and staged;
    every figure is then computed from those.
    """
    dated = history.where(F.col(RUN).isNotNull()).withColumn(
        "week_start", F.date_sub(F.to_date(RUN), F.weekday(F.to_date(RUN))))
    facts = stage(dated.groupBy("week_start", "product_id", "style_id", "color").agg(
        *[F.max(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in schemas.MATERIALS],
        F.min("product_price").alias("low"), F.max("product_price").alias("high")), "weekly-facts")
    runs = dated.select("week_start", RUN).distinct().groupBy("week_start").agg(F.count(F.lit(1)).alias("runs"))
    prices = facts.groupBy("week_start").agg(F.min("low").alias("min_price"), F.max("high").alias("max_price"))
    styles = (facts.where(F.col("style_id").isNotNull()).select("week_start", "style_id", "color").distinct()
              .groupBy("week_start", "style_id").agg(F.count("color").alias("n"))
              .groupBy("week_start").agg(F.count(F.lit(1)).alias("models"), F.avg("n").alias("avg_colors_per_style")))
    products = (facts.where(F.col("product_id").isNotNull()).groupBy("week_start", "product_id")
                .agg(*[F.max(m).alias(m) for m in schemas.MATERIALS]).groupBy("week_start")
                .agg(F.count(F.lit(1)).alias("products"), *[F.avg(m).alias(f"avg_{m}") for m in schemas.MATERIALS]))
    per_color = (facts.where(F.col("color").isNotNull()).select("week_start", "color", "product_id").distinct()
                 .groupBy("week_start", "color").agg(F.count("product_id").alias("n")))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.col("n").desc(), "color"))
    main = (per_color.withColumn("place", place).where(F.col("place") <= MAIN_COLORS).groupBy("week_start")
            .agg(F.array_sort(F.collect_list(F.struct("place", "color"))).getField("color").alias("main_colors")))
    colors = per_color.groupBy("week_start").agg(F.count(F.lit(1)).alias("colors"))
    report = runs
    for part in (prices, styles, products, colors, main):
        report = report.join(part, ["week_start"], "left")
    none = F.lit(0).cast("bigint")
    return report.select(
        "week_start", "runs", *[F.coalesce(c, none).alias(c) for c in ("models", "products", "colors")],
        "avg_colors_per_style", F.coalesce("main_colors", F.array().cast("array<string>")).alias("main_colors"),
        *[f"avg_{m}" for m in schemas.MATERIALS], "min_price", "max_price")
