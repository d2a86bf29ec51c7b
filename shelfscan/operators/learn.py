"""Learned models over the catalogue history, with Spark MLlib.

Features come from the typed history: fit and colour (one-hot), the words of the
product name (hashed term counts), the four tracked material percentages and the
model height. Training and scoring run as distributed MLlib stages. With nothing to
learn from, every result is empty.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, StringIndexer, VarianceThresholdSelector, VectorAssembler,
                                VectorSlicer)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.operators.history import latest_products

RUN = "scrapy_time"
MATERIALS = schemas.MATERIALS
PRICE_ERRORS = "scrapy_time timestamp_ntz, rows bigint, rmse double, mae double, baseline_rmse double"
PREDICTED_FITS = "product_id string, scrapy_time timestamp_ntz, product_name string, predicted_fit string, confidence double"
#: Tree learning holds every feature of a row as a number of four bytes. A partition has about so many bytes of them at most.
TREE_PARTITION_BYTES = 32 << 20
BUNDLES = "colors array<string>, styles bigint, share double"
BLENDS = f"cluster int, products bigint, {', '.join(f'avg_{m} double' for m in MATERIALS)}, blend string"


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.split(F.coalesce("product_name", F.lit("")), "_").alias("name_words"),
        F.coalesce(F.col("size_number").try_cast("double"), F.lit(0.0)).alias("height"),
        F.col("size_number").isNull().cast("double").alias("no_height"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("double").alias(f"{m}_pct") for m in MATERIALS],
    )


def _later_runs(history: DataFrame, test_share: float) -> DataFrame:
    """Each distinct run with a flag marking the latest ``test_share`` of runs."""
    runs = history.select(RUN).distinct()
    ranked = runs.select(RUN, F.percent_rank().over(Window.orderBy(RUN)).alias("rank"))
    return ranked.select(RUN, (F.col("rank") >= 1 - test_share).alias("is_test"))


def price_model(history: DataFrame, test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """Train a price regressor on earlier runs and report its error on each later run.

    Per later run: rows scored, RMSE and MAE of the model, and the RMSE of always
    predicting the training mean, for comparison.
    """
    rows = _features(history.where(F.col("product_price").isNotNull()).distinct())
    rows = rows.join(_later_runs(rows, test_share), [RUN])
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    n_train, mean_price = train.agg(F.count(F.lit(1)), F.avg("product_price")).first()
    if not n_train:
        return history.sparkSession.createDataFrame([], PRICE_ERRORS)
    features = Pipeline(stages=[
        StringIndexer(inputCols=["fit", "color"], outputCols=["fit_i", "color_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["fit_i", "color_i"], outputCols=["fit_v", "color_v"], handleInvalid="keep"),
        HashingTF(inputCol="name_words", outputCol="name_v", numFeatures=1 << 12),
        VectorAssembler(inputCols=["fit_v", "color_v", "name_v", "height", "no_height"]
                        + [f"{m}_pct" for m in MATERIALS], outputCol="all_features"),
        VarianceThresholdSelector(featuresCol="all_features", outputCol="varying"),
    ]).fit(train)
    # No tree can split on a feature that is the same in all training rows, as most places for name words are.
    used = features.stages[-1].selectedFeatures or [0]
    features = PipelineModel([*features.stages[:-1], VectorSlicer(inputCol="all_features", outputCol="features", indices=used)])
    learned = features.transform(train).select("features", "product_price")
    partitions = math.ceil(n_train * len(used) * 4 / TREE_PARTITION_BYTES)
    if partitions > 1:
        learned = learned.repartition(max(partitions, history.sparkSession.sparkContext.defaultParallelism))
    model = GBTRegressor(featuresCol="features", labelCol="product_price", maxIter=30, maxDepth=4, seed=seed).fit(learned)
    scored = model.transform(features.transform(test))
    err = F.col("prediction") - F.col("product_price")
    return scored.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg((F.col("product_price") - mean_price) ** 2)).alias("baseline_rmse"),
    )


def fit_classifier(known: DataFrame, seed: int = 7):
    """A pipeline predicting fit from the name words and the material percentages."""
    stages = [
        StringIndexer(inputCol="fit", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="name_words", outputCol="name_v", numFeatures=1 << 18),
        VectorAssembler(inputCols=["name_v"] + [f"{m}_pct" for m in MATERIALS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(known)
    labels = model.stages[0].labels
    return model, labels


def fit_imputation(history: DataFrame, seed: int = 7) -> DataFrame:
    """Rows whose fit is missing, with the fit predicted from the rows whose fit is known."""
    rows = _features(history.distinct())
    known = rows.where(F.col("fit").isNotNull())
    missing = rows.where(F.col("fit").isNull())
    if known.isEmpty():
        return history.sparkSession.createDataFrame([], PREDICTED_FITS)
    model, labels = fit_classifier(known, seed)
    scored = model.transform(missing)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_fit", labels=labels)
    return to_label.transform(scored).select(
        "product_id", RUN, "product_name", "predicted_fit",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def material_clusters(history: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster the current products by material composition; one row per cluster with its typical blend."""
    latest = _features(latest_products(history))
    if latest.isEmpty():
        return history.sparkSession.createDataFrame([], BLENDS)
    cols = [f"{m}_pct" for m in MATERIALS]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(latest)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled)
    summary = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("products"),
        *[F.avg(c).alias(f"avg_{m}") for c, m in zip(cols, MATERIALS)],
    )
    parts = [F.when(F.round(F.col(f"avg_{m}")) > 0,
                    F.concat(F.lit(m + " "), F.round(F.col(f"avg_{m}")).cast("int").cast("string"), F.lit("%")))
             for m in MATERIALS]
    return summary.select(
        F.col("cluster").cast("int"), "products", *[f"avg_{m}" for m in MATERIALS],
        F.coalesce(F.nullif(F.array_join(F.array_compact(F.array(*parts)), " + "), F.lit("")), F.lit("none"))
        .alias("blend"))


def colour_bundles(history: DataFrame, least_share: float = 0.01, least_styles: int = 2) -> DataFrame:
    """Sets of two or more colours that enough styles offer together, found by FP-growth.

    ``share`` is that of all styles with a colour. FP-growth deals the styles out by
    colour, so no task counts all sets.
    """
    offered = history.where("style_id is not null and color is not null").groupBy("style_id").agg(F.collect_set("color").alias("items"))
    styles = offered.count()
    if not styles:
        return history.sparkSession.createDataFrame([], BUNDLES)
    # Half a style less than the bound keeps rounding from moving it.
    least = max(least_styles, math.ceil(styles * least_share - 1e-9)) - 0.5
    sets = FPGrowth(itemsCol="items", minSupport=min(least / styles, 1.0)).fit(offered).freqItemsets
    return sets.where((F.size("items") > 1) & (F.col("freq") >= least_styles)).select(
        F.array_sort("items").alias("colors"), F.col("freq").alias("styles"), (F.col("freq") / styles).alias("share"))
