"""Changes of a storefront's page templates, seen in the element structure of its pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.functions.markup import element_paths
from shelfscan.operators.extract import few_pages, few_pages_sent
from shelfscan.profile import DEFAULT, SiteProfile
from shelfscan.session import stage

RUN = "scrapy_time"
#: A path drifts when the share of pages that have it moves by more than this from one run to the next.
DRIFT = 0.5


def page_paths(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """(capture_id, scrapy_time, kind, paths): the distinct element paths of every page, copies of a capture counted once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            paths = pa.array([element_paths(html) for html in batch.column(3).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], paths], ["capture_id", "stamp", "product", "paths"])

    pages = captures.select("capture_id", F.col(RUN).alias("stamp"), S.is_product_url("url", profile).alias("product"), "html")
    read_pages = pages.mapInArrow(read, "capture_id long, stamp string, product boolean, paths array<string>").dropDuplicates(["capture_id"])
    return read_pages.select("capture_id", S.run_time("stamp").alias(RUN), F.when(F.col("product"), "product").otherwise("listing").alias("kind"), "paths")


def markup_drift(captures: DataFrame, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Per run, page kind and element path: the share of pages that have it, beside that of the run before.

    A path of either run has a row, so one that vanished shows too. Copies of a capture
    count once. The first run of a kind has nothing to drift from.
    """
    with few_pages_sent(captures.sparkSession):
        pages = stage(page_paths(captures, profile), "page-paths")
    runs = pages.groupBy("kind", RUN).agg(F.count(F.lit(1)).alias("all"))
    in_order = Window.partitionBy("kind").orderBy(RUN)
    runs = runs.select("kind", RUN, "all", F.lag(RUN).over(in_order).alias("before"), F.lead(RUN).over(in_order).alias("after"))
    found = pages.select("kind", RUN, F.explode("paths").alias("path")).groupBy("kind", RUN, "path").agg(F.count(F.lit(1)).alias("pages"))
    shares = found.join(runs, ["kind", RUN]).withColumn("share", F.col("pages") / F.col("all"))
    own = shares.select("kind", RUN, "path", "pages", "share", F.lit(0.0).alias("prev_share"))
    passed_on = shares.where("after is not null").select(
        "kind", F.col("after").alias(RUN), "path", F.lit(0).cast("long").alias("pages"), F.lit(0.0).alias("share"), F.col("share").alias("prev_share"))
    both = own.unionByName(passed_on).groupBy("kind", RUN, "path").agg(*[F.sum(c).alias(c) for c in ("pages", "share", "prev_share")])
    first = F.col("before").isNull()
    return both.join(runs.select("kind", RUN, "before"), ["kind", RUN]).select(
        RUN, "kind", "path", "pages", "share", F.when(~first, F.col("prev_share")).alias("prev_share"),
        (~first & (F.abs(F.col("share") - F.col("prev_share")) > DRIFT)).alias("drifted"))
