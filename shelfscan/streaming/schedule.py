"""Alerts for listings that are not crawled within their usual interval.

The runs of each listing are kept in a table dealt out by listing. Every batch of
announcements works out the schedule of the listings it touches and compares all open
deadlines with the latest run of any listing, so a lapse shows without waiting for the
listing's own next crawl. A log records when each alert was raised or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.functions import scalars as S
from shelfscan.session import stage
from shelfscan.streaming.captures import _start
from shelfscan.streaming.tables import bucket, read_partitions, read_table, replace_partitions

RUN = "scrapy_time"
BUCKETS = 64
#: A run is late once this many usual intervals have passed.
PATIENCE = 1.5
SCHEDULE = "listing_url string, last_run timestamp_ntz, due_at timestamp_ntz, next_run timestamp_ntz, bucket int"
LOG = "listing_url string, last_run timestamp_ntz, raised boolean, batch bigint"
ALERT = ["listing_url", "last_run"]


def crawl_schedule(runs: DataFrame) -> DataFrame:
    """Per listing and run: when the next one is due (null after the first run) and when it came.

    ``runs`` has distinct (listing_url, last_run) and columns to keep. The usual interval
    is the median of the latest three gaps between runs, or of as many as there are.
    """
    in_order = Window.partitionBy("listing_url").orderBy("last_run")
    gapped = runs.withColumn("gap", F.col("last_run") - F.lag("last_run").over(in_order))
    gaps = F.array_sort(F.array_compact(F.array("gap", F.lag("gap", 1).over(in_order), F.lag("gap", 2).over(in_order))))
    usual = F.when(F.size("gaps") == 2, (F.col("gaps")[0] + F.col("gaps")[1]) / 2).when(F.size("gaps") == 3, F.col("gaps")[1]).otherwise(F.get("gaps", 0))
    timed = gapped.withColumn("next_run", F.lead("last_run").over(in_order)).withColumn("gaps", gaps)
    return timed.withColumn("due_at", F.col("last_run") + usual * PATIENCE).drop("gap", "gaps")


def overdue(schedule: DataFrame) -> DataFrame:
    """Runs whose successor came late, or has not come although another listing's run is later than it was due."""
    latest = schedule.agg(F.max("last_run")).scalar()
    return schedule.where(F.col("due_at") < F.coalesce("next_run", latest)).select("listing_url", "last_run", "due_at", "next_run")


def overdue_stream(manifest: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the crawl schedule and the alert log up to date while announcements stream in.

    An alert is raised once. It is withdrawn when a late announcement shows that the
    crawl was in time. A batch that is run again finds the log as it was before it.
    """
    base = state_dir.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.select("listing_url", S.run_time(RUN).alias("last_run")).where("listing_url is not null and last_run is not null")
               .withColumn("bucket", bucket("listing_url", BUCKETS)))
        known = read_partitions(spark, f"{base}/schedule", T.StructType.fromDDL(SCHEDULE), "bucket", new)
        runs = known.select("listing_url", "last_run", "bucket").unionByName(new).distinct()
        replace_partitions(stage(crawl_schedule(runs), "crawl-schedule"), f"{base}/schedule", "bucket")
        log = read_table(spark, f"{base}/log", T.StructType.fromDDL(LOG)).where(F.col("batch") < batch_id)
        before = log.groupBy(*ALERT).agg(F.max_by("raised", "batch").alias("was")).where("was")
        now = overdue(read_table(spark, f"{base}/schedule", T.StructType.fromDDL(SCHEDULE))).select(*ALERT, F.lit(True).alias("is"))
        changed = before.join(now, ALERT, "full_outer").where("was is null or is is null")
        entries = stage(changed.select(*ALERT, F.col("is").isNotNull().alias("raised"), F.lit(batch_id).cast("long").alias("batch")), "alerts")
        replace_partitions(entries, f"{base}/log", "batch", spark.range(batch_id, batch_id + 1).withColumnRenamed("id", "batch"))

    return _start(manifest.writeStream.foreachBatch(each), checkpoint, available_now)


def stored_overdue(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts that hold now, with the listing's next run where it has come by now."""
    return overdue(read_table(spark, f"{state_dir.rstrip('/')}/schedule", T.StructType.fromDDL(SCHEDULE)))


def alert_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert raised or withdrawn, by batch."""
    return read_table(spark, f"{state_dir.rstrip('/')}/log", T.StructType.fromDDL(LOG))
