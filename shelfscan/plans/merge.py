"""A current-state catalogue kept by merging the history into it run by run.

The current table holds one row per product ever seen: its latest attributes
(as chosen for the latest products), first and last sighting, the number of
runs it was seen in, and whether it is in the newest run. Each run is upserted
in time order: new products are inserted, known ones updated. Merging run by
run and merging everything at once give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import scalars as S
from shelfscan.operators import history as H

RUN = "scrapy_time"


def merge_history_runs(history: DataFrame, table_path: str, runs_per_merge: int = 1) -> DataFrame:
    """Upsert the typed history into the current-state table at ``table_path``, run by run, in time order.

    The distinct history is first stored partitioned by run, so each merge reads
    only its own run's folder. Each merge reads the stored table, upserts the
    next run and writes a new version of the table, so a failed merge leaves the
    last good version. The run calendar is small (one value per crawl), so it is
    listed on the driver. ``runs_per_merge`` above 1 commits several consecutive
    runs at a time, with the same result.
    """
    spark = history.sparkSession
    base = table_path.rstrip("/")
    by_run = f"{base}/runs"
    history.distinct().withColumn("run_id", S.run_id(RUN)).write.partitionBy("run_id").parquet(by_run)
    stored = spark.read.parquet(by_run)
    runs = [r[0] for r in stored.select("run_id").distinct().orderBy("run_id").collect()]
    current = None
    for version, start in enumerate(range(0, len(runs), runs_per_merge), start=1):
        chunk = runs[start:start + runs_per_merge]
        run_rows = stored.where(F.col("run_id").isin(chunk)).drop("run_id")
        merged = H.merge_run(current, run_rows, single_run=len(chunk) == 1)
        path = f"{base}/v{version:05d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return H.current_catalog(history)
    return H.with_active(current)
