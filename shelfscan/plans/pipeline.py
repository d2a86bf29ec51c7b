"""The catalogue job end to end, and the jobs that build the history table.

captured pages ─ parse once (staged) ─┬─ listing cards → seeds
                                       ├─ seed pages → swatch edges
                                       └─ variant pages → lines ─ colour join → raw
raw ─ scalars ─ map-side grouping ─ per-product maximum ─► clean ─► history (partitioned by run_id)

The parsed pages are staged once in the shared checkpoint folder: three joins
read them, and the raw lines feed both the clean rows and the run metrics, so
staging both means no page is parsed twice and no join runs twice, and a lost
executor does not send the job back to the HTML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.operators import clean as C
from shelfscan.operators import extract as X
from shelfscan.operators import history as H
from shelfscan.operators import variants as V
from shelfscan.profile import DEFAULT, SiteProfile
from shelfscan.session import stage
from shelfscan.sources import history as store

RUN = "scrapy_time"


@dataclass
class Snapshot:
    """The parts of one catalogue job: raw lines, clean rows, rejected pages and run metrics."""

    raw: DataFrame
    clean: DataFrame
    rejects: DataFrame
    metrics: DataFrame


def catalog_snapshot(captures: DataFrame, profile: SiteProfile = DEFAULT,
                     listings: DataFrame | None = None, staged: bool = True) -> Snapshot:
    """Run the catalogue job over captured pages (every run they hold).

    ``listings`` (scrapy_time, url) limits the seeds to chosen listing pages.
    """
    return snapshot_of_pages(X.parsed_captures(captures, profile, staged=staged), profile, listings, staged)


def snapshot_of_pages(parsed: DataFrame, profile: SiteProfile = DEFAULT,
                      listings: DataFrame | None = None, staged: bool = True) -> Snapshot:
    """The catalogue job over pages that are parsed already."""
    raw = V.collect_variants(parsed, profile, listings)
    if staged:
        raw = stage(raw, "raw-lines")
    clean = C.clean_catalog(raw.drop("seed_id"), profile)
    if staged:
        clean = stage(clean, "clean-rows")
    rejects = V.page_rejects(parsed, profile, listings)
    metrics = C.run_metrics(raw.drop("seed_id"), clean, profile)
    return Snapshot(raw=raw, clean=clean, rejects=rejects, metrics=metrics)


def write_side_tables(snapshot: Snapshot, out_dir: str, replace_runs: bool = False) -> None:
    """Store the rejects and run metrics of a job under ``out_dir``, partitioned by run."""
    base = out_dir.rstrip("/")
    rejects = store.with_run_id(snapshot.rejects)
    metrics = store.with_run_id(snapshot.metrics)
    if replace_runs:
        store.history_replace_runs(rejects, f"{base}/rejects", rejects.schema)
        store.history_replace_runs(metrics, f"{base}/run_metrics", metrics.schema)
    else:
        store.history_append(rejects, f"{base}/rejects", rejects.schema)
        store.history_append(metrics, f"{base}/run_metrics", metrics.schema)


def run_catalog_job(captures: DataFrame, out_dir: str, profile: SiteProfile = DEFAULT,
                    listings: DataFrame | None = None) -> DataFrame:
    """The catalogue job with its side tables written; returns the clean rows."""
    snapshot = catalog_snapshot(captures, profile, listings)
    write_side_tables(snapshot, out_dir)
    return snapshot.clean


def catalog_load(captures: DataFrame, history_path: str, out_dir: str,
                 profile: SiteProfile = DEFAULT) -> DataFrame:
    """Run the job and append its rows to the history table; returns the table as read back."""
    spark = captures.sparkSession
    clean = run_catalog_job(captures, out_dir, profile)
    store.history_append(store.with_run_id(clean), history_path)
    return store.history_scan(spark, history_path)


def listing_snapshot(captures: DataFrame, run: str, listing_url: str, out_dir: str,
                     profile: SiteProfile = DEFAULT) -> DataFrame:
    """The job for one category: one run's captures, seeds only from one listing page.

    The run stamp comes from the caller (seconds optional), never from the clock.
    """
    spark = captures.sparkSession
    run_ts = S.run_time(F.lit(run))
    minute = run[:16]
    # The prefix test reaches the Parquet scan; the exact run test runs right after it.
    mine = captures.where(F.col(RUN).startswith(minute)).where(S.run_time(RUN) == run_ts)
    listings = spark.range(1).select(run_ts.alias(RUN), F.lit(listing_url).alias("url"))
    return run_catalog_job(mine, out_dir, profile, listings)


def earliest_run(captures: DataFrame) -> str:
    """The earliest run stamp in a capture table, written 'yyyy-MM-dd HH:mm:ss'."""
    first = captures.agg(F.min(S.run_time(RUN))).first()[0]
    return first.strftime("%Y-%m-%d %H:%M:%S")


def raw_backfill(raw: DataFrame, history_path: str, profile: SiteProfile = DEFAULT) -> DataFrame:
    """Clean saved raw exports and load them into the history, replacing any run loaded before."""
    spark = raw.sparkSession
    clean = C.clean_catalog(raw.select(*schemas.RAW_COLUMNS), profile)
    loaded = raw.select(S.run_id(S.run_time(RUN)).alias(store.PARTITION)).distinct()
    store.history_replace_runs(store.with_run_id(clean), history_path, loaded=loaded)
    return store.history_scan(spark, history_path)


def history_migration(stored: DataFrame, history_path: str) -> DataFrame:
    """The earlier database's rows in the typed layout, every row kept, written partitioned by run."""
    spark = stored.sparkSession
    typed = store.with_run_id(H.typed_history(stored))
    store.history_append(typed, history_path)
    return store.history_scan(spark, history_path)


def raw_archive(raw: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Unite saved raw exports and raw lines collected from pages in one table, every row kept; returns it as read back.

    Columns match by name; one that a source lacks (the exports have no ``seed_id``) is null there.
    """
    parts = [rows.withColumn(RUN, S.run_time(RUN) if rows.schema[RUN].dataType == schemas.S else F.col(RUN))
             .withColumn("source", F.lit(source)) for source, rows in (("raw", raw), ("pages", lines))]
    parts[0].unionByName(parts[1], allowMissingColumns=True).select(*schemas.RAW_ARCHIVE.names).write.parquet(path)
    return raw.sparkSession.read.schema(schemas.RAW_ARCHIVE).parquet(path)


def history_rebuild(stored: DataFrame, raw: DataFrame, captures: DataFrame, out_dir: str,
                    profile: SiteProfile = DEFAULT) -> DataFrame:
    """One history from the stored database, the cleaned raw exports and the captured pages."""
    spark = stored.sparkSession
    base = out_dir.rstrip("/")
    parts = [
        history_migration(stored, f"{base}/from_history").withColumn("source", F.lit("history")),
        raw_backfill(raw, f"{base}/from_raw", profile).withColumn("source", F.lit("raw")),
        catalog_load(captures, f"{base}/from_pages", f"{base}/pages_job", profile)
        .withColumn("source", F.lit("pages")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    schema = T.StructType(schemas.HISTORY.fields + [T.StructField("source", schemas.S)])
    store.history_append(union, f"{base}/history", schema)
    return store.history_scan(spark, f"{base}/history", schema)
