"""Streaming jobs: any batching, a restart and a replay give the batch answer."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.sources.history import with_run_id


def split_table(src: str, name: str, dest: str, parts: int, reverse: bool = True) -> list[str]:
    """Write a table as a folder of ``parts`` files, later rows first when ``reverse`` (so old runs arrive late)."""
    os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"{name}.parquet", f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, hidden(path))
    return paths


def hidden(path: str) -> str:
    """A name that Spark's readers pass over."""
    return os.path.join(os.path.dirname(path), "_" + os.path.basename(path))


def release(paths: list[str]) -> None:
    """Make prepared part files visible to the stream (a rename is atomic)."""
    for p in paths:
        os.rename(hidden(p), p)


@pytest.fixture()
def capture_parts(tables_tiny, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    table = pq.read_table(f"{tables_tiny}/page_captures.parquet")
    # Deliver some captures twice, in a later file.
    doubled = pa.concat_tables([table, table.slice(0, 20)])
    pq.write_table(doubled, os.path.join(scratch, "all.parquet"))
    paths = split_table(os.path.join(scratch, "all.parquet"), "page_captures", folder, 4)
    return folder, paths


@pytest.fixture()
def manifest_parts(tables_tiny, scratch):
    folder = os.path.join(scratch, "manifest")
    os.makedirs(folder)
    return folder, split_table(f"{tables_tiny}/crawl_runs.parquet", "crawl_runs", folder, 3)


def test_a_late_announcement_withdraws_its_alert(spark, scratch):
    from shelfscan.streaming import schedule as SS
    weeks = {"a": ["05", "12", "19"], "b": ["05", "12", "19", "26", "31"]}  # days of January, made up for the test

    def announce(rows):
        spark.createDataFrame([(k, f"2026-01-{day} 09:00", url, None) for k, (url, day) in enumerate(rows)], schemas.CRAWL_RUNS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        SS.overdue_stream(spark.readStream.schema(schemas.CRAWL_RUNS).parquet(f"{scratch}/in"), f"{scratch}/state", f"{scratch}/checkpoint")
        return [(r.listing_url, r.last_run.day) for r in SS.stored_overdue(spark, f"{scratch}/state").collect()]

    assert announce([(url, day) for url, days in weeks.items() for day in days]) == [("a", 19)]
    assert announce([("a", "26")]) == []
    log = SS.alert_log(spark, f"{scratch}/state").orderBy("batch").collect()
    assert [(r.listing_url, r.last_run.day, r.raised) for r in log] == [("a", 19, True), ("a", 19, False)]
