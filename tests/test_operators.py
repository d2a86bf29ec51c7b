"""Generic operators and plan properties."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from shelfscan.operators import extract, history, reshape, variants
from shelfscan.sources import tables
from tests import storefront as sf


def test_window_and_array_forward_fill_agree(spark):
    parsed = extract.parsed_captures(sf.captures(spark, sf.golden_pages()))
    lines = reshape.page_lines(parsed)
    # The array form already carries values down; blank them after the first line and refill by window.
    cols = reshape.LINE_COLUMNS
    blanked = lines.select("scrapy_time", "url", "line",
                           *[F.when(F.col("line") == 0, F.col(c)).alias(c) for c in cols])
    refilled = reshape.forward_fill(blanked, ["scrapy_time", "url"], "line", cols)
    # Only values that do not change down the page survive blanking, so compare those columns.
    stable = lines.groupBy("scrapy_time", "url").agg(*[F.count_distinct(c).alias(c) for c in cols]).collect()
    keep = [c for c in cols if all((r[c] or 0) <= 1 for r in stable)]
    assert keep
    got = sorted(tuple(r) for r in refilled.select("url", "line", *keep).collect())
    want = sorted(tuple(r) for r in lines.select("url", "line", *keep).collect())
    assert got == want


def test_keep_last_picks_the_last_row_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", None, "w"), ("b", 1, "v")],
                               "k string, t int, v string")
    got = sorted(tuple(r) for r in history.keep_last(df, ["k"], ["t"]).collect())
    assert got == [("a", 3, "y"), ("b", 1, "v")]


def test_job_parses_each_page_once(spark, tables_tiny):
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_tiny))
    raw = variants.collect_variants(parsed)
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "html:string" not in plan
    staged_plan = extract.parsed_captures(
        tables.page_captures(spark, tables_tiny), staged=False)._jdf.queryExecution().executedPlan().toString()
    assert staged_plan.count("MapInArrow") == 1


def test_filters_and_columns_reach_the_scan(spark, tables_tiny):
    from shelfscan.plans import pipeline
    captures = tables.page_captures(spark, tables_tiny)
    run = pipeline.earliest_run(captures)
    mine = captures.where(F.col("scrapy_time").startswith(run[:16]))
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(scrapy_time), StringStartsWith(scrapy_time" in plan
    pruned = tables.raw_extracts(spark, tables_tiny).select("product_price")
    assert "ReadSchema: struct<product_price:string>" in pruned._jdf.queryExecution().executedPlan().toString()


def test_pages_are_parsed_a_few_at_a_time():
    pages = [f"<h1>{i}</h1>" for i in range(1000)]
    batch = pa.record_batch({"capture_id": range(1000), "scrapy_time": ["2025-01-01 00:00"] * 1000, "url": ["u"] * 1000, "html": pages})
    selectors = (extract.Selector("found", "h1"),)
    parsed = list(extract._page_parser(selectors, extract.parsed_schema(selectors))(iter([batch])))
    assert max(part.num_rows for part in parsed) <= extract.PAGES_AT_ONCE < 100
    assert [row["found"][0]["text"] for part in parsed for row in part.to_pylist()] == [str(i) for i in range(1000)]


def test_workers_receive_few_pages_at_once(spark, monkeypatch):
    def batch_sizes(captures, selectors):
        def sizes(batches):
            for batch in batches:
                yield pa.record_batch({"capture_id": batch.column(0)[:1], "scrapy_time": ["2025-01-01 00:00"], "url": [str(batch.num_rows)]})
        return captures.select("capture_id").mapInArrow(sizes, "capture_id long, scrapy_time string, url string")

    monkeypatch.setattr(extract, "parse_pages", batch_sizes)
    before = spark.conf.get(extract.BATCH_ROWS)
    received = [int(row.url) for row in extract.parsed_captures(spark.range(0, 1000, 1, 2).toDF("capture_id")).collect()]
    assert sum(received) == 1000 and max(received) <= extract.PAGES_AT_ONCE
    assert spark.conf.get(extract.BATCH_ROWS) == before
