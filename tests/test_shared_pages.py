"""Element selection over the shared malformed web-page table (scripts, comments, unclosed tags)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfscan.functions.markup import Selector, select
from shelfscan.operators import extract
from tests.conftest import data_root


def test_counts_on_the_shared_pages(spark):
    path = os.path.join(data_root(), "sf0.01", "pages.parquet")
    rows = pq.read_table(path).to_pylist()
    sels = (Selector("h1", "h1"), Selector("ad", "div", "ad"), Selector("a", "a", attrs=()))
    totals = {s.name: 0 for s in sels}
    for r in rows:
        found = select(r["html"], sels)
        for s in sels:
            totals[s.name] += len(found[s.name])
    assert totals == {"h1": 250, "ad": 250, "a": 1413}

    pages = spark.read.parquet(path).select(
        F.col("page_id").alias("capture_id"), F.lit("2024-01-01 09:30").alias("scrapy_time"), "url", "html")
    parsed = extract.parse_pages(pages, sels)
    got = parsed.agg(*[F.sum(F.size(s.name)).alias(s.name) for s in sels]).first().asDict()
    assert got == totals


def test_text_has_no_script_or_comment_content(spark):
    path = os.path.join(data_root(), "sf0.01", "pages.parquet")
    rows = pq.read_table(path).to_pylist()
    body = Selector("body", "body", attrs=())
    for r in rows[:50]:
        html = r["html"]
        text = "".join(t for t, _ in select(html, (body,))["body"])
        assert "<!--" not in text and "<script" not in text
        if "&amp;" in html:
            assert "&amp;" not in text
