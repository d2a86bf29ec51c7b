"""The whole catalogue job on a hand-built storefront with hand-derived output."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from shelfscan.operators import clean, extract, variants
from shelfscan.plans import pipeline
from shelfscan.profile import DEFAULT
from tests import storefront as sf

RUN = datetime(2024, 1, 1, 9, 30)


def test_raw_lines_keep_every_seed_visit(spark):
    parsed = extract.parsed_captures(sf.captures(spark, sf.golden_pages()))
    raw = variants.collect_variants(parsed).collect()
    assert len(raw) == 9
    assert len({r.product_id for r in raw}) == 3
    per_product = {}
    for r in raw:
        per_product[r.product_id] = per_product.get(r.product_id, 0) + 1
    assert per_product == {"0100001001": 4, "0100001002": 4, "0200002001": 1}
    assert {r.scrapy_time for r in raw} == {RUN}


def test_history_rows_match_hand_derived_rows(spark):
    snap = pipeline.catalog_snapshot(sf.captures(spark, sf.golden_pages()))
    got = sorted(tuple(r)[:-1] for r in snap.clean.collect())
    assert got == sorted(sf.GOLDEN_HISTORY)
    assert {r.scrapy_time for r in snap.clean.collect()} == {RUN}


def test_seed_without_swatches_is_rejected(spark):
    snap = pipeline.catalog_snapshot(sf.captures(spark, sf.golden_pages()))
    rejects = [(r.url, r.reason) for r in snap.rejects.collect()]
    assert rejects == [(sf.product_url("0300003001"), "no_swatches")]


def test_run_metrics_count_raw_and_clean(spark):
    snap = pipeline.catalog_snapshot(sf.captures(spark, sf.golden_pages()))
    m = snap.metrics.collect()
    assert [(r.raw_rows, r.raw_columns, r.raw_products, r.clean_rows, r.clean_columns) for r in m] == [
        (9, 11, 3, 3, 14)]


def test_two_runs_together_equal_two_runs_apart(spark):
    second = "2024-01-08 09:30"
    both = sf.captures(spark, sf.golden_pages() + sf.golden_pages(second), start_id=1)
    together = pipeline.catalog_snapshot(both).clean.collect()
    apart = (pipeline.catalog_snapshot(sf.captures(spark, sf.golden_pages())).clean.collect()
             + pipeline.catalog_snapshot(sf.captures(spark, sf.golden_pages(second), start_id=100)).clean.collect())
    assert sorted(map(tuple, together)) == sorted(map(tuple, apart))


def test_duplicated_and_repartitioned_raw_rows_clean_the_same(spark):
    parsed = extract.parsed_captures(sf.captures(spark, sf.golden_pages()))
    raw = variants.collect_variants(parsed).drop("seed_id")
    base = sorted(map(tuple, clean.clean_catalog(raw).collect()))
    doubled = raw.unionByName(raw).repartition(7)
    assert sorted(map(tuple, clean.clean_catalog(doubled).collect())) == base


def test_copies_of_a_capture_count_once(spark):
    pages = sf.golden_pages()
    rows = sf.captures(spark, pages)
    doubled = rows.unionByName(rows.where(F.col("capture_id") <= 2))
    once = sorted(map(tuple, pipeline.catalog_snapshot(rows).clean.collect()))
    assert sorted(map(tuple, pipeline.catalog_snapshot(doubled).clean.collect())) == once


def test_another_listing_address_gives_the_same_rows(spark):
    other = replace(DEFAULT, listing_url_suffix="/index.html")
    pages = sf.captures(spark, sf.golden_pages())
    moved = pages.withColumn("url", F.regexp_replace("url", "/listing[.]html$", "/index.html"))
    got = sorted(tuple(r)[:-1] for r in pipeline.catalog_snapshot(moved, other).clean.collect())
    assert got == sorted(sf.GOLDEN_HISTORY)
