"""The Spark job against the nested-loop version, on real capture tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shelfscan.operators import clean, extract, reshape, variants
from shelfscan.sources import tables
from tests import brute
from tests.conftest import data_root


def folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.fixture(scope="module", params=folders())
def case(request, spark):
    tables_dir = os.path.join(data_root(), request.param)
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_dir)).cache()
    pages = brute.load_pages(tables_dir)
    yield parsed, pages
    parsed.unpersist()


def test_listing_cards(case):
    parsed, pages = case
    got = Counter((r.scrapy_time, r.url, r.position, r.product_id, r.product_cat, r.product_name,
                   r.product_price, r.aligned) for r in extract.listing_products(parsed).collect())
    want = Counter((run, url) + c for (run, url), p in pages.items() for c in brute.cards(p, url))
    assert got == want


def test_swatches(case):
    parsed, pages = case
    got = Counter((r.scrapy_time, r.url, r.position, r.product_id, r.color, r.active)
                  for r in extract.color_swatches(parsed).collect())
    want = Counter((run, url, i) + s for (run, url), p in pages.items() if brute.is_product(url)
                   for i, s in enumerate(brute.swatches(p)))
    assert got == want


def test_page_fields(case):
    parsed, pages = case
    got = Counter((r.scrapy_time, r.url, r.product_name, r.price_token, r.price)
                  for r in extract.product_page_fields(parsed).collect())
    want = Counter((run, url) + brute.fields(p) + (brute.price_of(brute.fields(p)[1]),)
                   for (run, url), p in pages.items() if brute.is_product(url))
    assert got == want


def test_page_lines(case):
    parsed, pages = case
    cols = reshape.LINE_COLUMNS
    got = Counter((r.scrapy_time, r.url, r.line) + tuple(r[c] for c in cols)
                  for r in reshape.page_lines(parsed).collect())
    want = Counter((run, url, i) + tuple(row[c] for c in cols) for (run, url), p in pages.items()
                   if brute.is_product(url) for i, row in brute.lines(p))
    assert got == want


def test_collected_variant_lines(case):
    parsed, pages = case
    got = Counter(tuple(r) for r in variants.collect_variants(parsed).collect())
    assert got == Counter(brute.collect_variants(pages))


def test_clean_rows_of_collected_lines(case):
    parsed, pages = case
    raw = variants.collect_variants(parsed).drop("seed_id")
    got = {tuple(r) for r in clean.clean_catalog(raw).collect()}
    want = brute.clean_catalog([r[1:] for r in brute.collect_variants(pages)])
    assert got == want


def test_rejects(case):
    parsed, pages = case
    got = {tuple(r) for r in variants.page_rejects(parsed).collect()}
    assert got == brute.rejects(pages)
