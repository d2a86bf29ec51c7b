"""Listing, lookup and census queries against nested loops over the parsed pages."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfscan.operators import extract, listings, variants
from shelfscan.sources import tables
from shelfscan.functions.markup import Selector, select
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module")
def case(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_dir))
    return tables_dir, parsed, brute.load_pages(tables_dir)


def test_description_blocks(case):
    _, parsed, pages = case
    got = Counter((r.scrapy_time, r.url, r.block, r.label, tuple(r.vals))
                  for r in extract.description_blocks(parsed).collect())
    want = Counter((run, url, i, label, tuple(vals)) for (run, url), p in pages.items() if brute.is_product(url)
                   for i, (label, vals) in enumerate(brute.blocks(p)))
    assert got == want


def test_label_census(spark, case):
    tables_dir, parsed, pages = case
    known = {r["label"] for r in pq.read_table(f"{tables_dir}/known_labels.parquet").to_pylist()}
    got = {(r.label, r.pages, r.blocks, r.known)
           for r in extract.label_census(extract.description_blocks(parsed),
                                         tables.known_labels(spark, tables_dir)).collect()}
    page_sets, counts = defaultdict(set), Counter()
    for key, p in pages.items():
        if brute.is_product(key[1]):
            for label, _ in brute.blocks(p):
                page_sets[label].add(key)
                counts[label] += 1
    assert got == {(label, len(page_sets[label]), counts[label], label in known) for label in counts}


def test_variant_expansion(case):
    _, parsed, pages = case
    got = Counter(tuple(r) for r in variants.variant_expansion(parsed).collect())
    want = Counter()
    for (run, url), p in pages.items():
        if not brute.is_listing(url):
            continue
        for _, seed, *_ in brute.cards(p, url):
            seed_page = pages.get((run, brute.product_url(seed))) if seed else None
            if seed_page is None:
                continue
            for i, (vid, colour, _) in enumerate(brute.swatches(seed_page)):
                captured = vid is not None and (run, brute.product_url(vid)) in pages
                want[(run, seed, i, vid, colour, captured)] += 1
    assert got == want


def test_listing_rank_changes(case):
    _, parsed, pages = case
    got = {(r.scrapy_time, r.url, r.product_id): (r.position, r.prev_position, r.moved)
           for r in listings.listing_rank_changes(parsed).collect()}
    first = {}
    for (run, url), p in pages.items():
        for pos, code, *_ in brute.cards(p, url):
            if code is not None and (run, url, code) not in first:
                first[(run, url, code)] = pos
    runs_of = defaultdict(set)
    for (run, url) in pages:
        if brute.is_listing(url):
            runs_of[url].add(run)
    want = {}
    for (run, url, code), pos in first.items():
        earlier = sorted(r for r in runs_of[url] if r < run)
        prev = first.get((earlier[-1], url, code)) if earlier else None
        want[(run, url, code)] = (pos, prev, pos - prev if prev is not None else None)
    assert got == want


def test_category_assortment_and_listing_prices(case):
    _, parsed, pages = case
    got = {(r.scrapy_time, r.product_cat): (r.cards, r.products, r.avg_price)
           for r in listings.category_assortment(parsed).collect()}
    groups = defaultdict(list)
    for (run, url), p in pages.items():
        for _, code, cat, _, price, aligned in brute.cards(p, url):
            if code is not None and aligned:
                groups[(run, cat)].append((code, brute.price_of(price)))
    want = {}
    for key, items in groups.items():
        prices = [x for _, x in items if x is not None]
        want[key] = (len(items), len({c for c, _ in items}), sum(prices) / len(prices) if prices else None)
    assert got.keys() == want.keys()
    for key in want:
        g, w = got[key], want[key]
        assert g[:2] == w[:2] and (g[2] is None) == (w[2] is None)
        assert w[2] is None or abs(g[2] - w[2]) < 1e-9

    got_diff = {(r.scrapy_time, r.product_id): (r.listing_price, r.page_price)
                for r in listings.listing_vs_page_price(parsed).collect()}
    listed = defaultdict(list)
    for (run, url), p in pages.items():
        for _, code, _, _, price, aligned in brute.cards(p, url):
            if code is not None and aligned and brute.price_of(price) is not None:
                listed[(run, code)].append(brute.price_of(price))
    want_diff = {}
    for (run, code), prices in listed.items():
        page = pages.get((run, brute.product_url(code)))
        if page is None:
            continue
        page_price = brute.price_of(brute.fields(page)[1])
        if page_price is not None and min(prices) != page_price:
            want_diff[(run, code)] = (min(prices), page_price)
    assert got_diff == want_diff


def test_sustainable_materials_census(case):
    _, parsed, pages = case
    got = {(r.scrapy_time, r.material): (r.products, r.avg_percent)
           for r in listings.sustainable_materials_census(parsed).collect()}
    decl = re.compile(r"^(.*?)(\d+(?:\.\d+)?)%$", re.S)
    groups = defaultdict(list)
    for (run, url), p in pages.items():
        if not brute.is_product(url):
            continue
        for label, vals in brute.blocks(p):
            if label != "More sustainable materials":
                continue
            for v in vals:
                m = decl.match(v)
                if m:
                    groups[(run, m.group(1).strip())].append((url, float(m.group(2))))
    want = {k: (len({u for u, _ in v}), sum(x for _, x in v) / len(v)) for k, v in groups.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def test_capture_inventory(spark, case):
    tables_dir, _, _ = case
    got = {tuple(r) for r in listings.capture_inventory(tables.page_captures(spark, tables_dir)).collect()}
    rows = pq.read_table(f"{tables_dir}/page_captures.parquet").to_pylist()
    per_run = defaultdict(lambda: [0, set(), 0, 0, 0])
    seen = set()
    headline = Selector("h", "h1", "primary product-item-headline", attrs=(), first=True)
    for r in rows:
        run = brute.run_of(r["scrapy_time"])
        acc = per_run[run]
        acc[0] += 1
        acc[1].add(r["capture_id"])
        if r["capture_id"] in seen:
            continue
        seen.add(r["capture_id"])
        product = "/productpage." in r["url"]
        acc[2] += r["url"].endswith("/listing.html")
        acc[3] += product
        acc[4] += product and not select(r["html"], (headline,))["h"]
    want = {(run, a[0], len(a[1]), a[0] - len(a[1]), a[2], a[3], a[4]) for run, a in per_run.items()}
    assert got == want


def test_page_lookup(spark, case):
    tables_dir, parsed, pages = case
    announced = spark.createDataFrame(
        [(brute.run_of(r["scrapy_time"]), r["listing_url"])
         for r in pq.read_table(f"{tables_dir}/crawl_runs.parquet").to_pylist()],
        "scrapy_time timestamp_ntz, url string").distinct()
    got = {(r.scrapy_time, r.url): (r.kind, r.capture_id)
           for r in variants.page_lookup(parsed, announced).collect()}
    ids = {}
    for r in pq.read_table(f"{tables_dir}/page_captures.parquet").to_pylist():
        ids[(brute.run_of(r["scrapy_time"]), r["url"])] = r["capture_id"]
    rank = {"listing": 0, "seed": 1, "variant": 2}
    kinds = {}

    def mark(key, kind):
        if key not in kinds or rank[kind] < rank[kinds[key]]:
            kinds[key] = kind

    for row in announced.collect():
        mark((row.scrapy_time, row.url), "listing")
    for (run, url) in [k for k, v in kinds.items() if v == "listing"]:
        page = pages.get((run, url))
        if page is None:
            continue
        for _, seed, *_ in brute.cards(page):
            if seed is None:
                continue
            mark((run, brute.product_url(seed)), "seed")
            seed_page = pages.get((run, brute.product_url(seed)))
            if seed_page is None:
                continue
            for vid, _, _ in brute.swatches(seed_page):
                if vid is not None:
                    mark((run, brute.product_url(vid)), "variant")
    assert {k: v[0] for k, v in got.items()} == kinds
    assert {k: v[1] for k, v in got.items()} == {k: ids.get(k) for k in kinds}
