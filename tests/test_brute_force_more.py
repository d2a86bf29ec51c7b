"""More queries against nested loops: one listing's job, element selection, details, misses, families, rebuild."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfscan import catalog
from shelfscan.functions.markup import Selector, select
from shelfscan.operators import extract, graph, variants
from shelfscan.plans import pipeline
from shelfscan.sources import tables
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module")
def case(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_dir))
    return tables_dir, parsed, brute.load_pages(tables_dir)


def test_listing_snapshot_uses_only_that_listings_seeds(spark, case, scratch):
    tables_dir, _, pages = case
    captures = tables.page_captures(spark, tables_dir)
    run = pipeline.earliest_run(captures)
    listing = "https://shop.example/en_us/men/c00000/listing.html"
    got = {tuple(r) for r in pipeline.listing_snapshot(captures, run, listing, scratch).collect()}
    run_ts = brute.run_of(run)
    only = {k: v for k, v in pages.items() if k[0] == run_ts and (k[1] == listing or brute.is_product(k[1]))}
    want = brute.clean_catalog([r[1:] for r in brute.collect_variants(only)])
    assert got == want and got


def test_select_elements_default_selector(spark, case):
    tables_dir, _, _ = case
    got = Counter((r.capture_id, r.position, r.text, tuple(sorted(r.attrs.items())))
                  for r in catalog.select_elements(spark, tables_dir).collect())
    sel = Selector("s", "a", "link", within=("ul", "products-listing small"))
    want, seen = Counter(), set()
    for row in pq.read_table(f"{tables_dir}/page_captures.parquet").to_pylist():
        if row["capture_id"] in seen:
            continue
        seen.add(row["capture_id"])
        for i, (text, attrs) in enumerate(select(row["html"], (sel,))["s"]):
            want[(row["capture_id"], i, text, tuple(sorted(attrs.items())))] += 1
    assert got == want


def test_listing_with_details(case):
    _, parsed, pages = case
    got = Counter(tuple(r) for r in variants.listing_with_details(parsed).collect())
    details = defaultdict(set)
    for seed, fit, comp, pid, safety, size, style, cid, name, token, colour, run in brute.collect_variants(pages):
        details[(run, style)].add((colour, fit, comp, size, safety))
    want = Counter()
    for (run, url), p in pages.items():
        for pos, code, _, name, price, _ in brute.cards(p, url):
            if code is None:
                continue
            style = code[:-3]
            rows = details.get((run, style)) or {(None,) * 5}
            for colour, fit, comp, size, safety in rows:
                want[(run, url, pos, code, name, price, style, colour, fit, comp, size, safety)] += 1
    assert got == want


def test_color_misses(case):
    _, parsed, pages = case
    got = {(r.scrapy_time, r.seed_id, r.product_id): r.lines
           for r in variants.color_misses(variants.collect_variants(parsed)).collect()}
    want = Counter((r[11], r[0], r[3]) for r in brute.collect_variants(pages) if r[10] is None)
    assert got == dict(want)


def test_swatch_family_mismatch(case):
    _, parsed, _ = case
    components = graph.swatch_components(parsed)
    rows = components.collect()
    got = {(r.kind, r.family, r.style_id, r.n, tuple(r.members))
           for r in graph.swatch_family_mismatch(components).collect()}
    families, styles = defaultdict(set), defaultdict(set)
    for r in rows:
        families[r.family].add(r.product_id)
        styles[r.product_id[:-3]].add(r.family)
    want = set()
    for fam, members in families.items():
        if len({m[:-3] for m in members}) > 1:
            want.add(("mixed_family", fam, None, len(members), tuple(sorted(members))))
    for style, fams in styles.items():
        if len(fams) > 1:
            members = sorted(r.product_id for r in rows if r.product_id[:-3] == style)
            want.add(("split_style", None, style, len(members), tuple(members)))
    assert got == want


def test_history_rebuild_is_the_union_of_its_sources(spark, tables_tiny, scratch):
    stored = tables.catalog_history(spark, tables_tiny)
    raw = tables.raw_extracts(spark, tables_tiny)
    captures = tables.page_captures(spark, tables_tiny)
    rebuilt = pipeline.history_rebuild(stored, raw, captures, scratch)
    counts = {r.source: r["count"] for r in rebuilt.groupBy("source").count().collect()}
    assert counts == {
        "history": stored.count(),
        "raw": pipeline.raw_backfill(raw, os.path.join(scratch, "check-raw")).count(),
        "pages": pipeline.catalog_snapshot(captures).clean.count(),
    }
