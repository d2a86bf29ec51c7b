"""Page prices, shoppers' ways, categories and template changes against plain loops."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfscan import catalog, schemas
from shelfscan.functions import scalars as S
from shelfscan.functions.markup import element_paths
from shelfscan.operators import extract as X
from shelfscan.operators import graph as G
from shelfscan.operators import listings as L
from shelfscan.operators import templates
from shelfscan.sources import tables
from tests import storefront as shop


@pytest.fixture(scope="module")
def parsed(spark, tables_tiny):
    return X.parsed_captures(tables.page_captures(spark, tables_tiny))


def code_of(url):
    return url.rsplit("/productpage.", 1)[1].removesuffix(".html") if "/productpage." in url else None


def test_latest_page_price_before_each_card(parsed):
    shown = [(code_of(r.url), r.scrapy_time, r.price) for r in X.product_page_fields(parsed).where("price is not null").collect()]
    found = {(r.scrapy_time, r.url, r.position): r for r in L.price_at_capture(parsed).collect()}
    cards = X.listing_products(parsed).where("product_id is not null").collect()
    assert len(found) == len(cards) > 0
    for card in cards:
        before = [(t, -p) for code, t, p in shown if code == card.product_id and t <= card.scrapy_time]
        time, price = max(before, default=(None, None))
        row = found[card.scrapy_time, card.url, card.position]
        assert (row.page_time, row.page_price) == (time, None if price is None else -price)
        token = (card.product_price or "").replace("$", "")
        assert row.listing_price == (float(token) if card.aligned and token.strip().replace(".", "", 1).isdigit() else None)


def test_reach_equals_the_matrix_iteration(parsed):
    cards, links = defaultdict(Counter), defaultdict(lambda: defaultdict(set))
    for r in X.listing_products(parsed).where("product_id is not null").collect():
        cards[r.scrapy_time][r.product_id] += 1
    for r in X.color_swatches(parsed).where("product_id is not null").collect():
        if r.product_id != code_of(r.url):
            links[r.scrapy_time][code_of(r.url)].add(r.product_id)
    found = defaultdict(dict)
    for r in G.listing_reach(parsed).collect():
        found[r.scrapy_time][r.product_id] = r.reach
    assert found.keys() == cards.keys()
    for run, entries in cards.items():
        names = sorted(set(entries) | set(links[run]) | {p for to in links[run].values() for p in to})
        at = {name: k for k, name in enumerate(names)}
        start = np.array([entries[name] for name in names]) / entries.total()
        move = np.tile(start, (len(names), 1))
        for name, to in links[run].items():
            move[at[name]] *= 0.15
            move[at[name], [at[p] for p in to]] += 0.85 / len(to)
        share = start
        for _ in range(400):
            share = share @ move
        assert found[run] == {name: pytest.approx(share[at[name]], rel=1e-3) for name in names if share[at[name]] > 1e-15}
        assert sum(found[run].values()) == pytest.approx(1)


def test_categories_follow_the_listed_siblings(spark):
    other = "https://shop.example/shorts/listing.html"
    listing = shop.listing_page([(shop.A.code, "men_jeans", "A", "$1.00")])
    second = shop.listing_page([(shop.A.code, "men_shorts", "A", "$1.00"), (shop.C.code, "men_jeans", "C", "$1.00")])
    pages = [(shop.GOLDEN_STAMP, url, html) for url, html in ((shop.LISTING_URL, listing), (other, second))]
    pages += [(shop.GOLDEN_STAMP, shop.product_url(p.code), shop.product_page(p)) for p in (shop.A, shop.B, shop.C)]
    parsed = X.parsed_captures(shop.captures(spark, pages))
    snapshot = catalog.P.snapshot_of_pages(parsed)
    rows = L.catalog_with_categories(snapshot.clean, snapshot.raw, parsed)
    assert {r.product_id: r.categories for r in rows.collect()} == {
        shop.A.code: ["men_jeans", "men_shorts"], shop.B.code: ["men_jeans", "men_shorts"], shop.C.code: ["men_jeans"]}
    assert sorted(map(str, rows.drop("categories").collect())) == sorted(map(str, snapshot.clean.collect()))


def test_element_paths():
    html = '<HTML><body><main class="pdp"><p>a<br class="x">b<p class="">c</main><i/><ul class="a b"><li></ul></body>'
    assert element_paths(html) == ["html", "html/body", "html/body/i", "html/body/main.pdp", "html/body/main.pdp/p", "html/body/main.pdp/p/br.x",
                                   "html/body/main.pdp/p/p", "html/body/ul.a b", "html/body/ul.a b/li"]
    assert element_paths(None) == element_paths("no elements") == []


def test_a_changed_template_is_flagged_in_its_run_only(spark):
    old, new = '<div><b class="price">1</b></div>', '<div><span><b class="price">1</b></span></div>'
    runs = {"2026-01-05 09:00": [old] * 4, "2026-01-12 09:00:00": [old] * 3 + [new], "2026-01-19 09:00": [new] * 4, "2026-01-26 09:00": [new] * 5}
    pages = [(stamp, shop.product_url(f"{k:010}"), html) for stamp, htmls in runs.items() for k, html in enumerate(htmls)]
    captures = shop.captures(spark, [*pages, ("2026-01-19 09:00", shop.LISTING_URL, old)])
    rows = templates.markup_drift(captures.unionByName(captures)).collect()
    found = {(r.scrapy_time.day, r.path): r for r in rows if r.kind == "product"}
    assert {key for key, r in found.items() if r.drifted} == {(19, p) for p in ("div/b.price", "div/span", "div/span/b.price")}
    gone = found[19, "div/b.price"]
    assert (gone.pages, gone.share, gone.prev_share) == (0, 0.0, 0.75)
    assert found[12, "div/span"].prev_share == 0.0 and found[5, "div"].prev_share is None and (26, "div/b.price") not in found
    assert [(r.path, r.prev_share, r.drifted) for r in sorted(rows) if r.kind == "listing"] == [("div", None, False), ("div/b.price", None, False)]


def test_raw_archive_keeps_every_row_by_name(spark, tables_tiny):
    archive = catalog.raw_archive(spark, tables_tiny)
    raw, lines = tables.raw_extracts(spark, tables_tiny), catalog.collect_variants(spark, tables_tiny)
    names = [c for c in schemas.RAW_COLUMNS if c != "scrapy_time"]
    for source, rows, run in (("raw", raw.selectExpr("*", "null as seed_id"), S.run_time("scrapy_time")), ("pages", lines, lines.scrapy_time)):
        kept = archive.where(archive.source == source).select("seed_id", *names, "scrapy_time").collect()
        assert Counter(map(tuple, kept)) == Counter(map(tuple, rows.select("seed_id", *names, run).collect()))


def test_stamps_and_codes_that_end_in_a_line_feed(spark, tables_tiny):
    stamps = spark.createDataFrame([("2026-07-06 09:53\n",), ("2026-07-06 09:53:00\n",), ("2026-07-06 09:5x",), ("２026-07-06 09:53",), ("2026-07-06 09:53",)], "s string")
    assert [r[0] is None for r in stamps.select(S.run_time("s")).collect()] == [True, True, True, True, False]
    from shelfscan.operators.history import history_validation
    row = tables.catalog_history(spark, tables_tiny).where("product_price > 0").limit(1).withColumn("product_id", S.F.concat("product_id", S.F.lit("\n")))
    assert [r.reason for r in history_validation(row)[1].collect()] == ["bad_product_id"]


def test_material_profile_of_no_products(spark):
    from shelfscan.operators.reports import material_profile
    rows = material_profile(spark.createDataFrame([], schemas.CLEAN)).collect()
    assert [(r.material, r.products_with, r.products) for r in rows] == [(m, 0, 0) for m in schemas.MATERIALS]
