"""Market, composition, extraction and churn reports against plain loops and hand-written rows."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from shelfscan import schemas
from shelfscan.operators import extract, pages, trends
from shelfscan.sources import tables
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, request):
    tables_dir = os.path.join(data_root(), request.param)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {request.param} tables")
    return extract.parsed_captures(tables.page_captures(spark, tables_dir)), brute.load_pages(tables_dir)


def composition_pieces(value: str):
    part = None
    for slot, piece in enumerate(p.strip(" ") for p in value.split(",")):
        for label in ("Pocket lining", "Shell", "Lining", "Pocket"):
            if piece.startswith(label + ": "):
                part, piece = label, piece[len(label) + 2:]
                break
        if piece:
            share = re.search(r"[0-9]+(\.[0-9]+)?%\Z", piece)
            yield (slot, part, piece[:share.start()].strip(" "), float(share[0][:-1])) if share else (slot, part, piece, None)


def test_composition_pieces_written_by_hand():
    value = "Cotton 98%, Shell: Wool 1.5%, , Elastane, Pocket: 100%, Pocket lining: Cotton blend"
    assert list(composition_pieces(value)) == [
        (0, None, "Cotton", 98.0), (1, "Shell", "Wool", 1.5), (3, "Shell", "Elastane", None),
        (4, "Pocket", "", 100.0), (5, "Pocket lining", "Cotton blend", None)]


def test_garment_composition(case):
    parsed, found = case
    want = []
    for (run, url), page in found.items():
        if brute.is_product(url):
            values = next((vals for label, vals in brute.blocks(page) if label == "Composition"), [])
            want += [(run, url, line, *piece) for line, value in enumerate(values) for piece in composition_pieces(value)]
    assert want
    assert_same_rows(pages.garment_composition(parsed).collect(), want)


def test_garment_composition_of_a_made_up_value(spark):
    """The page is made up for this test."""
    value = "Cotton 98%, Shell: Wool 1.5%, , Elastane, Pocket: 100%, Pocket lining: Cotton blend"
    html = f'<div class="pdp-description-list-item"><dt>Composition</dt>\n<dd>{value}</dd></div>'
    url = brute.product_url("0000001001")
    captures = spark.createDataFrame([(1, "2026-07-06 09:53", url, html)], schemas.PAGE_CAPTURES)
    got = pages.garment_composition(extract.parsed_captures(captures)).drop("scrapy_time", "url", "line").collect()
    assert_same_rows(got, list(composition_pieces(value)))


def test_extraction_health(case):
    parsed, found = case
    labels = {"fit": "Fit", "composition": "Composition", "product_id": "Art. No.", "product_safety": "Product safety",
              "size": "Size"}
    runs = defaultdict(lambda: defaultdict(int))
    for (run, url), page in found.items():
        if brute.is_product(url):
            name, token = brute.fields(page)
            first = {}
            for label, vals in brute.blocks(page):
                first.setdefault(label, vals)
            readable = {"product_name": name is not None, "price": brute.price_of(token) is not None,
                        "color": bool(brute.swatches(page)), **{f: bool(first.get(text)) for f, text in labels.items()}}
            runs[run]["pages"] += 1
            for field, ok in readable.items():
                runs[run][field] += ok
    want, before = [], {}
    for run in sorted(runs):
        for field in ("product_name", "price", "color", *labels):
            share = runs[run][field] / runs[run]["pages"]
            want.append((run, field, runs[run]["pages"], runs[run][field], share, before.get(field)))
            before[field] = share
    assert_same_rows(pages.extraction_health(parsed).collect(), want)


def test_listing_churn_by_category(case):
    parsed, found = case
    listings = defaultdict(dict)
    for (run, url), page in found.items():
        if brute.is_listing(url) and page["listing"]:
            products = listings[url][run] = {}
            for _, code, category, *_ in brute.cards(page, url):
                if code is not None:
                    known = products.get(code)
                    products[code] = min((c for c in (known, category) if c is not None), default=None)
    counts = defaultdict(lambda: [0, 0, 0])
    for runs in listings.values():
        order = sorted(runs)
        for past, now in zip(order, order[1:]):
            for code, category in runs[now].items():
                counts[now, category][2 if code in runs[past] else 0] += 1
            for code in runs[past].keys() - runs[now].keys():
                counts[now, runs[past][code]][1] += 1
    assert counts
    assert_same_rows(pages.listing_churn_by_category(parsed).collect(), [(*key, *n) for key, n in counts.items()])


def weeks(rows: list[dict]) -> list[tuple]:
    """The weekly report by plain loops."""
    by_week = defaultdict(list)
    for r in rows:
        day = r["scrapy_time"].date()
        by_week[day - timedelta(days=day.weekday())].append(r)
    out = []
    for week, mine in by_week.items():
        values = lambda c: {r[c] for r in mine if r[c] is not None}
        per_style = [len({r["color"] for r in mine if r["style_id"] == s} - {None}) for s in values("style_id")]
        carried = {c: len({r["product_id"] for r in mine if r["color"] == c}) for c in values("color")}
        prices = values("product_price")
        best = [[max(r[m] for r in mine if r["product_id"] == p) for p in values("product_id")] for m in schemas.MATERIALS]
        out.append((week, len(values("scrapy_time")), len(values("style_id")), len(values("product_id")), len(carried),
                    sum(per_style) / len(per_style), sorted(carried, key=lambda c: (-carried[c], c))[:10],
                    *(sum(b) / len(b) for b in best), min(prices, default=None), max(prices, default=None)))
    return out


def test_weekly_market_report(spark):
    rows = []
    for n in range(400):
        style, color = n % 7, n * n % 13
        rows.append({"product_id": f"{style:07}{color:03}", "style_id": f"{style:07}", "color_id": f"{color:03}",
                     "product_name": "jeans", "color": None if color == 4 else f"colour_{color}", "fit": None,
                     "product_price": None if n % 5 == 0 or n % 40 > 30 else 10.0 + n % 11, "size_number": None, "size_model": None,
                     "cotton": n % 100, "polyester": 0, "spandex": n % 3, "elasterell": 0,
                     "scrapy_time": datetime(2025, 12, 28, 23, 59) + timedelta(hours=n // 2 * 5, minutes=n % 2)})
    history = spark.createDataFrame([tuple(r.get(f.name) for f in schemas.HISTORY.fields) for r in rows * 2], schemas.HISTORY)
    got = trends.weekly_market_report(history).collect()
    assert_same_rows(got, weeks(rows))
    assert min(r.week_start for r in got) == date(2025, 12, 22)


def test_markdown_episodes_written_by_hand(spark):
    """A further cut opens no new markdown, a price at the regular one ends it, and the last one stays open."""
    prices = [20.0, 15.0, 10.0, 18.0, None, 20.0, 19.0, 25.0, 25.0, 24.0]
    run = [datetime(2025, 1, 1 + n) for n in range(len(prices))]
    history = spark.createDataFrame([("a", p, t) for p, t in zip(prices, run)],
                                    "product_id string, product_price double, scrapy_time timestamp_ntz")
    assert_same_rows(trends.markdown_episodes(history).collect(), [
        ("a", run[1], run[5], 20.0, 10.0, 3), ("a", run[6], run[7], 20.0, 19.0, 1), ("a", run[9], None, 25.0, 24.0, 1)])
