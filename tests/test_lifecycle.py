"""Operators over the whole history against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from shelfscan import schemas
from shelfscan.operators import learn, sketches

RUNS = [datetime(2026, 1, 5, 9, 30) + timedelta(days=7 * k, minutes=k) for k in range(14)]


def history_of(spark, rows):
    """rows: dicts of the columns that matter; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.CLEAN.names) for r in rows], schemas.CLEAN)


@pytest.fixture(scope="module")
def random_rows():
    rng = random.Random(11)
    names = ["slim_jeans", "slim_jean", "slim_jeanz", "skinny", "skinnny", "é_loose", "e_loose", "a", "", None, "cargo_pants", "carg_pants_x"]
    rows = []
    for style in range(120):
        first = rng.randrange(len(RUNS))
        last = min(first + rng.randrange(6), len(RUNS) - 1)
        traits = {"product_name": rng.choice(names), "fit": rng.choice(["slim", None]), "cotton": rng.choice([98, 100]), "polyester": 0, "spandex": 2, "elasterell": 0}
        for color in range(rng.randrange(1, 4)):
            for run in range(first, last + 1):
                if rng.random() < 0.8:
                    row = {"product_id": f"{style:07}{color:03}", "style_id": f"{style:07}", "color_id": f"{color:03}", "color": rng.choice("rgbk") if color else None,
                           "product_price": rng.choice([9.99, 19.99, None]), "scrapy_time": RUNS[run], **traits}
                    rows += [row] * rng.choice([1, 1, 2])
    return rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_products_of_any_period_come_from_stored_sketches(spark, scratch):
    rng, rows = random.Random(4), []
    runs = [datetime(2025, month, day, 9) for month in (1, 2, 4, 9, 12) for day in (3, 20)]
    for k, run in enumerate(runs):
        rows += [{"product_id": f"p{p}", "scrapy_time": run} for p in rng.sample(range(500 * k, 500 * k + 3000), 1500)] * (1 + k % 2)
    sketches.run_sketches(history_of(spark, rows)).write.parquet(f"{scratch}/sketches")
    found = sketches.products_by_period(spark.read.parquet(f"{scratch}/sketches")).collect()
    assert len(found) == 15
    for r in found:
        inside = [x for x in rows if r.from_month <= x["scrapy_time"].date().replace(day=1) <= r.to_month]
        exact = len({x["product_id"] for x in inside})
        assert abs(r.products - exact) <= 0.05 * exact and r.runs == len({x["scrapy_time"] for x in inside})
    assert min(r.from_month for r in found) == date(2025, 1, 1)


def test_colour_bundles_equal_all_subsets(spark):
    rng, rows, styles = random.Random(6), [], {}
    for style in range(150):
        styles[style] = set(rng.sample(["red", "blue", "Blue", "é", "black", "tan"], rng.randrange(6)))
        rows += [{"product_id": "x", "style_id": str(style), "color": c, "scrapy_time": RUNS[0]} for c in styles[style]]
        rows.append({"product_id": "x", "style_id": str(style), "scrapy_time": RUNS[1]})
    coloured = [s for s in styles.values() if s]
    expected = {}
    for size in range(2, 7):
        for bundle in combinations(sorted({c for s in coloured for c in s}, key=str.encode), size):
            n = sum(set(bundle) <= s for s in coloured)
            if n >= max(2, math.ceil(len(coloured) / 100)):
                expected[bundle] = (n, pytest.approx(n / len(coloured)))
    found = learn.colour_bundles(history_of(spark, rows)).collect()
    assert {tuple(r.colors): (r.styles, r.share) for r in found} == expected and len(found) == len(expected)
