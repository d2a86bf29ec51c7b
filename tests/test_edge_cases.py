"""Edge cases of extraction and cleaning (all page content is made up for the tests)."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.operators import clean, extract, variants
from shelfscan.plans import pipeline
from shelfscan.profile import DEFAULT
from tests import storefront as sf


def values(spark, column, inputs, out_type="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {out_type}")
    return [r[0] for r in df.select(column).collect()]


def test_headline_names(spark):
    got = values(spark, S.headline_name("v"), ["5-Pocket Jeans", "Décontracté Jeans", "XL",
                                               "Slim Tapered Cropped Jeans", "Flexfit® Skinny Jeans"])
    assert got == ["Pocket Jeans", "Décontracté Jeans", None, "Slim Tapered Cropped", "Flexfit"]


def test_price_tokens_and_prices(spark):
    texts = ["$ 19.99", "$ 9.99", "$29.99 $19.99", "$1,299.00", "€19.99", "$5", "\n$24.99\n"]
    tokens = values(spark, S.price_token("v"), texts)
    assert tokens == ["19.99", ".99", "$29.99", ",299.00", "€19.99", None, "$24.99"]
    prices = values(spark, S.parse_price(S.price_token("v")), texts)
    assert prices == [19.99, 0.99, 29.99, None, None, None, 24.99]


def test_sizes(spark):
    sizes = ["The model is 189cm and wears a size 32/34", "1189cm", "One size", None,
             "The model is 183cm and wears a size M"]
    assert values(spark, S.size_number("v"), sizes) == ["189", "189", None, None, "183"]
    assert values(spark, S.size_model("v"), sizes) == ["32/34", None, None, None, None]


def test_part_labels_removed(spark):
    assert values(spark, S.strip_part_labels("v"), ["Pocket lining: Cotton 100%", "Shell: Cotton 98%, Pocket: X"]) \
        == ["Cotton 100%", "Cotton 98%, X"]


def test_slugs(spark):
    assert values(spark, S.name_slug("v"), ["Slim Tapered/Cropped", None]) == ["slim_tapered/cropped", None]
    assert values(spark, S.attribute_slug("v"), ["Black/Washed", "Light denim blue", None]) == \
        ["black_washed", "light_denim_blue", None]


@pytest.mark.parametrize("composition,expected", [
    ("Elasterell-P 8%, Cotton 92%", (92, 0, 0, 0)),
    ("Cotton blend", (0, 0, 0, 0)),
    ("Cotton 100%", (100, 0, 0, 0)),
    ("cotton 100%", (0, 0, 0, 0)),
    ("Cotton 77.5%, Polyester 21%, Spandex 1.5%", (77, 21, 1, 0)),
    ("Lyocell 50%, Polyester 30%, Cotton 19%, Spandex 1%", (0, 30, 0, 0)),
    (None, (0, 0, 0, 0)),
])
def test_material_slot_rules(spark, composition, expected):
    df = spark.createDataFrame([(composition,)], "composition string")
    cols = S.material_columns("composition")
    row = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert tuple(row) == expected


def test_any_slot_profile_finds_elasterell_first(spark):
    df = spark.createDataFrame([("Elasterell-P 8%, Cotton 92%",)], "composition string")
    cols = S.material_columns("composition", DEFAULT.any_slot())
    assert tuple(df.select(*[c.alias(n) for n, c in cols.items()]).first()) == (92, 0, 0, 8)


def test_run_stamps_with_and_without_seconds_are_one_run(spark):
    got = values(spark, S.run_time("v"), ["2024-01-01 09:30", "2024-01-01 09:30:00",
                                          "2024-01-01 09:30:00.000000", "2024-02-30 09:30", "bad"])
    run = datetime(2024, 1, 1, 9, 30)
    assert got == [run, run, run, None, None]
    assert values(spark, S.run_id(S.run_time("v")), ["2026-07-06 09:11"]) == [202607060911]


def test_misaligned_listing_pads_with_null(spark):
    html = sf.listing_page([("0000001001", "c", "One", "$1.00"), ("0000002001", "c", "Two", None),
                            ("0000003001", "c", "Three", "$3.00")])
    parsed = extract.parsed_captures(sf.captures(spark, [("2024-01-01 09:30", sf.LISTING_URL, html)]))
    rows = extract.listing_products(parsed).orderBy("position").collect()
    assert [r.product_price for r in rows] == ["$1.00", "$3.00", None]
    assert {r.aligned for r in rows} == {False}


def test_rejected_pages_and_kept_unknown_labels(spark):
    stamp = "2024-01-01 09:30"
    ok_blocks = [("Fit", ["Slim fit"]), ("Composition", ["Cotton 100%"]), ("Art. No.", ["0500005001"]),
                 ("Care", ["Machine wash"])]
    pages = {
        "0500005001": sf.Product("0500005001", "Good Jeans", "$10.00", [("0500005002", "Blue"),
                                 ("0500005003", "Red"), ("0500005004", "Grey"), ("0500005005", "Teal"),
                                 ("0500005006", "Pink")], "Black", ok_blocks),
        "0500005002": sf.Product("0500005002", None, "$10.00", [], "Blue", ok_blocks),
        "0500005003": sf.Product("0500005003", "Good Jeans", "$5", [], "Red", ok_blocks),
        "0500005004": sf.Product("0500005004", "Good Jeans", "$10.00", [], "Grey",
                                 [("Fit", ["Slim fit"]), ("Art. No.", ["0500005004"])]),
        "0500005005": sf.Product("0500005005", "XL", "$10.00", [], "Teal", ok_blocks),
    }
    listing = sf.listing_page([("0500005001", "c", "Good Jeans", "$10.00")])
    rows = [(stamp, sf.LISTING_URL, listing)] + [(stamp, sf.product_url(c), sf.product_page(p))
                                                  for c, p in pages.items()]
    snap = pipeline.catalog_snapshot(sf.captures(spark, rows))
    reasons = {r.url.split(".")[-2]: r.reason for r in snap.rejects.collect()}
    assert reasons == {"0500005002": "no_headline", "0500005003": "no_price", "0500005004": "no_composition",
                       "0500005005": "no_headline", "0500005006": "not_captured"}
    assert [r.product_id for r in snap.clean.collect()] == ["0500005001"]
    parsed = extract.parsed_captures(sf.captures(spark, rows))
    census = {r.label: r.known for r in extract.label_census(
        extract.description_blocks(parsed),
        spark.createDataFrame([("Fit", "fit"), ("Composition", "composition")], schemas.KNOWN_LABELS)).collect()}
    assert census["Care"] is False and census["Fit"] is True


def test_colour_missing_when_seed_lacks_the_variant_code(spark):
    stamp = "2024-01-01 09:30"
    seed = sf.Product("0600006001", "Some Jeans", "$10.00", [("0600006002", "Blue")], "Black",
                      [("Fit", ["Slim fit"]), ("Composition", ["Cotton 100%"]), ("Art. No.", ["0600006001"])])
    # The variant page states another article code than the one it was reached by.
    variant = sf.Product("0600006002", "Some Jeans", "$10.00", [], "Blue",
                         [("Fit", ["Slim fit"]), ("Composition", ["Cotton 100%"]), ("Art. No.", ["0600006009"])])
    rows = [(stamp, sf.LISTING_URL, sf.listing_page([("0600006001", "c", "Some Jeans", "$10.00")])),
            (stamp, sf.product_url(seed.code), sf.product_page(seed)),
            (stamp, sf.product_url(variant.code), sf.product_page(variant))]
    parsed = extract.parsed_captures(sf.captures(spark, rows))
    raw = {r.product_id: r.color for r in variants.collect_variants(parsed).collect()}
    assert raw == {"0600006001": "Black", "0600006009": None}
    misses = variants.color_misses(variants.collect_variants(parsed)).collect()
    assert [(m.seed_id, m.product_id, m.lines) for m in misses] == [("0600006001", "0600006009", 1)]


def test_two_fit_values_give_two_rows(spark):
    raw = spark.createDataFrame([
        ("Slim fit", "Cotton 100%", "0700007001", None, None, "0700007", "001", "Jeans", "$10.00", "Blue",
         "2024-01-01 09:30"),
        ("Skinny fit", "Cotton 100%", "0700007001", None, None, "0700007", "001", "Jeans", "$10.00", "Blue",
         "2024-01-01 09:30:00"),
    ], schemas.RAW)
    rows = clean.clean_catalog(raw).collect()
    assert sorted(r.fit for r in rows) == ["skinny_fit", "slim_fit"]
    assert {r.scrapy_time for r in rows} == {datetime(2024, 1, 1, 9, 30)}


def test_null_product_ids_are_dropped_and_counted_once(spark):
    raw = spark.createDataFrame([
        (None, "Cotton 100%", None, None, None, None, None, "Jeans", "$10.00", "Blue", "2024-01-01 09:30"),
        (None, "Cotton 100%", "0800008001", None, None, "0800008", "001", "Jeans", "$10.00", "Blue", "2024-01-01 09:30"),
    ], schemas.RAW)
    assert [r.product_id for r in clean.clean_catalog(raw).collect()] == ["0800008001"]
    m = clean.run_metrics(raw).first()
    assert (m.raw_rows, m.raw_products, m.clean_rows) == (2, 2, 1)


def test_clean_plan_runs_without_python(spark, tables_tiny):
    from shelfscan.sources import tables
    plan = clean.clean_catalog(tables.raw_extracts(spark, tables_tiny))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") <= 2
