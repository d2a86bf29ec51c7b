"""Stored tables round-trip exactly; families, sketches and models meet their stated bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfscan import catalog, schemas
from shelfscan.operators import clean, extract, graph, learn, listings, sketches, variants
from shelfscan.operators import history as H
from shelfscan.plans import pipeline
from shelfscan.sources import history as store
from shelfscan.sources import tables
from tests import brute


def test_catalog_load_reads_back_exactly(spark, tables_tiny, scratch):
    captures = tables.page_captures(spark, tables_tiny)
    history = os.path.join(scratch, "history")
    back = pipeline.catalog_load(captures, history, os.path.join(scratch, "job"))
    rows = pipeline.catalog_snapshot(captures).clean
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, store.with_run_id(rows).collect()))
    assert back.schema == schemas.HISTORY
    assert any(r.product_id.startswith("0") for r in back.collect())
    # Each append adds a run once more; the table is kept, not recreated.
    again = pipeline.catalog_load(captures, history, os.path.join(scratch, "job2"))
    assert again.count() == 2 * back.count()
    assert os.path.isdir(os.path.join(scratch, "job", "rejects"))


def test_raw_backfill_replaces_runs_loaded_again(spark, tables_tiny, scratch):
    raw = tables.raw_extracts(spark, tables_tiny)
    path = os.path.join(scratch, "history")
    first = pipeline.raw_backfill(raw, path).count()
    assert pipeline.raw_backfill(raw, path).count() == first
    assert first == clean.clean_catalog(raw).count()


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Values made up for the test: commas, quotes, symbols, accents, leading zeros, empty text and nulls.
    rows = [("Slim fit", 'Cotton 98%, "Spandex" 2%', "0100001001", None, "32/34", "0100001", "001",
             "Décontracté Jeans", "$1,299.00", "Black/Washed ®", "2024-01-01 09:30"),
            (None, "", "0000000001", "Keep away, from fire", None, None, None, None, None, None, "2024-01-01 09:30")]
    df = spark.createDataFrame(rows, schemas.RAW)
    path = os.path.join(scratch, "csv")
    store.csv_write(df, path)
    back = store.csv_read(spark, path, schemas.RAW)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_history_dedup_overwrites_in_place(spark, tables_tiny, scratch):
    path = os.path.join(scratch, "stored")
    tables.catalog_history(spark, tables_tiny).write.parquet(path)
    stored = spark.read.schema(schemas.STORED_HISTORY).parquet(path)
    out = store.overwrite_table(H.history_dedup(stored), path)
    want = tables.catalog_history(spark, tables_tiny).distinct()
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, want.collect()))


def test_run_by_run_merge_equals_merging_everything_at_once(spark, tables_tiny, scratch):
    from shelfscan.plans.merge import merge_history_runs
    history = H.typed_history(tables.catalog_history(spark, tables_tiny))
    one_by_one = merge_history_runs(history, os.path.join(scratch, "a"), runs_per_merge=1)
    all_at_once = H.current_catalog(history.distinct())
    assert {tuple(r) for r in one_by_one.collect()} == {tuple(r) for r in all_at_once.collect()}


def test_colour_families_match_union_find(spark, tables_small):
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_small))
    got = {r.product_id: (r.family, r.family_size, r.styles_in_family)
           for r in graph.swatch_components(parsed).collect()}
    pages = brute.load_pages(tables_small)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (run, url), page in pages.items():
        if not brute.is_product(url):
            continue
        own = url.split("/productpage.")[1][:-len(".html")]
        find(own)
        for code, _, _ in brute.swatches(page):
            if code is not None:
                a, b = find(own), find(code)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    want = {}
    for nodes in members.values():
        fam = min(nodes)
        for n in nodes:
            want[n] = (fam, len(nodes), len({x[:-3] for x in nodes}))
    assert got == want


def test_sketch_bounds(spark, tables_small):
    raw = tables.raw_extracts(spark, tables_small)
    typed = clean.as_run(raw)
    exact = {r.scrapy_time: r for r in typed.groupBy("scrapy_time").agg(
        F.count_distinct("product_id").alias("p"), F.count_distinct("style_id").alias("s")).collect()}
    for r in sketches.approx_distinct_products(raw).collect():
        e = exact[r.scrapy_time]
        assert abs(r.products - e.p) <= 0.05 * e.p and abs(r.styles - e.s) <= 0.05 * e.s

    prices = defaultdict(list)
    for r in typed.select("scrapy_time", "product_price").collect():
        p = brute.price_of(r.product_price)
        if p is not None:
            prices[r.scrapy_time].append(p)
    for r in sketches.approx_price_quantiles(raw).collect():
        values = sorted(prices[r.scrapy_time])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

    colours = Counter(r.color for r in raw.select("color").collect() if r.color is not None)
    total = sum(colours.values())
    got = {r.color: r.rows for r in sketches.heavy_hitter_colors(raw).collect()}
    for colour, count in colours.items():
        if count >= 0.01 * total:
            assert colour in got and abs(got[colour] - count) <= 0.001 * total
        if count < 0.005 * total:
            assert colour not in got


def test_fit_model_beats_the_majority_class_on_held_out_rows(spark, tables_small):
    rows = learn._features(H.typed_history(tables.catalog_history(spark, tables_small)).distinct()).where(
        F.col("fit").isNotNull())
    train, test = rows.randomSplit([0.75, 0.25], seed=11)
    model, _ = learn.fit_classifier(train)
    scored = model.transform(test).where(F.col("label").isNotNull())
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
    majority = test.groupBy("fit").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_price_model_beats_the_mean_on_later_runs(spark, tables_small):
    report = learn.price_model(H.typed_history(tables.catalog_history(spark, tables_small))).collect()
    assert report
    rows = sum(r.rows for r in report)
    model_sq = sum(r.rmse ** 2 * r.rows for r in report) / rows
    base_sq = sum(r.baseline_rmse ** 2 * r.rows for r in report) / rows
    assert model_sq < base_sq


def test_price_model_learns_from_features_that_vary(spark, monkeypatch):
    # Products made up for the test: two names and colours over four runs.
    products = [(f"{i:010}", "0000000", "000", f"{kind}_jeans", colour, "Slim", price, None, None, 98, 0, 2, 0)
                for i, (kind, colour, price) in enumerate([("slim", "Blue", 20.0), ("wide", "Black", 40.0)] * 10)]
    runs = spark.createDataFrame([(run,) for run in range(1, 5)], "run int").select(F.make_timestamp_ntz(
        F.lit(2025), F.lit(1), "run", F.lit(0), F.lit(0), F.lit(0)).alias("scrapy_time"))
    layout = ("product_id string, style_id string, color_id string, product_name string, color string, fit string, product_price double, "
              "size_number string, size_model string, cotton int, polyester int, spandex int, elasterell int")
    learned = []
    fit = learn.GBTRegressor.fit
    monkeypatch.setattr(learn.GBTRegressor, "fit", lambda self, rows: learned.append(rows) or fit(self, rows))
    report = learn.price_model(spark.createDataFrame(products, layout).crossJoin(runs)).collect()
    assert report and all(r.rows == 20 and r.rmse < 1 < r.baseline_rmse for r in report)
    assert learned[0].first()["features"].size == 4
    # With nothing that varies, the model is the price itself.
    report = learn.price_model(spark.createDataFrame(products[:1], layout).crossJoin(runs)).collect()
    assert report and all(r.rows == 1 and r.rmse == 0 for r in report)


def test_material_clusters_cover_every_current_product(spark, tables_small):
    history = H.typed_history(tables.catalog_history(spark, tables_small))
    clusters = learn.material_clusters(history).collect()
    assert sum(c.products for c in clusters) == H.latest_products(history).count()


def test_listing_analytics_against_nested_loops(spark, tables_small):
    parsed = extract.parsed_captures(tables.page_captures(spark, tables_small))
    pages = brute.load_pages(tables_small)
    got = {(r.scrapy_time, r.url): (r.cards, r.names, r.prices) for r in listings.misaligned_listings(parsed).collect()}
    want = {}
    for key, page in pages.items():
        if page["listing"]:
            sizes = (len(page["cards"]), len(page["names"]), len(page["prices"]))
            if len(set(sizes)) > 1:
                want[key] = sizes
    assert got == want
    cov = {r.scrapy_time: (r.listed, r.reached) for r in listings.listing_coverage(parsed).collect()}
    listed, reached = defaultdict(set), defaultdict(set)
    for (run, url), page in pages.items():
        for _, code, *_ in brute.cards(page, url):
            if code is not None:
                listed[run].add(code)
    for r in variants.variant_expansion(parsed).collect():
        if r.variant_id is not None:
            reached[r.scrapy_time].add(r.variant_id)
    for run in set(listed) | set(reached):
        assert cov[run] == (len(listed[run]), len(reached[run]))


def test_entry_points_return_frames(spark, tables_tiny):
    assert catalog.capture_inventory(spark, tables_tiny).count() > 0
    assert set(pq.read_schema(f"{tables_tiny}/page_captures.parquet").names) >= {"capture_id", "html"}


def test_history_registers_as_a_catalogue_table(spark, tables_tiny, scratch):
    path = os.path.join(scratch, "history")
    rows = pipeline.raw_backfill(tables.raw_extracts(spark, tables_tiny), path)
    table = store.register_history(spark, "shelfscan_history_test", path)
    assert table.count() == rows.count()
    again = store.register_history(spark, "shelfscan_history_test", path)
    assert sorted(f.name for f in again.schema.fields) == sorted(f.name for f in schemas.HISTORY.fields)
