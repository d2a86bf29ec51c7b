"""Ready-to-run catalogue queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables (``page_captures``, ``crawl_runs``, ``raw_extracts``, ``catalog_history``,
``known_labels``) and returns a DataFrame. Queries that store something write
to a new folder under the session's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import schemas
from shelfscan.functions import scalars as S
from shelfscan.operators import clean as C
from shelfscan.operators import extract as X
from shelfscan.operators import graph as G
from shelfscan.operators import history as H
from shelfscan.operators import learn as ML
from shelfscan.operators import lifecycle as LC
from shelfscan.operators import listings as L
from shelfscan.operators import pages as PG
from shelfscan.operators import reports as R
from shelfscan.operators import reshape as RS
from shelfscan.operators import sketches as K
from shelfscan.operators import templates as TP
from shelfscan.operators import trends as TR
from shelfscan.operators import variants as V
from shelfscan.plans import pipeline as P
from shelfscan.plans.merge import merge_history_runs
from shelfscan.profile import DEFAULT
from shelfscan.session import fresh_path
from shelfscan.sources import history as store
from shelfscan.sources import tables
from shelfscan.streaming import captures as SC
from shelfscan.streaming import manifest as SM
from shelfscan.streaming import reload as SR
from shelfscan.streaming import schedule as SS
from shelfscan.streaming import tables as ST

RUN = "scrapy_time"


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.spread(tables.page_captures(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str, pages: str = "all") -> DataFrame:
    """Parsed captures; ``pages`` = 'listing' or 'product' parses only those pages."""
    captures = _captures(spark, tables_dir)
    if pages == "listing":
        captures = X.listing_captures(captures, DEFAULT)
    elif pages == "product":
        captures = X.product_captures(captures, DEFAULT)
    return X.parsed_captures(captures, DEFAULT)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.typed_history(tables.catalog_history(spark, tables_dir))


def _announced(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = tables.crawl_runs(spark, tables_dir)
    return runs.select(S.run_time(RUN).alias(RUN), F.col("listing_url").alias("url")).distinct()


# --- the catalogue job ---------------------------------------------------------

def collect_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.collect_variants(_parsed(spark, tables_dir))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_catalog(tables.raw_extracts(spark, tables_dir))


def catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = _captures(spark, tables_dir)
    return P.run_catalog_job(captures, fresh_path(spark, "catalog-job"))


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "catalog-load")
    return P.catalog_load(_captures(spark, tables_dir), f"{out}/history", f"{out}/job")


def listing_snapshot(spark: SparkSession, tables_dir: str, run: str | None = None,
                     listing_url: str = "https://shop.example/en_us/men/c00000/listing.html") -> DataFrame:
    captures = _captures(spark, tables_dir)
    run = run or P.earliest_run(captures)
    return P.listing_snapshot(captures, run, listing_url, fresh_path(spark, "listing-job"))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.run_metrics(tables.raw_extracts(spark, tables_dir))


def page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.page_rejects(_parsed(spark, tables_dir))


# --- extraction ----------------------------------------------------------------

def listing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.listing_products(_parsed(spark, tables_dir, "listing"))


def color_swatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.color_swatches(_parsed(spark, tables_dir, "product"))


def variant_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.variant_expansion(_parsed(spark, tables_dir))


def product_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.product_page_fields(_parsed(spark, tables_dir, "product"))


def description_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.description_blocks(_parsed(spark, tables_dir, "product"))


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.page_lines(_parsed(spark, tables_dir, "product"))


def label_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = X.description_blocks(_parsed(spark, tables_dir, "product"))
    known = tables.known_labels(spark, tables_dir)
    return X.label_census(blocks, known)


def select_elements(spark: SparkSession, tables_dir: str, tag: str = "a", cls: str | None = "link",
                    within: tuple[str, str | None] | None = ("ul", "products-listing small")) -> DataFrame:
    captures = _captures(spark, tables_dir)
    return X.select_elements(captures, tag, cls, within)


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.page_lookup(_parsed(spark, tables_dir), _announced(spark, tables_dir))


def listing_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.listing_with_details(_parsed(spark, tables_dir))


def color_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.color_misses(V.collect_variants(_parsed(spark, tables_dir)))


# --- raw exports ---------------------------------------------------------------

def material_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.material_percentages(tables.raw_extracts(spark, tables_dir))


def material_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.material_max(tables.raw_extracts(spark, tables_dir))


def composition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.composition_audit(tables.raw_extracts(spark, tables_dir))


def price_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.price_token_audit(tables.raw_extracts(spark, tables_dir))


def raw_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_path(spark, "raw-csv")
    store.csv_write(tables.raw_extracts(spark, tables_dir), path)
    return store.csv_read(spark, path, schemas.RAW)


def raw_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.raw_backfill(tables.raw_extracts(spark, tables_dir), fresh_path(spark, "raw-backfill"))


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = V.collect_variants(_parsed(spark, tables_dir))
    return P.raw_archive(tables.raw_extracts(spark, tables_dir), lines, fresh_path(spark, "raw-archive"))


# --- stored history ------------------------------------------------------------

def history_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.history_migration(tables.catalog_history(spark, tables_dir), fresh_path(spark, "history"))


def history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.history_rebuild(tables.catalog_history(spark, tables_dir), tables.raw_extracts(spark, tables_dir),
                             _captures(spark, tables_dir), fresh_path(spark, "history-rebuild"))


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The job's own copy of the stored history is rewritten in place.
    path = fresh_path(spark, "stored-history")
    tables.catalog_history(spark, tables_dir).write.parquet(path)
    stored = spark.read.schema(schemas.STORED_HISTORY).parquet(path)
    return store.overwrite_table(H.history_dedup(stored), path)


def history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "history-validation")
    passing, failing = H.history_validation(tables.catalog_history(spark, tables_dir))
    passing.write.parquet(f"{out}/validated")
    failing.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("product_id", RUN, "reason")


def history_bloat_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_bloat_check(_history(spark, tables_dir))


def multi_row_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.multi_row_products(_history(spark, tables_dir))


def latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_products(_history(spark, tables_dir))


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00") -> DataFrame:
    return H.catalog_as_of(_history(spark, tables_dir), S.run_time(F.lit(as_of)))


def current_catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_history_runs(_history(spark, tables_dir), fresh_path(spark, "current-catalog"))


# --- reports -------------------------------------------------------------------

def model_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.model_count(_history(spark, tables_dir))


def color_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.color_variety(_history(spark, tables_dir))


def top_colors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_colors(_history(spark, tables_dir), k)


def material_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.material_profile(_history(spark, tables_dir))


def price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_range(_history(spark, tables_dir))


def catalog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.catalog_trend(_history(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_changes(_history(spark, tables_dir))


def price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_distribution(_history(spark, tables_dir))


def price_by_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_by_fit(_history(spark, tables_dir))


def assortment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.assortment_rollup(_history(spark, tables_dir))


def assortment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.assortment_changes(_history(spark, tables_dir))


def product_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_lifespan(_history(spark, tables_dir))


def price_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_validity_intervals(_history(spark, tables_dir))


def markdown_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.markdown_share(_history(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_index(_history(spark, tables_dir))


def colour_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.colour_share_trend(_history(spark, tables_dir))


def new_colour_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.new_colour_launches(_history(spark, tables_dir))


def style_color_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.style_color_counts(_history(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.snapshot_diff(_history(spark, tables_dir))


def size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.size_profile(_history(spark, tables_dir))


def material_blend_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.material_blend_mix(_history(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.name_variants(_history(spark, tables_dir))


def fit_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.fit_price_trend(_history(spark, tables_dir))


def markdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.markdown_episodes(_history(spark, tables_dir))


def launch_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.launch_cohorts(_history(spark, tables_dir))


def weekly_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.weekly_market_report(history_rebuild(spark, tables_dir))


# These read the whole rebuilt history: the stored database, the raw exports and the captured pages.

def relisted_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LC.relisted_models(history_rebuild(spark, tables_dir))


def product_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LC.product_survival(history_rebuild(spark, tables_dir))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, path = history_rebuild(spark, tables_dir), fresh_path(spark, "compacted-history")
    LC.compact_history(history).write.parquet(path)
    compacted = spark.read.parquet(path)
    LC.check_compaction(compacted, history)
    return compacted


def stored_run_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_path(spark, "run-sketches")
    K.run_sketches(history_rebuild(spark, tables_dir)).write.parquet(path)
    return K.products_by_period(spark.read.schema(K.RUN_SKETCHES).parquet(path))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LC.price_level_shifts(_history(spark, tables_dir))


def colour_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.colour_bundles(_history(spark, tables_dir))


# --- listings, captures and the manifest ---------------------------------------

def price_at_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.price_at_capture(_parsed(spark, tables_dir))


def catalog_with_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed(spark, tables_dir)
    snapshot = P.snapshot_of_pages(parsed)
    return L.catalog_with_categories(snapshot.clean, snapshot.raw, parsed)


def markup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.markup_drift(_captures(spark, tables_dir))


def listing_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_rank_changes(_parsed(spark, tables_dir))


def category_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.category_assortment(_parsed(spark, tables_dir, "listing"))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_coverage(_parsed(spark, tables_dir))


def listing_vs_page_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_vs_page_price(_parsed(spark, tables_dir))


def misaligned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.misaligned_listings(_parsed(spark, tables_dir, "listing"))


def capture_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.capture_inventory(_captures(spark, tables_dir))


def sustainable_materials_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sustainable_materials_census(_parsed(spark, tables_dir, "product"))


def run_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_freshness(tables.crawl_runs(spark, tables_dir))


def garment_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.garment_composition(_parsed(spark, tables_dir, "product"))


def extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.extraction_health(_parsed(spark, tables_dir, "product"))


def listing_churn_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.listing_churn_by_category(_parsed(spark, tables_dir, "listing"))


# --- colour families -------------------------------------------------------------

def swatch_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.swatch_components(_parsed(spark, tables_dir))


def swatch_family_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.swatch_family_mismatch(G.swatch_components(_parsed(spark, tables_dir)))


def listing_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.listing_reach(_parsed(spark, tables_dir))


# --- approximate aggregates ------------------------------------------------------

def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_products(tables.raw_extracts(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_price_quantiles(tables.raw_extracts(spark, tables_dir))


def heavy_hitter_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.heavy_hitter_colors(tables.raw_extracts(spark, tables_dir))


# --- learned models --------------------------------------------------------------

def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.price_model(_history(spark, tables_dir))


def fit_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.fit_imputation(_history(spark, tables_dir))


def material_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.material_clusters(_history(spark, tables_dir))


# --- streams ---------------------------------------------------------------------
# Each stream reads its table's files from the folder, runs until it has read
# everything available (a restart resumes from its checkpoint), and returns its
# state tables as read back.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def streaming_capture_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "capture-dedup")
    stream = ST.stream_table(spark, tables_dir, "page_captures", schemas.PAGE_CAPTURES)
    SC.dedup_captures(stream, state, checkpoint)
    return SC.stored_captures(spark, state)


def streaming_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "run-metrics")
    stream = ST.stream_table(spark, tables_dir, "page_captures", schemas.PAGE_CAPTURES)
    SC.run_metrics_stream(stream, state, checkpoint)
    return SC.stored_run_metrics(spark, state)


def streaming_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "price-alerts")
    stream = ST.stream_table(spark, tables_dir, "page_captures", schemas.PAGE_CAPTURES)
    SC.price_alerts_stream(stream, state, checkpoint)
    return SC.stored_price_alerts(spark, state)


def new_product_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "sightings")
    stream = ST.stream_table(spark, tables_dir, "page_captures", schemas.PAGE_CAPTURES)
    SC.sightings_stream(stream, state, checkpoint)
    return SC.stored_sightings(spark, state)


def daily_capture_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "daily-volume")
    stream = ST.stream_table(spark, tables_dir, "page_captures", schemas.PAGE_CAPTURES)
    SC.daily_volume_stream(stream, state, checkpoint)
    return SC.stored_daily_volume(spark, state)


def manifest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "manifest-dedup")
    stream = ST.stream_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS)
    SM.manifest_dedup(stream, state, checkpoint)
    return SM.stored_manifest_entries(spark, state)


def manifest_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "manifest-completeness")
    stream = ST.stream_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS)
    SM.manifest_completeness(stream, _captures(spark, tables_dir), state, checkpoint)
    return SM.stored_completeness(spark, state)


def incremental_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "incremental")
    stream = ST.stream_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS)
    SM.incremental_snapshots(stream, _captures(spark, tables_dir), state, checkpoint, keep_trend=False)
    return SM.stored_history(spark, state)


def late_page_reload(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "late-pages")
    manifest, captures = (ST.stream_table(spark, tables_dir, name, schema, max_files_per_trigger)
                          for name, schema in (("crawl_runs", schemas.CRAWL_RUNS), ("page_captures", schemas.PAGE_CAPTURES)))
    SR.reload_history(manifest, captures, state, checkpoint)
    return SM.stored_history(spark, state)


def overdue_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "overdue-crawls")
    SS.overdue_stream(ST.stream_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS), state, checkpoint)
    return SS.stored_overdue(spark, state)


def live_catalog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "live-trend")
    stream = ST.stream_table(spark, tables_dir, "crawl_runs", schemas.CRAWL_RUNS)
    SM.incremental_snapshots(stream, _captures(spark, tables_dir), state, checkpoint, keep_trend=True)
    return SM.stored_trend(spark, state)


def style_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.style_price_spread(_history(spark, tables_dir))


def colour_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.colour_price_premium(_history(spark, tables_dir))


def size_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.size_availability(_history(spark, tables_dir))
