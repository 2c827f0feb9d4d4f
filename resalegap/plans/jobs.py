"""Runnable jobs: each takes a session and a data root and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each reads the
landed tables under ``root`` (see ``resalegap.schemas``) and applies the
operators with the run's settings; jobs that maintain tables write them
under a fresh folder in the cluster's shared checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.operators import brands as brand_ops
from resalegap.operators import changes as change_ops
from resalegap.operators import cleaning, matching, offers, picks, profile, quality, reports, sizes
from resalegap.operators import history as history_ops
from resalegap.plans import (
    account_catalogs, backfill, catalog, daily, lookup_log, offer_table, pick_table, report_sink, state_table,
)
from resalegap.plans.context import RunContext
from resalegap.session import new_run_dir
from resalegap.settings import RunSettings
from resalegap.sources import catalog_pages, exports, tables, workbooks
from resalegap.streaming import exports as export_stream
from resalegap.streaming import monitor as monitor_stream
from resalegap.streaming import offers as offer_stream
from resalegap.streaming import picks as pick_stream


log = logging.getLogger(__name__)


def _ctx(spark: SparkSession, root: str, settings: RunSettings | None = None) -> RunContext:
    return RunContext(spark, root, settings)


# --- workbook rows -----------------------------------------------------------------------

def clean_export(spark: SparkSession, root: str) -> DataFrame:
    """Workbook rows that pass the four row filters, with typed measures."""
    return _ctx(spark, root).clean


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, rows reaching, passing and removed at each cumulative filter."""
    return cleaning.cleaning_funnel(_ctx(spark, root).export_rows)


def export_products(spark: SparkSession, root: str) -> DataFrame:
    """One product per workbook and product ID, from its first surviving row."""
    return cleaning.export_products(_ctx(spark, root).clean)


def variant_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row as a variant with its KR and apparel sizes."""
    ctx = _ctx(spark, root)
    return sizes.variant_sizes(ctx.clean, cleaning.export_products(ctx.clean))


def export_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the key problems that would fail its load."""
    return catalog.key_violations(_ctx(spark, root).clean)


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the raw workbook rows."""
    return profile.profile(_ctx(spark, root).export_rows)


def approx_export_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile with sketch-based distinct counts for every column."""
    return profile.approx_profile(_ctx(spark, root).export_rows)


def sales_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """The thirty most frequent raw sales texts."""
    return profile.sales_text_counts(_ctx(spark, root).export_rows)


def approx_sales_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent raw sales texts from bounded-memory summaries."""
    return profile.approx_sales_text_counts(_ctx(spark, root).export_rows)


def _first_two_filters(ctx: RunContext) -> DataFrame:
    return cleaning.keep_rows(ctx.export_rows, cleaning.cleaning_rules()[:2])


def brand_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per brand among rows with an average price and bucketed sales."""
    return profile.group_counts(_first_two_filters(_ctx(spark, root)), "brand")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per primary category among rows with an average price and bucketed sales."""
    return profile.group_counts(_first_two_filters(_ctx(spark, root)), "primary_category")


def export_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, resale price or payout changes between consecutive workbooks."""

    return history_ops.export_price_changes(_ctx(spark, root).clean)


def workbook_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read every landed workbook file, report those that cannot be read, and return the clean rows of the others."""
    files = exports.export_candidates(_ctx(spark, root).tables.export_workbooks)
    path = out or new_run_dir(spark, "workbook-rows")
    workbooks.parse_workbooks(files).write.parquet(path)
    rows = workbooks.readable_rows(spark.read.schema(workbooks.PARSED).parquet(path))
    named = rows.join(files.select("path", "account_id", "file_name"), "path")
    return cleaning.clean_export(named, keep=("path", "account_id"))


def workbook_load_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every landed workbook file into its account's catalogue and return the log, one row per workbook."""
    files = exports.export_candidates(_ctx(spark, root).tables.export_workbooks).drop("content")
    return account_catalogs.load_accounts(files, workbook_ingest(spark, root), out or new_run_dir(spark, "accounts"))


def brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's resale price level per workbook date, 100 on the first."""
    return history_ops.brand_price_index(_ctx(spark, root).clean)


# --- landing folder ----------------------------------------------------------------------

def latest_export_file(spark: SparkSession, root: str) -> DataFrame:
    """The newest workbook by the date in its name."""
    return exports.latest_export_file(_ctx(spark, root).tables.export_files)


def fresh_export_file(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """A downloaded workbook fresh enough to reuse at the daily load time, or no row."""
    ctx = _ctx(spark, root, settings)
    s = ctx.settings
    return exports.fresh_export_file(
        ctx.tables.export_files, s.at(ctx.business_date, s.load_time), s.recency
    )


# --- current catalogue -------------------------------------------------------------------

def size_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Current variants with a KR size, an apparel size, or neither."""
    return sizes.size_coverage(_ctx(spark, root).variants)


def size_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current variants each size step filled or cleared."""
    ctx = _ctx(spark, root)
    return sizes.size_step_counts(sizes.with_sizes(ctx.loaded_clean, ctx.products))


def unsized_samples(spark: SparkSession, root: str) -> DataFrame:
    """The first current variants without any size."""
    ctx = _ctx(spark, root)
    return sizes.unsized_samples(ctx.variants, ctx.products)


def daily_catalog_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the newest workbook into the catalogue store and return its variants.

    The store lives in ``store_root``, or in a new folder of the shared
    checkpoint folder when none is given.  Size coverage and the rows each
    size step filled or cleared are logged for the loaded workbook.
    """
    ctx = _ctx(spark, root)
    store = catalog.CatalogStore(spark, store_root or new_run_dir(spark, "catalog"))
    wb = [w for w in catalog.loadable_workbooks(ctx.tables.export_files, ctx.tables.export_rows)
          if w.file_name == ctx.latest.file_name]
    loaded = store.load(ctx.clean, wb, skip_failed=False)
    products, variants = store.current()
    if loaded:
        log.info("size coverage: %s", sizes.size_coverage(variants).first().asDict())
        steps = sizes.size_step_counts(sizes.with_sizes(ctx.latest_clean, products))
        log.info("size steps: %s", steps.first().asDict())
    return variants


def _replayed_store(spark: SparkSession, root: str, store_root: str | None = None) -> catalog.CatalogStore:
    ctx = _ctx(spark, root)
    store = catalog.CatalogStore(spark, store_root or new_run_dir(spark, "catalog"))
    books = catalog.loadable_workbooks(ctx.tables.export_files, ctx.tables.export_rows)
    store.load(ctx.clean, books, skip_failed=True)
    return store


def _history(spark: SparkSession, root: str, table: str, store_root: str | None) -> DataFrame:
    """A replay's history table; empty (with its schema) when nothing was archived."""

    hist = _replayed_store(spark, root, store_root).history(table)
    if hist is not None:
        return hist
    products, variants = catalog.catalog_of(_ctx(spark, root).clean)
    return (products if table == "products" else variants).limit(0)


def export_history_replay(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Replay every workbook in date order and return the variant history."""
    return _history(spark, root, "variants", store_root).select(*sizes.VARIANT_COLUMNS, "load_date")


def product_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Replay every workbook in date order and return the product history."""
    cols = ["spu_id", "load_date", "style_id", "item_name", "brand", "primary_category",
            "spu_image", "file_name"]
    return _history(spark, root, "products", store_root).select(*cols)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """After a full replay: current products, current variants, history dates.

    The three tables are tagged and counted in one aggregate; with no
    successful load all three are 0.
    """
    store = _replayed_store(spark, root)
    parts = spark.createDataFrame([], "t string, d date")
    current = store.current()
    if current is not None:
        products, variants = current
        parts = parts.unionByName(products.select(F.lit("p").alias("t"), F.lit(None).cast("date").alias("d")))
        parts = parts.unionByName(variants.select(F.lit("v").alias("t"), F.lit(None).cast("date").alias("d")))
    hist = store.history("variants")
    if hist is not None:
        parts = parts.unionByName(hist.select(F.lit("h").alias("t"), F.col("load_date").alias("d")))
    return parts.agg(
        F.count_if(F.col("t") == "p").cast("bigint").alias("products"),
        F.count_if(F.col("t") == "v").cast("bigint").alias("variants"),
        F.count_distinct(F.when(F.col("t") == "h", F.col("d"))).cast("bigint").alias("history_dates"),
    )


def snapshot_counts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """History rows for each of the latest ``n`` snapshot dates."""
    hist = export_history_replay(spark, root)
    return (
        hist.groupBy("load_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(F.col("load_date").desc())
        .limit(n)
    )


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: current variants and products that came from it."""

    ctx = _ctx(spark, root)
    return quality.load_status(ctx.tables.export_files, *ctx.catalog)


def load_reconciliation(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Expected against loaded rows per workbook, and whether to reload."""

    ctx = _ctx(spark, root, settings)
    st = quality.load_status(ctx.tables.export_files, *ctx.catalog)
    return quality.reconcile_load(ctx.tables.export_files, ctx.clean, st,
                          ctx.settings.max_diff, ctx.settings.max_pct)


# --- offers ------------------------------------------------------------------------------

def current_offer_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge the lookup log day by day into the current-offers table."""

    ctx = _ctx(spark, root)
    return offer_table.upsert_by_day(spark, ctx.tables.offer_log, table_root or new_run_dir(spark, "offers"))


def offer_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per style, retail price or stock changes between consecutive found lookups."""
    return offers.offer_price_changes(_ctx(spark, root).tables.offer_log)


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stock summary of each found current listing."""
    return offers.stock_summary(_ctx(spark, root).current_offers)


def offer_size_stock(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed size of each found current listing."""
    return offers.offer_size_stock(_ctx(spark, root).current_offers)


# --- picks -------------------------------------------------------------------------------

def catalog_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current variants joined to every logged offer of their style."""
    ctx = _ctx(spark, root)
    return picks.catalog_offers(ctx.products, ctx.variants, ctx.tables.offer_log)


def pick_opportunities(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Picks against the whole lookup log."""
    ctx = _ctx(spark, root, settings)
    return picks.pick_opportunities(ctx.products, ctx.variants, ctx.tables.offer_log, ctx.settings.ratio)


def fresh_pick_opportunities(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Picks against each style's current offer only."""
    ctx = _ctx(spark, root, settings)
    return picks.pick_opportunities(ctx.products, ctx.variants, ctx.current_offers, ctx.settings.ratio)


def pick_count(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: how many picks the whole lookup log gives; nothing is written."""
    return pick_opportunities(spark, root).agg(F.count(F.lit(1)).cast("bigint").alias("picks"))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Sized current variants with a current retail listing, for monitoring."""
    ctx = _ctx(spark, root)
    return picks.watchlist(ctx.products, ctx.variants, ctx.current_offers).orderBy("spu_id", "size_kr")


def log_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Sized current variants joined to every logged listing of their style."""
    ctx = _ctx(spark, root)
    return picks.watchlist(ctx.products, ctx.variants, ctx.tables.offer_log)


def pick_run(spark: SparkSession, root: str, settings: RunSettings | None = None,
             picks_root: str | None = None, dry_run: bool = False) -> DataFrame:
    """Record today's picks against current offers and return the run's rows.

    When the run has picks, the per-brand summary is logged.  A dry run
    writes nothing and returns only how many picks the whole lookup log
    would give (``pick_count``).
    """

    if dry_run:
        return pick_count(spark, root)
    ctx = _ctx(spark, root, settings)
    s = ctx.settings
    found = picks.pick_opportunities(ctx.products, ctx.variants, ctx.current_offers, s.ratio)
    at = s.at(ctx.business_date, s.pick_time)
    recorded = pick_table.record_picks(picks.stamp_picks(found, at), picks_root or new_run_dir(spark, "picks"))
    for row in reports.brand_summary(recorded, at + s.summary_delay, s.summary_lookback).collect():
        log.info("picks by brand: %s", row.asDict())
    return recorded


def brand_pick_summary(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Per brand summary of the latest pick run."""

    ctx = _ctx(spark, root, settings)
    s = ctx.settings
    run = pick_run(spark, root, settings)
    as_of = s.at(ctx.business_date, s.pick_time) + s.summary_delay
    return reports.brand_summary(run, as_of, s.summary_lookback)



# --- retailer lookups --------------------------------------------------------------------

def _worklist(ctx: RunContext, cn_lowest_min: int | None = None) -> DataFrame:

    s = ctx.settings
    return matching.lookup_worklist(
        ctx.products, ctx.variants, ctx.tables.offer_log, ctx.business_date, s.category,
        s.min_sales, s.cn_lowest_min if cn_lowest_min is None else cn_lowest_min,
    )


def lookup_worklist(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Shoe styles to look up at the retailer today."""
    return _worklist(_ctx(spark, root, settings))


def priced_lookup_worklist(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Today's lookup styles with the floor on the resale lowest price switched on."""
    ctx = _ctx(spark, root, settings)
    return _worklist(ctx, ctx.settings.priced_cn_lowest_min)


def search_cards(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of every saved search page, in page order."""

    return matching.search_cards(_ctx(spark, root).tables.search_pages)


def _matches(ctx: RunContext) -> DataFrame:
    worklist = _worklist(ctx)
    pages = matching.latest_pages(worklist, ctx.tables.search_pages)
    return matching.listing_matches(worklist, pages, matching.search_cards(pages), ctx.settings.max_cards)


def listing_matches(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Each worklist style's matched listing, or why there is none."""
    return _matches(_ctx(spark, root, settings))


def selected_responses(spark: SparkSession, root: str) -> DataFrame:
    """The options and inventory responses the size lookup uses, per listing."""

    return matching.selected_responses(_ctx(spark, root).tables.product_responses)


def size_availability(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's ordered sizes with per-size stock."""

    return matching.size_availability(_ctx(spark, root).tables.product_responses)


def _outcomes(ctx: RunContext, matches: DataFrame) -> DataFrame:
    responses = ctx.tables.product_responses.join(matches.select("goods_no").distinct(), "goods_no", "left_semi")
    return matching.lookup_outcomes(matches, matching.size_availability(responses))


def offer_lookup_run(spark: SparkSession, root: str, settings: RunSettings | None = None,
                     log_root: str | None = None) -> DataFrame:
    """Turn today's saved pages and responses into offer and miss rows and log them.

    Styles attempted, found and found in stock are logged once the rows are
    stored; errored lookups store nothing and stay eligible.
    """
    ctx = _ctx(spark, root, settings)
    matches = _matches(ctx)
    stored = lookup_log.append_lookups(_outcomes(ctx, matches), log_root or new_run_dir(spark, "offer-log"))
    log.info("lookups: %s", matching.match_stats(matches, stored).first().asDict())
    return stored


def match_stats(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Today's lookup outcomes: attempted, found, found with stock."""

    ctx = _ctx(spark, root, settings)
    matches = _matches(ctx)
    return matching.match_stats(matches, _outcomes(ctx, matches))


# --- price monitor -----------------------------------------------------------------------

def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay the monitor over all observations: first sightings and every change."""

    return change_ops.change_history(_ctx(spark, root).tables.price_observations)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per 30-minute cycle: rows checked, rows changed and changes per field."""

    return change_ops.change_summary(change_ops.walk(_ctx(spark, root).tables.price_observations))


def opportunity_windows(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Every unbroken stretch in which a watched variant was worth buying."""
    ctx = _ctx(spark, root, settings)
    return history_ops.opportunity_windows(ctx.tables.price_observations, ctx.settings.ratio)


def latest_states(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Latest stored state per watched product size at the daily state check."""

    ctx = _ctx(spark, root, settings)
    s = ctx.settings
    states = change_ops.change_history(ctx.tables.price_observations)
    return change_ops.latest_states(states, s.at(ctx.business_date, s.state_check_time))


def _watch(ctx: RunContext) -> DataFrame:
    return picks.watchlist(ctx.products, ctx.variants, ctx.current_offers)


def seed_states(spark: SparkSession, root: str, states_root: str | None = None) -> DataFrame:
    """Append baseline states for watched sizes that have none, recorded ones included; return them."""

    ctx = _ctx(spark, root)
    out = states_root or new_run_dir(spark, "states")
    states = state_table.with_recorded_states(change_ops.change_history(ctx.tables.price_observations), out)
    return state_table.append_states(change_ops.seed_states(_watch(ctx), states), out)


def detect_changes(spark: SparkSession, root: str, settings: RunSettings | None = None,
                   states_root: str | None = None) -> DataFrame:
    """Compare the watchlist with the latest states, recorded ones included, at the end of the business day."""

    ctx = _ctx(spark, root, settings)
    out = states_root or new_run_dir(spark, "states")
    return daily.detect_and_record(ctx, _watch(ctx), change_ops.change_history(ctx.tables.price_observations), out)


# --- brands and catalogue pages ----------------------------------------------------------

def brand_selection(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Each configured brand name resolved to one seller-site brand."""

    ctx = _ctx(spark, root, settings)
    return brand_ops.brand_selection(spark, ctx.tables.brand_directory, ctx.settings.brands)


def selected_brand_rows(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """The newest workbook's clean rows of the configured brands."""

    ctx = _ctx(spark, root, settings)
    chosen = brand_ops.brand_selection(spark, ctx.tables.brand_directory, ctx.settings.brands)
    return brand_ops.rows_of_brands(ctx.latest_clean, chosen).select(
        "file_name", "row_no", "spu_id", "sku_id", "brand", "style_id", "size_spec", "cn_lowest",
        "total_sales",
    )


def catalog_page_ingest(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Flatten saved catalogue API pages into one row per product and store them."""

    items = catalog_pages.flatten_catalog_pages(_ctx(spark, root).tables.catalog_pages)
    path = table_root or new_run_dir(spark, "catalog-items")
    items.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*catalog_pages.ITEM_COLUMNS)


# --- pick history and report -------------------------------------------------------------

def _books(ctx: RunContext) -> list:

    return backfill.successful_workbooks(ctx.tables.export_files, ctx.tables.export_rows, ctx.clean)


def _backfill(ctx: RunContext) -> DataFrame:

    return backfill.backfill_picks(ctx.clean, _books(ctx), ctx.tables.offer_log, ctx.settings)


def pick_backfill(spark: SparkSession, root: str, settings: RunSettings | None = None,
                  picks_root: str | None = None) -> DataFrame:
    """Rebuild and record the pick history of every successful load date."""

    ctx = _ctx(spark, root, settings)
    return backfill.record_backfill(ctx.clean, _books(ctx), ctx.tables.offer_log, ctx.settings,
                           picks_root or new_run_dir(spark, "pick-history"))


def pick_ratio_backtest(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """How the picks of several price ratios would have turned out a week later."""
    ctx = _ctx(spark, root, settings)
    widest = replace(ctx.settings, ratio=max(ctx.settings.tested_ratios))
    picks_of_all = backfill.backfill_picks(ctx.clean, _books(ctx), ctx.tables.offer_log, widest)
    return history_ops.pick_ratio_backtest(picks_of_all, ctx.clean, list(ctx.settings.tested_ratios))


def brand_daily_picks(spark: SparkSession, root: str) -> DataFrame:
    """Pick count, mean resale margin and mean retail price per brand and day."""

    return reports.brand_daily_picks(_backfill(_ctx(spark, root)))


def pick_history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recorded pick rows per pick date, newest first."""

    return reports.pick_history(_backfill(_ctx(spark, root)))


def _report_rows(ctx: RunContext) -> DataFrame:

    return reports.report_rows(_backfill(ctx), ctx.tables.offer_log)


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Recorded picks with the retailer's listing name, same-day repeats collapsed."""
    return _report_rows(_ctx(spark, root))


def _feed(ctx: RunContext) -> DataFrame:

    return reports.report_feed(_report_rows(ctx), ctx.settings.catalog_link, ctx.settings.offer_link)


def report_feed(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """Report rows shaped for display, with links."""
    return _feed(_ctx(spark, root, settings))


def report_filter(spark: SparkSession, root: str, settings: RunSettings | None = None) -> DataFrame:
    """The report as the viewer shows it with the configured filters; logs the rows shown."""

    ctx = _ctx(spark, root, settings)
    v = ctx.settings.report_view
    day = None
    if v.days_back is not None:
        day = (ctx.business_date - timedelta(days=v.days_back)).isoformat()
    shown = reports.report_filter(_feed(ctx), day, v.brand, v.search)
    log.info("report rows shown: %d", shown.count())
    return shown


def report_brands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct brands in the report, for the brand filter."""

    return reports.report_brands(_feed(_ctx(spark, root)))


def report_publish(spark: SparkSession, root: str, settings: RunSettings | None = None,
                   out_root: str | None = None) -> DataFrame:
    """Publish the report rows, pick counts per date and brand list as JSON datasets."""

    ctx = _ctx(spark, root, settings)
    picks_root = new_run_dir(spark, "pick-history")

    recorded = backfill.record_backfill(ctx.clean, _books(ctx), ctx.tables.offer_log, ctx.settings, picks_root)
    out = out_root or new_run_dir(spark, "report")
    return report_sink.publish_report(recorded, ctx.tables.offer_log, ctx.settings, out)


# --- streams -----------------------------------------------------------------------------

def export_rows_stream(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Ingest landed workbook rows as a stream and return the clean table it built."""

    _ctx(spark, root)
    run = run_root or new_run_dir(spark, "export-stream")
    rows = tables.read_table_stream(spark, root, "export_rows")
    export_stream.ingest_exports(rows, f"{run}/rows", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/rows").select(*export_stream.STREAM_COLUMNS)


def offer_log_stream_latest(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Maintain the current-offers table from the lookup log stream and return it."""

    _ctx(spark, root)
    run = run_root or new_run_dir(spark, "offer-stream")
    lookups = tables.read_table_stream(spark, root, "offer_log")
    offer_stream.maintain_current_offers(lookups, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return offer_table.OfferTable(spark, f"{run}/table").current()


def streaming_picks(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Produce picks from the lookup log stream against the current catalogue."""
    ctx = _ctx(spark, root)
    run = run_root or new_run_dir(spark, "pick-stream")
    offers_in = tables.read_table_stream(spark, root, "offer_log")
    pick_stream.stream_picks(ctx.products, ctx.variants, offers_in, f"{run}/picks", f"{run}/checkpoint",
                             ctx.settings.ratio).awaitTermination()
    return spark.read.parquet(f"{run}/picks").select(*picks.PICK_COLUMNS)


def start_price_monitor(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        settings: RunSettings | None = None):
    """Start the monitor on observation files landing in ``folder``, every monitor interval.

    Returns the running ``StreamingQuery``; state rows go to ``out/states``
    and cycle counts to ``out/summary``.
    """
    ctx = _ctx(spark, folder, settings)
    observations = tables.read_stream(spark, folder, "price_observations")
    return monitor_stream.run_monitor(observations, out, checkpoint,
                                      {"processingTime": ctx.settings.monitor_interval})


def price_monitor_stream(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Run the monitor over the observation stream and return the state rows it appended."""

    _ctx(spark, root)
    run = run_root or new_run_dir(spark, "monitor")
    observations = tables.read_table_stream(spark, root, "price_observations")
    monitor_stream.run_monitor(observations, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out/states").select(*change_ops.STATE_COLUMNS)


# --- the daily run -----------------------------------------------------------------------

def daily_run(spark: SparkSession, root: str, settings: RunSettings | None = None,
              run_root: str | None = None) -> DataFrame:
    """The daily dataflow end to end; returns the picks it recorded."""

    return daily.daily_run(_ctx(spark, root, settings), run_root or new_run_dir(spark, "daily"))


def daily_rerun(spark: SparkSession, root: str, settings: RunSettings | None = None,
                run_root: str | None = None) -> DataFrame:
    """The day's run and a monitor cycle, twice over the same recorded tables; one row of counts per run."""
    ctx = _ctx(spark, root, settings)
    out = run_root or new_run_dir(spark, "rerun")
    history = daily.written(change_ops.change_history(ctx.tables.price_observations), "states")
    rows = [(run, *daily.counted_run(ctx, out, history)) for run in (1, 2)]
    return spark.createDataFrame(rows, "run int, " + ", ".join(f"{c} bigint" for c in daily.RUN_COUNTS))


# --- further reports ---------------------------------------------------------------------

def lookup_miss_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per style: lookups, misses since it was last found, last found and last looked up."""
    return offers.lookup_miss_streaks(_ctx(spark, root).tables.offer_log)


def pick_margin_bands(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Rebuilt picks per day, brand and resale-margin band."""

    return reports.pick_margin_bands(_backfill(_ctx(spark, root)), width)
