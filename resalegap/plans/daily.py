"""The daily dataflow: load, size, look up, record offers, pick and report.

Every step is one of the package's operators; this module wires them to
the tables the run maintains under ``run_root``:

    catalog/       versioned products and variants with dated history
    offer-log/     the lookup rows this run appended, by lookup date
    picks/         recorded picks, by pick date
    report/        report rows, pick counts per date and brand list (JSON)

Picks and the report are skipped when the load fails as a whole; a lookup
that errors only leaves its style eligible for the next run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key
from resalegap.operators.changes import detect_changes, latest_states, seed_states
from resalegap.operators.matching import latest_pages, listing_matches, lookup_outcomes, lookup_worklist, search_cards
from resalegap.operators.matching import size_availability
from resalegap.operators.offers import current_offers
from resalegap.operators.picks import pick_opportunities, stamp_picks, watchlist
from resalegap.operators.quality import load_status, reconcile_load
from resalegap.operators.reports import brand_summary
from resalegap.operators.sizes import size_coverage
from resalegap.plans.catalog import CatalogStore, LoadFailed, loadable_workbooks
from resalegap.plans.context import RunContext
from resalegap.plans.lookup_log import append_lookups, with_recorded_lookups
from resalegap.plans.pick_table import record_picks
from resalegap.plans.report_sink import publish_report
from resalegap.plans.state_table import append_changed_states, append_states, with_recorded_states
from resalegap.plans.store import read_parquet_if_exists
from resalegap.session import new_run_dir

log = logging.getLogger(__name__)


RUN_COUNTS = ["variants_loaded", "looked_up", "found", "misses", "picks", "seeded", "changes"]


def written(frame: DataFrame, name: str) -> DataFrame:
    """`frame`, written to a new folder and read back, so that the steps that share it compute it once."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def load_if_needed(ctx: RunContext, store: CatalogStore) -> bool:
    """Load the newest workbook unless the current catalogue already holds it; raises ``LoadFailed`` if it is refused."""
    s, t = ctx.settings, ctx.tables
    current = store.current()
    if current is not None:
        status = load_status(t.export_files, *current)
        check = reconcile_load(t.export_files, ctx.clean, status, s.max_diff, s.max_pct)
        row = check.filter(F.col("file_name") == ctx.latest.file_name).first()
        if row is not None and row.status == "pass":
            return False
    books = [w for w in loadable_workbooks(t.export_files, t.export_rows) if w.file_name == ctx.latest.file_name]
    store.load(ctx.clean, books, skip_failed=False, reload=True)
    return True


def look_up_and_record(ctx: RunContext, catalog: tuple[DataFrame, DataFrame], log_root: str) -> tuple[DataFrame, DataFrame]:
    """Look up the styles that no run has looked up today; return the worklist and the recorded rows.

    The rows are dated at the end of the business day, so they count as newer than all landed ones.
    """
    s, t = ctx.settings, ctx.tables
    worklist = lookup_worklist(*catalog, with_recorded_lookups(t.offer_log, log_root), ctx.business_date, s.category,
                               s.min_sales, s.cn_lowest_min)
    pages = latest_pages(worklist, t.search_pages)
    matches = written(listing_matches(worklist, pages, search_cards(pages), s.max_cards), "matches")
    responses = t.product_responses.join(matches.select("goods_no").distinct(), "goods_no", "left_semi")
    recorded = append_lookups(lookup_outcomes(matches, size_availability(responses)), log_root, s.end_of_day(ctx.business_date))
    return matches, recorded


def pick_and_record(ctx: RunContext, catalog: tuple[DataFrame, DataFrame], offers: DataFrame, picks_root: str) -> DataFrame:
    """Record the picks against each style's current offer."""
    found = pick_opportunities(*catalog, current_offers(offers), ctx.settings.ratio)
    return record_picks(stamp_picks(found, ctx.settings.at(ctx.business_date, ctx.settings.pick_time)), picks_root)


def detect_and_record(ctx: RunContext, watch: DataFrame, history: DataFrame, states_root: str) -> DataFrame:
    """Compare the watchlist with the latest of all states and record a state for each change."""
    at = ctx.settings.end_of_day(ctx.business_date)
    found = detect_changes(watch, latest_states(with_recorded_states(history, states_root), at))
    # The comparison is written first, as it must not see the states that it appends.
    return append_changed_states(written(found, "changes"), watch, states_root, at)


def daily_run(ctx: RunContext, run_root: str) -> DataFrame:
    """Run the day's dataflow and return the picks it recorded.

    A run reads what earlier runs recorded under ``run_root``, so a second run of the day only does what is left.
    """
    spark, s, t = ctx.spark, ctx.settings, ctx.tables
    run_root = run_root.rstrip("/")
    store = CatalogStore(spark, f"{run_root}/catalog")
    try:
        load_if_needed(ctx, store)
    except LoadFailed:
        log.exception("daily load failed; picks and report are skipped")
        return spark.createDataFrame([], record_schema(spark))
    catalog = store.current()
    log.info("size coverage: %s", size_coverage(catalog[1]).first().asDict())

    look_up_and_record(ctx, catalog, f"{run_root}/offer-log")
    offers = with_recorded_lookups(t.offer_log, f"{run_root}/offer-log")
    recorded = pick_and_record(ctx, catalog, offers, f"{run_root}/picks")
    summary_at = s.at(ctx.business_date, s.pick_time) + s.summary_delay
    for r in brand_summary(recorded, summary_at, s.summary_lookback).collect():
        log.info("picks by brand: %s", r.asDict())

    history = read_parquet_if_exists(spark, f"{run_root}/picks", record_schema(spark))
    publish_report(history, offers, s, f"{run_root}/report")
    return recorded


def counted_run(ctx: RunContext, run_root: str, history: DataFrame) -> tuple[int, ...]:
    """One daily run with a monitor cycle after it; returns its ``RUN_COUNTS``, all 0 if the load is refused.

    ``history`` holds the states stored before the first run; each run reads it twice.
    """
    store = CatalogStore(ctx.spark, f"{run_root}/catalog")
    try:
        loaded = load_if_needed(ctx, store)
    except LoadFailed:
        log.exception("daily load failed; the run ends")
        return (0,) * len(RUN_COUNTS)
    catalog = store.current()
    worklist, looked_up = look_up_and_record(ctx, catalog, f"{run_root}/offer-log")
    offers = with_recorded_lookups(ctx.tables.offer_log, f"{run_root}/offer-log")
    picks = pick_and_record(ctx, catalog, offers, f"{run_root}/picks")

    states, at = f"{run_root}/states", ctx.settings.end_of_day(ctx.business_date)
    watch = written(watchlist(*catalog, current_offers(offers)), "watchlist")
    seeded = append_states(seed_states(watch, with_recorded_states(history, states)), states, at)
    changes = detect_and_record(ctx, watch, history, states)
    outcomes = looked_up.agg(F.count_if("found").alias("found"), F.count_if(~F.col("found")).alias("misses")).first()
    return (
        catalog[1].count() if loaded else 0, worklist.select(fold_key("style_id")).distinct().count(),
        outcomes.found, outcomes.misses, picks.count(), seeded.count(), changes.filter("changed").count(),
    )


def record_schema(spark):
    from resalegap.plans.backfill import _recorded_schema

    return _recorded_schema(spark)
