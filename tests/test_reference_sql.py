"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from resalegap.operators import cleaning_sql, history_sql, lookups_sql, offers_sql, picks_sql
from resalegap.plans import jobs
from resalegap.plans.catalog import LoadFailed
from tests.conftest import duckdb_rows, multiset


def _latest_has_violations(root: str) -> bool:
    sql = (
        f"SELECT count(*) FROM ({cleaning_sql.EXPORT_KEY_VIOLATIONS_SQL}) "
        f"WHERE file_name = (SELECT file_name FROM ({cleaning_sql.LATEST_EXPORT_FILE_SQL}))"
    )
    return duckdb_rows(root, sql)[0][0] > 0

CASES = {
    "clean_export": (jobs.clean_export, cleaning_sql.CLEAN_EXPORT_SQL),
    "export_products": (jobs.export_products, cleaning_sql.EXPORT_PRODUCTS_SQL),
    "variant_sizes": (jobs.variant_sizes, cleaning_sql.VARIANT_SIZES_SQL),
    "cleaning_funnel": (jobs.cleaning_funnel, cleaning_sql.CLEANING_FUNNEL_SQL),
    "brand_counts": (jobs.brand_counts, cleaning_sql.BRAND_COUNTS_SQL),
    "category_counts": (jobs.category_counts, cleaning_sql.CATEGORY_COUNTS_SQL),
    "sales_text_counts": (jobs.sales_text_counts, cleaning_sql.SALES_TEXT_COUNTS_SQL),
    "export_key_violations": (jobs.export_key_violations, cleaning_sql.EXPORT_KEY_VIOLATIONS_SQL),
    "export_price_changes": (jobs.export_price_changes, cleaning_sql.EXPORT_PRICE_CHANGES_SQL),
    "latest_export_file": (jobs.latest_export_file, cleaning_sql.LATEST_EXPORT_FILE_SQL),
    "daily_catalog_load": (jobs.daily_catalog_load, cleaning_sql.DAILY_CATALOG_LOAD_SQL),
    "size_coverage": (jobs.size_coverage, cleaning_sql.SIZE_COVERAGE_SQL),
    "size_step_counts": (jobs.size_step_counts, cleaning_sql.SIZE_STEP_COUNTS_SQL),
    "unsized_samples": (jobs.unsized_samples, cleaning_sql.UNSIZED_SAMPLES_SQL),
    "load_status": (jobs.load_status, cleaning_sql.LOAD_STATUS_SQL),
    "current_offer_upsert": (jobs.current_offer_upsert, offers_sql.CURRENT_OFFER_UPSERT_SQL),
    "offer_price_changes": (jobs.offer_price_changes, offers_sql.OFFER_PRICE_CHANGES_SQL),
    "stock_summary": (jobs.stock_summary, offers_sql.STOCK_SUMMARY_SQL),
    "offer_size_stock": (jobs.offer_size_stock, offers_sql.OFFER_SIZE_STOCK_SQL),
    "catalog_offers": (jobs.catalog_offers, picks_sql.CATALOG_OFFERS_SQL),
    "pick_opportunities": (jobs.pick_opportunities, picks_sql.PICK_OPPORTUNITIES_SQL),
    "fresh_pick_opportunities": (jobs.fresh_pick_opportunities, picks_sql.FRESH_PICK_OPPORTUNITIES_SQL),
    "pick_count": (jobs.pick_count, picks_sql.PICK_COUNT_SQL),
    "watchlist": (jobs.watchlist, picks_sql.WATCHLIST_SQL),
    "log_watchlist": (jobs.log_watchlist, picks_sql.LOG_WATCHLIST_SQL),
    "lookup_worklist": (jobs.lookup_worklist, picks_sql.LOOKUP_WORKLIST_SQL),
    "priced_lookup_worklist": (jobs.priced_lookup_worklist, picks_sql.PRICED_LOOKUP_WORKLIST_SQL),
    "export_history_replay": (jobs.export_history_replay, history_sql.EXPORT_HISTORY_REPLAY_SQL),
    "product_history": (jobs.product_history, history_sql.PRODUCT_HISTORY_SQL),
    "snapshot_counts": (jobs.snapshot_counts, history_sql.SNAPSHOT_COUNTS_SQL),
    "load_audit": (jobs.load_audit, history_sql.LOAD_AUDIT_SQL),
    "pick_backfill": (jobs.pick_backfill, history_sql.PICK_BACKFILL_SQL),
    "brand_daily_picks": (jobs.brand_daily_picks, history_sql.BRAND_DAILY_PICKS_SQL),
    "pick_history_counts": (jobs.pick_history_counts, history_sql.PICK_HISTORY_COUNTS_SQL),
    "report_rows": (jobs.report_rows, history_sql.REPORT_ROWS_SQL),
    "report_feed": (jobs.report_feed, history_sql.REPORT_FEED_SQL),
    "report_brands": (jobs.report_brands, history_sql.REPORT_BRANDS_SQL),
    "report_publish": (jobs.report_publish, history_sql.REPORT_FEED_SQL),
    "brand_selection": (jobs.brand_selection, lookups_sql.BRAND_SELECTION_SQL),
    "selected_brand_rows": (jobs.selected_brand_rows, lookups_sql.SELECTED_BRAND_ROWS_SQL),
    "selected_responses": (jobs.selected_responses, lookups_sql.SELECTED_RESPONSES_SQL),
    "load_reconciliation": (jobs.load_reconciliation, lookups_sql.LOAD_RECONCILIATION_SQL),
    "fresh_export_file": (jobs.fresh_export_file, lookups_sql.FRESH_EXPORT_FILE_SQL),
    "report_filter": (jobs.report_filter, history_sql.REPORT_FILTER_SQL),
    "pick_run": (jobs.pick_run, picks_sql.PICK_RUN_SQL),
    "brand_pick_summary": (jobs.brand_pick_summary, picks_sql.BRAND_PICK_SUMMARY_SQL),
    "export_rows_stream": (jobs.export_rows_stream, cleaning_sql.EXPORT_ROWS_STREAM_SQL),
    "offer_log_stream_latest": (jobs.offer_log_stream_latest, offers_sql.CURRENT_OFFER_UPSERT_SQL),
    "streaming_picks": (jobs.streaming_picks, picks_sql.PICK_OPPORTUNITIES_SQL),
    "export_profile": (jobs.export_profile, cleaning_sql.EXPORT_PROFILE_SQL),
    "lookup_miss_streaks": (jobs.lookup_miss_streaks, offers_sql.LOOKUP_MISS_STREAKS_SQL),
    "opportunity_windows": (jobs.opportunity_windows, history_sql.OPPORTUNITY_WINDOWS_SQL),
    "pick_ratio_backtest": (jobs.pick_ratio_backtest, history_sql.PICK_RATIO_BACKTEST_SQL),
    "pick_margin_bands": (jobs.pick_margin_bands, history_sql.PICK_MARGIN_BANDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    job, sql = CASES[name]
    if name == "daily_catalog_load" and _latest_has_violations(root):
        with pytest.raises(LoadFailed):
            job(spark, root)
        return
    got = job(spark, root)
    expected = duckdb_rows(root, sql)
    assert multiset(got.collect()) == multiset(expected)
