"""Approximate profiles within their bounds; backfill and report consistency."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from resalegap.operators.profile import approx_profile, approx_sales_text_counts, profile
from resalegap.plans import jobs
from resalegap.sources.tables import read_table


def test_approx_profile_within_bounds(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "export_rows")
    exact = {r.column_name: r for r in profile(raw, distinct_cols=len(raw.columns)).collect()}
    approx = {r.column_name: r for r in approx_profile(raw).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.position, a.row_count, a.null_count, a.non_null_count) == (
            e.position, e.row_count, e.null_count, e.non_null_count)
        if e.distinct_count < 100:
            assert a.distinct_count == e.distinct_count, name
        else:
            assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count, name


def test_approx_sales_counts_within_bounds(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "export_rows")
    true = Counter(r.total_sales for r in raw.select("total_sales").collect() if r.total_sales is not None)
    n = sum(true.values())
    e = 0.001 * n
    top30 = sorted(true.values(), reverse=True)[29]
    got = approx_sales_text_counts(raw).collect()
    assert len(got) <= 30
    returned = {r.total_sales for r in got}
    for r in got:
        assert abs(r.rows - true[r.total_sales]) <= e
        assert true[r.total_sales] >= top30 - 2 * e
    assert all(v in returned for v, c in true.items() if c > top30 + 2 * e)


def test_backfill_last_day_equals_fresh_picks(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    history = jobs.pick_backfill(spark, root)
    last = history.agg(F.max("snap_date")).first()[0]
    day = history.filter(F.col("snap_date") == last).drop("snapshot_at", "snap_date")
    fresh = jobs.fresh_pick_opportunities(spark, root)
    assert sorted(map(tuple, day.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)
    counts = {r.snap_date: r.rows for r in jobs.pick_history_counts(spark, root).collect()}
    assert counts == {r.snap_date: r["count"] for r in history.groupBy("snap_date").count().collect()}


def test_report_filter_is_the_feed_filtered(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = jobs.report_feed(spark, root).collect()
    shown = jobs.report_filter(spark, root).collect()
    want = [r for r in feed if r.snap_date == "2026-11-29" and r.brand == "Korvane"
            and ("glide" in r.style_id.lower() or "glide" in r.item_name.lower())]
    assert len(shown) == len(want)
    assert {r.sku_id if hasattr(r, "sku_id") else r.spu_id for r in shown} == {r.spu_id for r in want}
