"""Loads, archiving, validation failures, replays and resumption of the catalogue store."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from resalegap.operators.cleaning import clean_export
from resalegap.plans import jobs
from resalegap.plans.catalog import CatalogStore, LoadFailed, Workbook
from tests.conftest import export_rows, multiset

DAY1 = "Export item search results20261129.xlsx"
DAY2 = "Export item search results20261130.xlsx"


def _wb(name):
    import datetime as dt

    return Workbook(name, dt.date(2026, 11, int(name[-7:-5])))


def test_two_day_round_trip_archives_outgoing_catalogue(spark):
    raw = export_rows(spark, [
        {"file_name": DAY1, "spu_id": 1, "sku_id": 11},
        {"file_name": DAY1, "spu_id": 1, "sku_id": 12},
        {"file_name": DAY2, "spu_id": 1, "sku_id": 11, "cn_lowest": "KRW90,000"},
    ])
    clean = clean_export(raw)
    store = CatalogStore(spark, tempfile.mkdtemp())
    store.load(clean, [_wb(DAY1)], skip_failed=False)
    assert store.history("variants") is None
    store.load(clean, [_wb(DAY2)], skip_failed=False)
    hist = store.history("variants").collect()
    assert sorted((r.sku_id, str(r.load_date), r.file_name) for r in hist) == [
        (11, "2026-11-30", DAY1), (12, "2026-11-30", DAY1)]
    products, variants = store.current()
    assert [(r.sku_id, r.cn_lowest) for r in variants.collect()] == [(11, 90000)]
    # The same load again changes nothing.
    store.load(clean, [_wb(DAY2)], skip_failed=False)
    assert store.history("variants").count() == 2


def test_failed_load_writes_nothing(spark):
    raw = export_rows(spark, [
        {"file_name": DAY1, "spu_id": 1, "sku_id": 11},
        {"file_name": DAY2, "spu_id": 1, "sku_id": 11},
        {"file_name": DAY2, "spu_id": 1, "sku_id": 11},
    ])
    clean = clean_export(raw)
    store = CatalogStore(spark, tempfile.mkdtemp())
    store.load(clean, [_wb(DAY1)], skip_failed=False)
    with pytest.raises(LoadFailed):
        store.load(clean, [_wb(DAY2)], skip_failed=False)
    assert store.head().file_name == DAY1
    assert store.history("variants") is None


def test_replay_skips_failed_days_and_resumes(spark):
    raw = export_rows(spark, [
        {"file_name": "Export item search results20261127.xlsx", "sku_id": 1},
        {"file_name": "Export item search results20261128.xlsx", "sku_id": 2},
        {"file_name": "Export item search results20261128.xlsx", "sku_id": 2},
        {"file_name": DAY1, "sku_id": 3},
        {"file_name": DAY2, "sku_id": 4},
    ])
    clean = clean_export(raw)
    books = [_wb(f"Export item search results202611{d}.xlsx") for d in (27, 28, 29, 30)]
    full = CatalogStore(spark, tempfile.mkdtemp())
    full.load(clean, books, skip_failed=True)
    expect = sorted((r.sku_id, str(r.load_date)) for r in full.history("variants").collect())
    assert expect == [(1, "2026-11-29"), (3, "2026-11-30")]
    # Stopped after the first two workbooks, then resumed with all of them.
    part = CatalogStore(spark, tempfile.mkdtemp())
    part.load(clean, books[:2], skip_failed=True)
    part.load(clean, books, skip_failed=True)
    assert sorted((r.sku_id, str(r.load_date)) for r in part.history("variants").collect()) == expect


def test_replay_twice_gives_same_history(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store_root = tempfile.mkdtemp()
    first = multiset(jobs.export_history_replay(spark, root, store_root).collect())
    second = multiset(jobs.export_history_replay(spark, root, store_root).collect())
    assert first == second and first
    dates = {r.load_date for r in jobs.export_history_replay(spark, root).select("load_date").distinct().collect()}
    assert len(dates) == jobs.load_audit(spark, root).first().history_dates
    assert jobs.snapshot_counts(spark, root).agg(F.max("load_date")).first()[0] == max(dates)
