"""Loads of several accounts' workbooks: decisions by hand, and the landed files against a plain Python replay."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from resalegap.operators.cleaning import clean_export
from resalegap.plans import jobs
from resalegap.plans.account_catalogs import load_accounts
from tests.conftest import export_rows

NAME = "Export item search results202611{}.xlsx"


def _replay(files, rows):
    """(log by path, variant history) of workbooks taken one after the other.  files: (path, account, name, modified_at)."""
    current, history, log = {}, {}, {}
    for path, account, name, at in sorted(files, key=lambda f: (f[2], f[3], f[0])):
        skus = rows.get(path, [])
        old_name, old = current.get(account, (None, []))
        before = len(old) if old_name == name else 0
        added = 0
        if not skus:
            status = "skipped"
        elif before and abs(before - len(skus)) <= min(10, len(skus) / 100):
            status = "pass"
        elif None in skus or len(set(skus)) < len(skus):
            status = "refused"
        else:
            status = "reloaded" if before else "loaded"
            for sku in old:
                if (account, name, sku) not in history:
                    history[account, name, sku] = old_name
                    added += 1
            current[account] = (name, skus)
        log[path] = (account, name, len(skus), before, status, len(current.get(account, (None, []))[1]), added)
    return log, history, current


def _log(rows):
    return {r.path: (r.account_id, r.file_name, r.expected, r.loaded_before, r.status, r.variants, r.archived) for r in rows.collect()}


def test_made_up_loads(spark, tmp_path):
    """Row counts and keys made up so that every outcome occurs, also twice on one date."""
    skus = {
        "a1": list(range(200)), "a2": list(range(201)), "a3": list(range(50, 350)), "a4": [1, 1, 2], "a5": [7, 8, 9],
        "a6": [], "a7": [8, 9, 10, 11], "a8": list(range(20)), "b1": [1, 2], "b2": [1, None], "b3": [1, 2, 3],
    }
    days = {"a1": 14, "a2": 14, "a3": 14, "a4": 15, "a5": 16, "a6": 16, "a7": 16, "a8": 16, "b1": 14, "b2": 15, "b3": 15}
    files = [(p, ord(p[0]), NAME.format(days[p]), dt.datetime(2026, 11, days[p], int(p[1])), dt.date(2026, 11, days[p])) for p in skus]
    raw = [export_rows(spark, [{"file_name": NAME.format(days[p]), "sku_id": s} for s in of]).selectExpr("*", f"'{p}' as path") for p, of in skus.items() if of]
    rows = raw[0]
    for more in raw[1:]:
        rows = rows.union(more)
    landed = spark.createDataFrame(files, "path string, account_id bigint, file_name string, modified_at timestamp, name_date date")
    out = str(tmp_path / "run")
    got = _log(load_accounts(landed, clean_export(rows, keep=("path",)), out))
    expected, history, current = _replay([f[:4] for f in files], skus)
    assert got == expected
    assert {p: v[4] for p, v in got.items()} == {
        "a1": "loaded", "a2": "pass", "a3": "reloaded", "a4": "refused", "a5": "loaded", "a6": "skipped", "a7": "reloaded", "a8": "reloaded",
        "b1": "loaded", "b2": "refused", "b3": "loaded"}
    stored = spark.read.parquet(f"{out}/history/variants").collect()
    assert len(stored) == len(history)
    assert {(r.account_id, NAME.format(r.load_date.day), r.sku_id): r.file_name for r in stored} == history
    now = spark.read.parquet(f"{out}/current/variants").collect()
    assert Counter((r.account_id, r.file_name, r.sku_id) for r in now) == Counter((a, n, s) for a, (n, of) in current.items() for s in of)
    assert {r.size_kr for r in now} == {"265"}
    products = spark.read.parquet(f"{out}/current/products").collect()
    assert sorted((r.account_id, r.spu_id, r.file_name) for r in products) == [(97, 1, NAME.format(16)), (98, 1, NAME.format(15))]


def test_landed_workbooks_load_as_one_after_the_other(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = defaultdict(list)
    for r in jobs.workbook_ingest(spark, root).select("path", "spu_id", "sku_id").collect():
        rows[r.path].append(r.sku_id if r.spu_id is not None else None)
    landed = spark.read.parquet(f"{root}/export_workbooks.parquet").where(r"file_name rlike '^Export item search results\\d{8}\\.xlsx$'")
    files = [tuple(r) for r in landed.select("path", "account_id", "file_name", "modified_at").collect()]
    got = _log(jobs.workbook_load_run(spark, root))
    assert got == _replay(files, rows)[0]
    assert len({v[4] for v in got.values()}) >= 4
