"""Landing-folder rules, catalogue pages, brand resolution and load checks.

Landing listings, page bodies and counts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from resalegap.operators.brands import brand_selection, configured_names
from resalegap.operators.quality import reconcile_load
from resalegap.schemas import CATALOG_PAGES, EXPORT_FILES
from resalegap.sources.catalog_pages import flatten_catalog_pages
from resalegap.sources.exports import fresh_export_file, latest_export_file
from resalegap.sources.tables import read_table

AS_OF = dt.datetime(2026, 11, 30, 7, 0)


def _files(spark, rows):
    return spark.createDataFrame([(f"/in/{n}", n, t) for n, t in rows], EXPORT_FILES)


def test_latest_file_by_name_date_only(spark):
    files = _files(spark, [
        ("Export item search results20261129.xlsx", AS_OF),
        ("Export item search results20261128.xlsx", AS_OF + dt.timedelta(days=3)),
        ("Export item search results20261130 (1).xlsx", AS_OF),
        ("export item search results20261201.xlsx", AS_OF),
        ("Export item search results2026120.xlsx", AS_OF),
    ])
    [row] = latest_export_file(files).collect()
    assert row.file_name == "Export item search results20261129.xlsx" and str(row.load_date) == "2026-11-29"


def test_latest_file_errors(spark):
    with pytest.raises(Exception, match="no catalogue export"):
        latest_export_file(_files(spark, [("notes.txt", AS_OF)])).collect()
    with pytest.raises(Exception, match="not a real date"):
        latest_export_file(_files(spark, [("Export item search results20261399.xlsx", AS_OF)])).collect()


def test_freshness_rules(spark):
    files = _files(spark, [
        ("Export item search results20261130.xlsx", AS_OF - dt.timedelta(hours=2)),
        ("Export item search results20261129.xlsx", AS_OF - dt.timedelta(minutes=30)),
    ])
    today = fresh_export_file(files, AS_OF, "today").collect()
    assert [(r.file_name, r.age_seconds) for r in today] == [("Export item search results20261130.xlsx", 7200)]
    assert [r.file_name for r in fresh_export_file(files, AS_OF, "1hour").collect()] == [
        "Export item search results20261129.xlsx"]
    assert [r.file_name for r in fresh_export_file(files, AS_OF, "4hour").collect()] == [
        "Export item search results20261129.xlsx"]
    assert fresh_export_file(files, AS_OF, "0").collect() == []
    assert [r.file_name for r in fresh_export_file(files, AS_OF, "weekly").collect()] == [
        "Export item search results20261130.xlsx"]


def test_catalog_pages_follow_first_page_total(spark):
    def body(total, items, page):
        return json.dumps({"data": {"total": total, "pageNum": page, "pageSize": 20,
                                    "merchantSpuDtoList": items}})

    t = AS_OF
    items = [{"spuId": i, "title": f"item {i}"} for i in range(3)]
    rows = [
        (1, "Acme", 1, body(41, items, 1), t),
        (1, "Acme", 2, None, t),
        (1, "Acme", 3, body(99, [{"spuId": 7}], 3), t + dt.timedelta(seconds=5)),
        (1, "Acme", 3, body(99, [{"spuId": 8}, {"title": "no id"}], 3), t),
        (1, "Acme", 3, body(99, [{"spuId": 8}, {"title": "no id"}], 3), t),
        (1, "Acme", 4, body(41, [{"spuId": 9}], 4), t),
        (1, "Bare", 1, "{not json", t),
        (1, "Bare", 2, body(5, [{"spuId": 10}], 2), t),
        (2, "Acme", 1, json.dumps({"data": {"merchantSpuDtoList": items}}), t),
    ]
    got = flatten_catalog_pages(spark.createDataFrame(rows, CATALOG_PAGES)).collect()
    assert sorted((r.crawl_id, r.brand, r.page_num, r.item_pos, r.spu_id) for r in got) == [
        (1, "Acme", 1, 0, 0), (1, "Acme", 1, 1, 1), (1, "Acme", 1, 2, 2),
        (1, "Acme", 3, 0, 8), (1, "Acme", 3, 1, None)]
    assert json.loads([r.item for r in got if r.spu_id == 1][0]) == {"spuId": 1, "title": "item 1"}


def test_brand_resolution(spark, data_root):
    directory = read_table(spark, os.path.join(data_root, "sf0.001"), "brand_directory")
    brands = "korvane, Tessaro ,NORDHALL,Lumetra,Bright,,Orrin,Zelkova,Unknown Label,halvorsen &,Korvane "
    assert configured_names(brands)[:2] == ["korvane", "Tessaro"]
    got = {r.requested: (r.brand_name, r.match) for r in brand_selection(spark, directory, brands).collect()}
    names = {r.brand_name for r in directory.collect()}
    assert got["korvane"] == ("Korvane", "exact") and got["Korvane"] == ("Korvane", "exact")
    assert "Unknown Label" not in got and "" not in got
    assert got["halvorsen &"][1] == "contains" and "halvorsen &" in got["halvorsen &"][0].lower()
    by_pos = {r.brand_name: r.list_pos for r in directory.collect()}
    bright = [n for n in names if "bright" in n.lower()]
    assert got["Bright"][0] == min(bright, key=by_pos.get)


def test_reconciliation_thresholds(spark):
    files = _files(spark, [(f"Export item search results2026112{i}.xlsx", AS_OF) for i in range(5)])
    expected = [1000, 500, 5000, 0, 7]
    loaded = [990, 494, 4989, 5, 0]
    clean = spark.createDataFrame(
        [(f"Export item search results2026112{i}.xlsx",) for i, n in enumerate(expected) for _ in range(n)],
        "file_name string",
    )
    status = spark.createDataFrame(
        [(f"Export item search results2026112{i}.xlsx", n) for i, n in enumerate(loaded)],
        "file_name string, sku_count bigint",
    )
    got = {r.file_name[-7:-5]: (r.diff, r.status) for r in reconcile_load(files, clean, status).collect()}
    assert got == {"20": (10, "pass"), "21": (6, "reload"), "22": (11, "reload"), "23": (5, "skipped"),
                   "24": (7, "not_loaded")}


def test_landing_folder_listing(spark, tmp_path):
    from resalegap.sources.exports import list_landing_folder

    for name in ("Export item search results20261130.xlsx", "notes.txt"):
        (tmp_path / name).write_bytes(b"x")  # placeholder bytes, made up for the test
    rows = {r.file_name: r for r in list_landing_folder(spark, str(tmp_path)).collect()}
    assert set(rows) == {"Export item search results20261130.xlsx", "notes.txt"}
    [latest] = latest_export_file(list_landing_folder(spark, str(tmp_path))).collect()
    assert latest.file_name == "Export item search results20261130.xlsx"
