"""A newest workbook that fails key validation leaves no current catalogue to pick from."""

from __future__ import annotations

from resalegap.plans import jobs
from resalegap.schemas import TABLES
from tests.conftest import export_rows

NAME = "Export item search results20261130.xlsx"


def _root(spark, folder, rows):
    export_rows(spark, rows).write.parquet(f"{folder}/export_rows.parquet")
    spark.createDataFrame([(f"/in/{NAME}", NAME, None)], "path string, file_name string, modified_at timestamp").write.parquet(
        f"{folder}/export_files.parquet")
    offer = {"style_id": "AB1234-001", "found": True, "price": 50000, "goods_no": "7", "in_stock": True, "seq": 1}
    fields = TABLES["offer_log"].fields
    spark.createDataFrame([tuple(offer.get(f.name) for f in fields)], TABLES["offer_log"]).selectExpr(
        *[f"timestamp '2026-11-29' AS {f.name}" if f.name == "updated_at" else f.name for f in fields]
    ).write.parquet(f"{folder}/offer_log.parquet")
    return str(folder)


def test_no_picks_from_a_refused_workbook(spark, tmp_path):
    good = _root(spark, tmp_path / "good", [{"sku_id": 1}, {"sku_id": 2}])
    bad = _root(spark, tmp_path / "bad", [{"sku_id": 1}, {"sku_id": 1}])
    for job in (jobs.pick_opportunities, jobs.fresh_pick_opportunities, jobs.catalog_offers, jobs.watchlist, jobs.log_watchlist):
        assert job(spark, good).count() == 2 and job(spark, bad).count() == 0
    assert jobs.size_coverage(spark, good).first().total == 2 and jobs.size_coverage(spark, bad).first().total == 0
    assert jobs.lookup_worklist(spark, bad).count() == 0
