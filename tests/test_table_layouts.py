"""Tables landed as many files, refused workbooks, shared styles and copies of pages."""

from __future__ import annotations

import datetime as dt

from resalegap.functions.numbers import div_round
from resalegap.plans import jobs
from resalegap.sources.catalog_pages import flatten_catalog_pages
from resalegap.sources.tables import read_table, read_table_stream


def test_stream_reads_one_file_and_many(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    rows = read_table(spark, source, "offer_log")
    rows.repartition(3).write.parquet(str(tmp_path / "offer_log.parquet"))
    for k, root in enumerate((source, str(tmp_path))):
        stream = read_table_stream(spark, root, "offer_log").writeStream.format("memory").queryName(f"layout_{k}")
        query = stream.trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"layout_{k}").count() == rows.count()


def test_refused_workbook_is_not_loaded(spark, data_root):
    status = jobs.load_status(spark, f"{data_root}/odd").collect()
    assert status and not any(r.loaded or r.sku_count or r.spu_count for r in status)
    assert "pass" not in {r.status for r in jobs.load_reconciliation(spark, f"{data_root}/odd").collect()}


def test_earliest_copy_of_a_page_wins(spark):
    body = '{{"data":{{"total":1,"merchantSpuDtoList":[{{"spuId":{}}}]}}}}'
    rows = [(1, "b", 1, body.format(n), dt.datetime(2026, 1, day)) for n, day in ((5, 3), (6, 2), (5, 1))]
    for order in (rows, rows[::-1]):
        pages = spark.createDataFrame(order, "crawl_id long, brand string, page_num int, body string, fetched_at timestamp")
        assert [r.spu_id for r in flatten_catalog_pages(pages).collect()] == [5]


def test_division_of_large_integers_is_exact(spark):
    frame = spark.createDataFrame([(2**60 + 1, 1), (-5, 2), (7, 0)], "n long, d long")
    assert [r.q for r in frame.select(div_round(frame.n, frame.d).alias("q")).collect()] == [2**60 + 1, -3, None]
