"""Publishing the pick report as UTF-8 JSON datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.operators.reports import FEED_COLUMNS, pick_history, report_brands, report_feed, report_rows
from resalegap.settings import RunSettings

FEED_SCHEMA = (
    "spu_id bigint, style_id string, brand string, item_name string, size_kr string, "
    "est_payout bigint, cn_lowest bigint, avg_30_day bigint, total_sales bigint, offer_price bigint, "
    "goods_no string, in_stock boolean, offer_name string, display_name string, "
    "catalog_link string, offer_link string, snap_date string"
)


def publish_report(picks: DataFrame, offer_log: DataFrame, settings: RunSettings, root: str) -> DataFrame:
    """Write report rows (partitioned by date), pick counts per date and the brand list.

    JSON text is written as UTF-8 without escaping beyond JSON's own rules;
    the returned rows are read back from the written report rows.
    """
    root = root.rstrip("/")
    feed = report_feed(report_rows(picks, offer_log), settings.catalog_link, settings.offer_link)
    feed.write.mode("overwrite").partitionBy("snap_date").option("encoding", "UTF-8").json(f"{root}/rows")
    pick_history(picks).write.mode("overwrite").option("encoding", "UTF-8").json(f"{root}/history")
    report_brands(feed).write.mode("overwrite").option("encoding", "UTF-8").json(f"{root}/brands")
    spark = picks.sparkSession
    return spark.read.schema(FEED_SCHEMA).json(f"{root}/rows").select(*FEED_COLUMNS).withColumn(
        "snap_date", F.col("snap_date").cast("string")
    )
