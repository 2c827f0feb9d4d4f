"""Pick summaries and the report datasets.

The report collapses same-day repeats of a pick, fills missing values for
display and builds links; the viewer's filters and brand list are plain
filters and a distinct over the same rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalegap.functions.numbers import mean_round, mean_round_tenths
from resalegap.functions.text import fold_key
from resalegap.settings import CATALOG_LINK, OFFER_LINK

REPORT_ROW_COLUMNS = [
    "spu_id", "style_id", "brand", "item_name", "size_kr", "est_payout", "cn_lowest",
    "avg_30_day", "total_sales", "offer_price", "goods_no", "in_stock", "snap_date", "offer_name",
]

FEED_COLUMNS = [
    "spu_id", "style_id", "brand", "item_name", "size_kr", "est_payout", "cn_lowest",
    "avg_30_day", "total_sales", "offer_price", "goods_no", "in_stock", "offer_name",
    "display_name", "snap_date", "catalog_link", "offer_link",
]

FILTER_COLUMNS = [
    "spu_id", "style_id", "brand", "item_name", "size_kr", "offer_price", "goods_no",
    "display_name", "snap_date",
]

DISPLAY_NAME_CHARS = 50


def _brand_group(df: DataFrame, *keys: str) -> DataFrame:
    """Group by brand ignoring case and trailing spaces (nulls form one group)."""
    return df.withColumn("_brand_key", fold_key("brand")).groupBy(*keys, "_brand_key")


def brand_summary(picks: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Per brand, picks stamped at or after ``as_of - lookback``, most picks first."""
    since = F.lit(as_of - lookback).cast("timestamp")
    recent = picks.filter(F.col("snapshot_at") >= since)
    return (
        _brand_group(recent)
        .agg(
            F.min("brand").alias("brand"),
            F.count(F.lit(1)).cast("bigint").alias("picks"),
            mean_round_tenths(F.col("cn_margin_pct")).alias("avg_cn_margin_pct"),
            mean_round(F.col("offer_price")).alias("avg_price"),
            mean_round(F.col("cn_lowest")).alias("avg_cn_lowest"),
        )
        .orderBy(F.col("picks").desc(), F.col("_brand_key"))
        .drop("_brand_key")
    )


def brand_daily_picks(picks: DataFrame) -> DataFrame:
    """Pick count, mean resale margin and mean retail price per brand and day."""
    return (
        _brand_group(picks, "snap_date")
        .agg(
            F.min("brand").alias("brand"),
            F.count(F.lit(1)).cast("bigint").alias("picks"),
            mean_round_tenths(F.col("cn_margin_pct")).alias("avg_cn_margin_pct"),
            mean_round(F.col("offer_price")).alias("avg_price"),
        )
        .drop("_brand_key")
        .select("snap_date", "brand", "picks", "avg_cn_margin_pct", "avg_price")
    )


def pick_history(picks: DataFrame) -> DataFrame:
    """Recorded pick rows per pick date, newest first (repeats counted)."""
    return (
        picks.groupBy(F.to_date("snapshot_at").alias("snap_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(F.col("snap_date").desc())
    )


def report_rows(picks: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Picks with the retailer's listing name, same-day repeats collapsed.

    A listing logged under two names gives a row per name.  The name pairs
    are de-duplicated before the join, so the log contributes one row per
    distinct (listing, name).
    """
    names = (
        offer_log.filter(F.col("goods_no").isNotNull())
        .select("goods_no", F.col("product_name").alias("offer_name"))
        .distinct()
    )
    rows = picks.withColumn("snap_date", F.to_date("snapshot_at")).join(names, "goods_no", "left")
    return rows.select(*REPORT_ROW_COLUMNS).distinct().orderBy("brand", "style_id", "size_kr")


def _link(template: str, field: str) -> Column:
    before, after = template.split("{" + field + "}")
    return F.concat(F.lit(before), F.col(field), F.lit(after))


def report_feed(rows: DataFrame, catalog_link: str = CATALOG_LINK, offer_link: str = OFFER_LINK) -> DataFrame:
    """Report rows shaped for display: filled values, display name and links."""
    text = ["style_id", "brand", "item_name", "size_kr", "goods_no", "offer_name"]
    numbers = ["spu_id", "est_payout", "cn_lowest", "avg_30_day", "total_sales", "offer_price"]
    filled = rows.withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in text}
        | {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in numbers}
        | {
            "in_stock": F.coalesce(F.col("in_stock"), F.lit(False)),
            "snap_date": F.date_format("snap_date", "yyyy-MM-dd"),
        }
    )
    name = F.when(F.col("offer_name") != "", F.col("offer_name")).otherwise(F.col("item_name"))
    return filled.withColumns({
        "display_name": F.substring(name, 1, DISPLAY_NAME_CHARS),
        "catalog_link": _link(catalog_link, "style_id"),
        "offer_link": _link(offer_link, "goods_no"),
    }).select(*FEED_COLUMNS)


def report_filter(feed: DataFrame, date: str | None = None, brand: str | None = None,
                  search: str | None = None) -> DataFrame:
    """The viewer's filters: exact date, exact brand, and a case-insensitive
    literal substring of the style code or the catalogue name."""
    cond = F.lit(True)
    if date:
        cond = cond & (F.col("snap_date") == F.lit(date))
    if brand:
        cond = cond & (F.col("brand") == F.lit(brand))
    if search:
        s = F.lit(search.lower())
        cond = cond & (F.lower("style_id").contains(s) | F.lower("item_name").contains(s))
    return feed.filter(cond).select(*FILTER_COLUMNS)


def report_brands(feed: DataFrame) -> DataFrame:
    """Distinct brands of the report in binary order, for the brand filter."""
    return feed.select("brand").distinct().orderBy(F.col("brand").cast("binary"))


def pick_margin_bands(picks: DataFrame, width: int = 5) -> DataFrame:
    """Picks per day, brand and resale-margin band of ``width`` percentage points.

    ``band_start`` is the band's lower edge (``-20`` holds margins from -20.0
    up to but excluding -15.0); brands compare ignoring case and trailing
    spaces.  Shows whether a day's opportunities are a few deep discounts or
    many shallow ones.
    """
    band = (F.floor(F.col("cn_margin_pct") / width) * width).cast("int")
    return (
        _brand_group(picks.withColumn("band_start", band), "snap_date", "band_start")
        .agg(
            F.min("brand").alias("brand"),
            F.count(F.lit(1)).cast("bigint").alias("picks"),
            mean_round(F.col("offer_price")).alias("avg_price"),
        )
        .select("snap_date", "brand", "band_start", "picks", "avg_price")
    )
