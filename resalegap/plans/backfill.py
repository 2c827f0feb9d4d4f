"""Rebuilding the pick history for every loaded workbook date.

For each date d of a successful load, the catalogue is that workbook's
products and variants, and the offers are the current-offers table as it
stood at the end of d.  Rather than one job per day, the whole history is
one plan: the lookup log is summarised per style and day, each
(style, load date) pair of the catalogues is added as a query row, and a
running merge over each style's rows in day order gives every style's
current offer as of each date.  Each style's window holds one row per
lookup day plus one per load date, so no style-by-day pairs are formed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key
from resalegap.operators.offers import offer_summaries, summaries_to_current
from resalegap.operators.picks import PICK_COLUMNS, pick_opportunities
from resalegap.plans.catalog import catalog_of, failed_files, loadable_workbooks
from resalegap.plans.store import read_parquet_if_exists
from resalegap.settings import RunSettings

RECORDED_COLUMNS = PICK_COLUMNS + ["snapshot_at", "snap_date"]


def offers_as_of(offer_log: DataFrame, queries: DataFrame) -> DataFrame:
    """Current offers per (style_key, snap_date) from lookups dated up to that day.

    ``queries`` holds the (style_key, snap_date) pairs wanted.
    """
    daily = offer_summaries(offer_log.withColumn("day", F.to_date("updated_at")), "day").withColumn(
        "is_query", F.lit(False)
    )
    asks = queries.select(
        "style_key",
        F.col("snap_date").alias("day"),
        F.lit(None).cast(daily.schema["last_found"].dataType).alias("last_found"),
        F.lit(None).cast(daily.schema["last_any"].dataType).alias("last_any"),
        F.lit(None).cast("timestamp").alias("max_updated_at"),
        F.lit(True).alias("is_query"),
    )
    w = Window.partitionBy("style_key").orderBy("day", "is_query").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def order(c: str):
        return F.struct(F.col(f"{c}.updated_at"), F.col(f"{c}.seq"))

    merged = daily.unionByName(asks).select(
        "style_key", "day", "is_query",
        F.max_by("last_found", order("last_found")).over(w).alias("last_found"),
        F.max_by("last_any", order("last_any")).over(w).alias("last_any"),
        F.max("max_updated_at").over(w).alias("max_updated_at"),
    )
    known = merged.filter(F.col("is_query") & F.col("last_any").isNotNull())
    return summaries_to_current(known.withColumnRenamed("day", "snap_date"), "snap_date")


def successful_workbooks(files: DataFrame, rows: DataFrame, clean: DataFrame) -> list:
    """Workbooks whose load would pass validation, in date order (a short list)."""
    books = loadable_workbooks(files, rows)
    bad = failed_files(clean, [w.file_name for w in books]) if books else set()
    return [w for w in books if w.file_name not in bad]


def backfill_picks(clean: DataFrame, books: list, offer_log: DataFrame, settings: RunSettings) -> DataFrame:
    """The rebuilt pick rows of the given successful workbooks' dates."""
    spark = clean.sparkSession
    if not books:
        return spark.createDataFrame([], _recorded_schema(spark))
    products, variants = catalog_of(clean.filter(F.col("file_name").isin([w.file_name for w in books])))
    products = products.withColumn("snap_date", F.col("load_date"))
    variants = variants.withColumn("snap_date", F.col("load_date"))
    queries = (
        products.filter(F.col("style_id").isNotNull())
        .select(fold_key("style_id").alias("style_key"), "snap_date")
        .distinct()
    )
    offers = offers_as_of(offer_log, queries)
    picks = pick_opportunities(products.drop("snap_date"), variants, offers, settings.ratio, by=("snap_date",))
    at = F.make_timestamp(
        F.year("snap_date"), F.month("snap_date"), F.dayofmonth("snap_date"),
        F.lit(settings.backfill_pick_time.hour), F.lit(settings.backfill_pick_time.minute),
        F.lit(settings.backfill_pick_time.second),
    )
    return picks.withColumn("snapshot_at", at).select(*RECORDED_COLUMNS)


def _recorded_schema(spark: SparkSession):
    from pyspark.sql import types as T

    dec = T.DecimalType(14, 1)
    fields = [
        ("spu_id", T.LongType()), ("style_id", T.StringType()), ("brand", T.StringType()),
        ("item_name", T.StringType()), ("sku_id", T.LongType()), ("size_kr", T.StringType()),
        ("est_payout", T.LongType()), ("cn_lowest", T.LongType()), ("avg_30_day", T.LongType()),
        ("total_sales", T.LongType()), ("offer_price", T.LongType()), ("goods_no", T.StringType()),
        ("in_stock", T.BooleanType()), ("margin", T.LongType()), ("margin_pct", dec),
        ("cn_margin", T.LongType()), ("cn_margin_pct", dec), ("pick_reason", T.StringType()),
        ("snapshot_at", T.TimestampType()), ("snap_date", T.DateType()),
    ]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def record_backfill(clean: DataFrame, books: list, offer_log: DataFrame,
                    settings: RunSettings, root: str) -> DataFrame:
    """Append each date's rebuilt picks partitioned by ``snap_date`` and return the history.

    Dates already present in ``root`` were completed by an earlier run, so
    a stopped backfill resumes with the remaining dates.
    """
    spark = clean.sparkSession
    existing = read_parquet_if_exists(spark, root)
    done = set() if existing is None else {r.snap_date for r in existing.select("snap_date").distinct().collect()}
    todo = [w for w in books if w.load_date not in done]
    if todo:
        backfill_picks(clean, todo, offer_log, settings).write.mode("append").partitionBy(
            "snap_date"
        ).parquet(root)
    stored = read_parquet_if_exists(spark, root)
    if stored is None:
        return spark.createDataFrame([], _recorded_schema(spark))
    return stored.select(*RECORDED_COLUMNS)
