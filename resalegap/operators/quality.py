"""Load checks: what the catalogue holds per landed file, and whether to reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.sources.exports import export_candidates


def load_status(files: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Per landed file: current variants and products whose file name equals it.

    Counts are aggregated per file before the join, so only one row per file
    reaches the landing-folder listing.
    """
    skus = variants.groupBy("file_name").agg(F.count(F.lit(1)).alias("sku_count"))
    spus = products.groupBy("file_name").agg(F.count(F.lit(1)).alias("spu_count"))
    joined = files.join(skus, "file_name", "left").join(spus, "file_name", "left")
    sku_count = F.coalesce(F.col("sku_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "path",
        "file_name",
        sku_count.alias("sku_count"),
        F.coalesce(F.col("spu_count"), F.lit(0)).cast("bigint").alias("spu_count"),
        (sku_count > 0).alias("loaded"),
    )


def reconcile_load(files: DataFrame, clean: DataFrame, status: DataFrame,
                   max_diff: int = 10, max_pct: float = 1.0) -> DataFrame:
    """Expected (clean rows of the file) against loaded (current variants).

    A file passes only when both tolerances hold; with no expected rows the
    check is skipped, and a file with no loaded rows is not loaded.
    """
    expected = clean.groupBy("file_name").agg(F.count(F.lit(1)).alias("expected"))
    # A name listed under two paths has the same count on both rows.
    loaded = status.groupBy("file_name").agg(F.max("sku_count").alias("loaded"))
    names = export_candidates(files).select("file_name").distinct()
    rows = names.join(expected, "file_name", "left").join(loaded, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("loaded"),
    )
    diff = F.abs(F.col("expected") - F.col("loaded"))
    pct = diff / F.greatest(F.col("expected"), F.lit(1)) * 100
    status_col = (
        F.when(F.col("expected") == 0, "skipped")
        .when(F.col("loaded") == 0, "not_loaded")
        .when((F.col("diff") <= max_diff) & (F.col("pct") <= max_pct), "pass")
        .otherwise("reload")
    )
    return (
        rows.withColumn("diff", diff.cast("bigint"))
        .withColumn("pct", pct.cast("double"))
        .withColumn("status", status_col)
    )
