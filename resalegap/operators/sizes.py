"""Typing workbook rows as variants and filling their sizes.

The Korean shoe size comes from every spec; the apparel size only for
products in an apparel category, and it is cleared for fragments ('A' from
'SIZE A/M') and underwear.  Both depend only on the row and its product, so
the sizes are one projection after a join to the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.functions.sizes import APPAREL_CATEGORIES, apparel_cleared, apparel_run, kr_size

VARIANT_COLUMNS = [
    "sku_id", "spu_id", "size_spec", "size_kr", "size_apparel", "sku_image", "listing_status",
    "avg_30_day", "cn_lowest", "est_payout", "total_sales", "file_name",
]


def with_sizes(clean: DataFrame, products: DataFrame,
               categories: tuple[str, ...] = APPAREL_CATEGORIES) -> DataFrame:
    """Clean rows with ``size_kr``, ``size_apparel`` and the step flags.

    ``kr_set``, ``apparel_set`` and ``apparel_cleared`` record what each size
    step did, for the load report.
    """
    cats = products.select("file_name", "spu_id", F.col("primary_category").alias("_product_cat"))
    run = apparel_run("size_spec", "_product_cat", categories)
    return (
        clean.join(cats, ["file_name", "spu_id"], "left")
        .withColumn("size_kr", kr_size("size_spec"))
        .withColumn("_run", run)
        .withColumn("apparel_cleared", apparel_cleared("_run", "_product_cat"))
        .withColumn("size_apparel", F.when(~F.col("apparel_cleared"), F.col("_run")))
        .withColumn("kr_set", F.col("size_kr").isNotNull())
        .withColumn("apparel_set", F.col("_run").isNotNull())
        .drop("_run", "_product_cat")
    )


def variant_sizes(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean row typed as a variant, with its two sizes."""
    return with_sizes(clean, products).select(
        "file_name", "row_no", "sku_id", "spu_id", "size_spec", "size_kr", "size_apparel",
        "sku_image", "listing_status", "avg_30_day", "cn_lowest", "est_payout", "total_sales",
    )


def size_coverage(variants: DataFrame) -> DataFrame:
    """How many variants have a KR size, an apparel size, or neither."""
    kr = F.col("size_kr").isNotNull()
    ap = F.col("size_apparel").isNotNull()
    return variants.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(kr).alias("kr"),
        F.count_if(ap).alias("apparel"),
        F.count_if(~kr & ~ap).alias("neither"),
    )


def size_step_counts(sized: DataFrame) -> DataFrame:
    """Rows each size step filled or cleared, from the flags of ``with_sizes``."""
    return sized.agg(
        F.count_if("kr_set").alias("kr_set"),
        F.count_if("apparel_set").alias("apparel_set"),
        F.count_if("apparel_cleared").alias("apparel_cleared"),
    )


def unsized_samples(variants: DataFrame, products: DataFrame, limit: int = 5) -> DataFrame:
    """The first variants by SKU with no size, to guide new size rules.

    The limit is the feature: a short sample list, planned as a top-k.
    """
    unsized = variants.filter(F.col("size_kr").isNull() & F.col("size_apparel").isNull())
    top = unsized.orderBy("sku_id").limit(limit)
    prods = products.select("file_name", "spu_id", "item_name", "primary_category")
    return (
        top.join(prods, ["file_name", "spu_id"], "left")
        .select("sku_id", "spu_id", "size_spec", "item_name", "primary_category")
        .orderBy("sku_id")
    )
