"""Flattening saved pages of the marketplace's per-brand catalogue API.

Page 1 of a crawl of a brand states the total number of products; pages
1 to ceil(total / page size) are kept and later ones ignored.  A page whose
body is missing or not JSON is skipped; if a page was saved more than once
the earliest usable copy counts.  Bodies are parsed once into VARIANT and
the product list is exploded with its positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 20

ITEM_COLUMNS = ["crawl_id", "brand", "page_num", "item_pos", "spu_id", "item"]


def flatten_catalog_pages(pages: DataFrame, page_size: int = PAGE_SIZE,
                          max_pages: int | None = None) -> DataFrame:
    keys = ["crawl_id", "brand"]
    parsed = pages.withColumn("doc", F.try_parse_json("body")).filter(F.col("doc").isNotNull())
    total = F.try_variant_get("doc", "$.data.total", "bigint")
    usable = parsed.filter((F.col("page_num") != 1) | total.isNotNull())
    chosen = usable.groupBy(*keys, "page_num").agg(F.min_by("body", "fetched_at").alias("body"))
    doc = F.try_parse_json("body")
    firsts = chosen.filter(F.col("page_num") == 1).select(
        *keys, F.try_variant_get(doc, "$.data.total", "bigint").alias("total")
    )
    last_page = F.ceil(F.col("total") / F.lit(page_size))
    if max_pages is not None:
        last_page = F.least(last_page, F.lit(max_pages))
    kept = chosen.join(firsts, keys).filter(F.col("page_num").between(1, last_page))
    items = F.try_variant_get(doc, "$.data.merchantSpuDtoList", "array<variant>")
    return kept.select(*keys, "page_num", F.posexplode(items).alias("item_pos", "v")).select(
        *keys,
        F.col("page_num").cast("int"),
        F.col("item_pos").cast("int"),
        F.try_variant_get("v", "$.spuId", "bigint").alias("spu_id"),
        F.to_json("v").alias("item"),
    )
