"""Explicit schemas of the landed tables and the tables the jobs write.

Reading with a declared schema keeps scans free of inference and makes a
changed upstream type fail loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

SIZES = T.ArrayType(
    T.StructType(
        [
            T.StructField("size", T.StringType()),
            T.StructField("available", T.BooleanType()),
        ]
    )
)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "sizes": SIZES,
}

# One row per sheet row of a catalogue workbook.  Every cell is text as typed,
# except the two identifiers; the loader adds file name and sheet row number.
EXPORT_ROWS = _schema(
    "file_name string, row_no bigint, spu_id bigint, style_id string, item_name string, "
    "brand string, primary_category string, secondary_category string, spu_image string, "
    "sku_id bigint, size_spec string, sku_image string, listing_status string, "
    "avg_30_day string, cn_lowest string, est_payout string, total_sales string, barcode string"
)

# Listing of the export landing folder.
EXPORT_FILES = _schema("path string, file_name string, modified_at timestamp")

# The retailer lookup log: one row per stored lookup of a style.
OFFER_LOG = _schema(
    "style_id string, found boolean, brand string, link string, product_name string, "
    "price bigint, original_price bigint, discount_rate int, goods_no string, sizes sizes, "
    "in_stock boolean, updated_at timestamp, seq bigint"
)

SEARCH_PAGES = _schema("style_id string, html string, fetched_at timestamp")

PRODUCT_RESPONSES = _schema("goods_no string, seq bigint, url string, body string")

CATALOG_PAGES = _schema(
    "crawl_id bigint, brand string, page_num int, body string, fetched_at timestamp"
)

BRAND_DIRECTORY = _schema("brand_id bigint, brand_name string, list_pos int")

PRICE_OBSERVATIONS = _schema(
    "spu_id bigint, style_id string, brand string, item_name string, sku_id bigint, "
    "size_kr string, cn_lowest bigint, est_payout bigint, goods_no string, "
    "offer_price bigint, in_stock boolean, observed_at timestamp, seq bigint"
)

EXPORT_WORKBOOKS = _schema("path string, account_id bigint, file_name string, modified_at timestamp, content binary")

TABLES: dict[str, T.StructType] = {
    "export_rows": EXPORT_ROWS,
    "export_files": EXPORT_FILES,
    "offer_log": OFFER_LOG,
    "search_pages": SEARCH_PAGES,
    "product_responses": PRODUCT_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "brand_directory": BRAND_DIRECTORY,
    "price_observations": PRICE_OBSERVATIONS,
    "export_workbooks": EXPORT_WORKBOOKS,
}
