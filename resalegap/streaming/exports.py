"""Ingesting catalogue workbook rows as their files land.

Cleaning is a per-row projection and filter, so the stream is stateless; a
file sink with a checkpoint records each processed file and each committed
batch, which makes the ingest exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from resalegap.operators.cleaning import clean_export

STREAM_COLUMNS = [
    "file_name", "row_no", "load_date", "spu_id", "sku_id", "style_id", "brand", "primary_category",
    "size_spec", "avg_30_day", "cn_lowest", "est_payout", "total_sales",
]


def ingest_exports(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest: clean rows appended under ``out`` partitioned by load date."""
    clean = clean_export(rows).select(*STREAM_COLUMNS)
    writer = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("load_date")
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(out)
