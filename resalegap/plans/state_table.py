"""The monitor's state table: appended state rows per watched product size."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalegap.operators.changes import KEY, current_watch_rows
from resalegap.plans.store import read_parquet_if_exists

SEED_COLUMNS = [
    "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name", "cn_lowest", "offer_price",
    "est_payout", "avg_30_day", "total_sales", "goods_no", "in_stock", "snapshot_at",
]


STORED_COLUMNS = [*SEED_COLUMNS, "seq"]


def _stamped(rows: DataFrame, at: datetime | None, run_id: str) -> DataFrame:
    """Rows dated ``at`` or by the write time, with a ``seq`` that follows every row written before."""
    time: Column = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return rows.withColumns({
        "snapshot_at": time, "seq": F.unix_micros(F.current_timestamp()), "run_id": F.lit(run_id),
    })


def append_states(rows: DataFrame, root: str, at: datetime | None = None) -> DataFrame:
    """Append baseline state rows; return this write's rows."""
    run_id = uuid.uuid4().hex
    stamped = _stamped(rows, at, run_id)
    stamped.write.mode("append").parquet(root)
    stored = rows.sparkSession.read.schema(stamped.schema).parquet(root)
    return stored.filter(F.col("run_id") == F.lit(run_id)).select(*SEED_COLUMNS)


def append_changed_states(found: DataFrame, watch: DataFrame, root: str, at: datetime | None = None) -> DataFrame:
    """Append a state row for each changed key; return the comparison rows."""
    changed = found.filter("changed").select(*KEY)
    zero = F.lit(0).cast("bigint")
    states = current_watch_rows(watch).join(changed, KEY, "left_semi").select(
        "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name",
        F.coalesce("cn_lowest", zero).alias("cn_lowest"),
        F.coalesce("offer_price", zero).alias("offer_price"),
        F.coalesce("est_payout", zero).alias("est_payout"),
        zero.alias("avg_30_day"), zero.alias("total_sales"), "goods_no", "in_stock",
    )
    _stamped(states, at, uuid.uuid4().hex).write.mode("append").parquet(root)
    return found


def with_recorded_states(history: DataFrame, root: str) -> DataFrame:
    """The states that the observations give and everything that runs have appended under ``root``."""
    columns = [c for c in STORED_COLUMNS if c in history.columns]
    recorded = read_parquet_if_exists(history.sparkSession, root, history.select(*columns).schema)
    return history.select(*columns) if recorded is None else history.select(*columns).unionByName(recorded)
