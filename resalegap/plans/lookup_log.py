"""Appending a lookup run's offer and miss rows to the retailer lookup log."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.operators.matching import LOOKUP_COLUMNS
from resalegap.plans.store import read_parquet_if_exists


def append_lookups(rows: DataFrame, root: str, at: datetime | None = None) -> DataFrame:
    """Append found rows and misses partitioned by lookup date; return this run's rows.

    Errored lookups have no row, so they stay eligible for the next run.  The rows are dated ``at``, or else by the
    write time, which is fixed once per run, and read back from storage.  Their ``seq`` is the write time in
    microseconds, so that they follow every row written before them.
    """
    run_id = uuid.uuid4().hex
    stamped = rows.withColumn("updated_at", F.current_timestamp() if at is None else F.lit(at).cast("timestamp")).withColumns({
        "seq": F.unix_micros(F.current_timestamp()),
        "lookup_date": F.to_date("updated_at"),
        "run_id": F.lit(run_id),
    })
    stamped.write.mode("append").partitionBy("lookup_date").parquet(root)
    stored = rows.sparkSession.read.schema(stamped.schema).parquet(root)
    return stored.filter(F.col("run_id") == F.lit(run_id)).select(*LOOKUP_COLUMNS)


def with_recorded_lookups(landed: DataFrame, root: str) -> DataFrame:
    """The landed lookup log and everything that runs have appended under ``root``."""
    recorded = read_parquet_if_exists(landed.sparkSession, root, landed.schema)
    return landed if recorded is None else landed.unionByName(recorded.select(*landed.columns))
