"""The recorded pick history: appended per run, partitioned by pick date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.operators.picks import PICK_COLUMNS

RECORDED_COLUMNS = PICK_COLUMNS + ["snapshot_at", "snap_date"]


def record_picks(run: DataFrame, root: str) -> DataFrame:
    """Append one run's stamped picks without de-duplication and return them.

    A rerun appends its rows again, as a new run.  The returned rows are
    read back from the stored partition, filtered to this run.
    """
    run_id = uuid.uuid4().hex
    rows = run.select(*RECORDED_COLUMNS).withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").partitionBy("snap_date").parquet(root)
    stored = run.sparkSession.read.schema(rows.schema).parquet(root)
    return stored.filter(F.col("run_id") == F.lit(run_id)).select(*RECORDED_COLUMNS)
