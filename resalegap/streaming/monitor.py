"""The price monitor as a stream.

Each micro-batch runs the batch replay's single-shuffle walk, seeded with
the stored state of the keys it touches: the key's SKU, its last stored
state and the last arrival processed.  The state table is published as a
version named by the batch id and each batch's state rows and cycle counts
are written under the batch id, so a retried batch reads the state before
its id and replaces only its own output; after a restart the query neither
repeats nor drops state rows.

A key counts only its smallest SKU.  The stream knows the SKUs seen so
far; observations of one cycle arrive together, so the smallest SKU is seen
with the key's first cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resalegap.operators.changes import KEY, change_summary, state_rows, walk_seeded
from resalegap.plans.store import VersionedTable

SEED_COLUMNS = ["spu_id", "size_kr", "sku_id", "snapshot_at", "cn_lowest", "offer_price", "in_stock",
                "last_seq", "has_state"]


def monitor_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Process one micro-batch of observations against the stored key states."""
    spark = batch.sparkSession
    table = VersionedTable(spark, f"{out}/key-state")
    prev = table.read(before_seq=batch_id)
    keys = batch.select(*KEY).distinct()
    seeds = None if prev is None else prev.join(keys, KEY, "left_semi").select(*SEED_COLUMNS)
    walked = walk_seeded(batch, seeds).persist()
    try:
        part = f"batch={batch_id:012d}"
        steps = walked.filter(F.col("kind") == "walk")
        state_rows(steps).write.mode("overwrite").parquet(f"{out}/states/{part}")
        change_summary(steps).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/summary/{part}"
        )
        touched = walked.filter(F.col("kind") == "state").select(
            "spu_id", "size_kr", "sku_id", F.col("observed_at").alias("snapshot_at"), "cn_lowest",
            "offer_price", "in_stock", F.col("seq").alias("last_seq"), F.col("stored").alias("has_state"),
        )
        state = touched if prev is None else prev.join(keys, KEY, "left_anti").select(*SEED_COLUMNS).unionByName(touched)
        table.publish(state, batch_id, version=f"batch-{batch_id:012d}")
    finally:
        walked.unpersist()


def run_monitor(observations: DataFrame, out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Start the monitor; state rows go to ``out/states``, cycle counts to ``out/summary``.

    In production the trigger is ``{"processingTime": "30 minutes"}``; the
    default processes what has landed and stops.
    """
    out = out.rstrip("/")
    writer = observations.writeStream.foreachBatch(
        lambda batch, batch_id: monitor_batch(batch, batch_id, out)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
