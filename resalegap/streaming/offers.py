"""Keeping the current-offers table up to date from the lookup log stream.

Each micro-batch is folded into the stored summaries (see
``resalegap.plans.offer_table``) and published as the version named by the
batch id.  A retried batch reads the version before its id and rewrites its
own version, so retries and restarts write nothing twice; the merge itself
is order-independent, so late rows and repeated rows are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from resalegap.operators.offers import upsert_offers
from resalegap.plans.offer_table import OfferTable


def maintain_current_offers(offer_stream: DataFrame, table_root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    table = OfferTable(offer_stream.sparkSession, table_root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        merged = upsert_offers(table.state.read(before_seq=batch_id), batch)
        table.state.publish(merged, batch_id, version=f"batch-{batch_id:012d}")

    writer = offer_stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
