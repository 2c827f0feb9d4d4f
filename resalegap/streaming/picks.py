"""Producing picks continuously as retailer offer rows arrive.

Each arriving offer row is joined to the static current catalogue (a
stream-static join, so no state is kept) and filtered and priced as in
batch.  The file sink's commit log makes the output exactly-once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from resalegap.operators.picks import PICK_RATIO, pick_opportunities


def stream_picks(products: DataFrame, variants: DataFrame, offer_stream: DataFrame, out: str,
                 checkpoint: str, ratio: Decimal = PICK_RATIO, trigger: dict | None = None) -> StreamingQuery:
    picks = pick_opportunities(products, variants, offer_stream, ratio)
    writer = picks.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)
