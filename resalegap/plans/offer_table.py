"""The maintained current-offers table.

The stored state is one summary row per style (latest found lookup, latest
lookup of any kind, latest update time).  Folding new lookups in is a
merge of maxima, so it is order-independent and idempotent: a day merged
twice, days merged out of order, or rows written twice change nothing.
The published table is a projection of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.operators.offers import summaries_to_current, upsert_offers
from resalegap.plans.store import VersionedTable


class OfferTable:
    def __init__(self, spark: SparkSession, root: str):
        self.state = VersionedTable(spark, root)

    def upsert(self, new_offers: DataFrame, seq: int | None = None) -> None:
        """Merge new lookups into the table and publish the result as a new version."""
        head = self.state.head()
        seq = (head.seq + 1 if head is not None else 0) if seq is None else seq
        merged = upsert_offers(self.state.read(before_seq=seq), new_offers)
        self.state.publish(merged, seq)

    def current(self) -> DataFrame | None:
        state = self.state.read()
        return None if state is None else summaries_to_current(state)


def upsert_by_day(spark: SparkSession, offer_log: DataFrame, root: str,
                  days: list | None = None) -> DataFrame:
    """Build the current-offers table by merging the log's lookups day by day.

    ``days`` restricts and orders the merged days (UTC dates); by default the
    whole log is merged as one batch, which gives the same table.
    """
    table = OfferTable(spark, root)
    if days is None:
        table.upsert(offer_log)
    else:
        for day in days:
            table.upsert(offer_log.filter(F.to_date("updated_at") == F.lit(day)))
    return table.current()
