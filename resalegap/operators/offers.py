"""The retailer lookup log and the current-offers table derived from it.

The log gains one row per looked-up style per day, so it is kept as a log and
reduced to one row per style when a current view is wanted.  The reduction
is a merge of three maxima per style (latest found row, latest row of any
kind, latest update time); maxima are commutative and idempotent, so
merging day by day, in any order, or rows written twice, all give the same
table.  The aggregation runs partially before the shuffle, so a style with
very many lookups does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key

OFFER_FIELDS = [
    "style_id", "found", "brand", "link", "product_name", "price", "original_price",
    "discount_rate", "goods_no", "sizes", "in_stock", "updated_at", "seq",
]


def style_key(c: str | Column = "style_id") -> Column:
    """Style codes compare ignoring case and trailing spaces."""
    return fold_key(c)


def _order() -> Column:
    return F.struct("updated_at", "seq")


def offer_summaries(offers: DataFrame, *keys: str) -> DataFrame:
    """Per key: latest found row, latest row and greatest update time.

    This is the mergeable state of the current-offers table; ``keys`` may add
    grouping columns (for example a day) beyond ``style_key``.
    """
    row = F.struct(*OFFER_FIELDS)
    return (
        offers.withColumn("style_key", style_key())
        .groupBy("style_key", *keys)
        .agg(
            F.max_by(F.when(F.col("found"), row), F.when(F.col("found"), _order())).alias("last_found"),
            F.max_by(row, _order()).alias("last_any"),
            F.max("updated_at").alias("max_updated_at"),
        )
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Combine summaries of the same key; used to fold new lookups into the table."""
    def order(c: str) -> Column:
        return F.struct(F.col(f"{c}.updated_at"), F.col(f"{c}.seq"))

    return summaries.groupBy("style_key", *keys).agg(
        F.max_by("last_found", order("last_found")).alias("last_found"),
        F.max_by("last_any", order("last_any")).alias("last_any"),
        F.max("max_updated_at").alias("max_updated_at"),
    )


def summaries_to_current(summaries: DataFrame, *keys: str) -> DataFrame:
    chosen = F.coalesce(F.col("last_found"), F.col("last_any"))
    fields = [
        (F.col("max_updated_at") if f == "updated_at" else chosen[f]).alias(f)
        for f in OFFER_FIELDS
    ]
    return summaries.select("style_key", *keys, *fields)


def current_offers(offers: DataFrame) -> DataFrame:
    """One row per style: the latest found lookup, else the latest miss.

    Values come from the chosen row; ``updated_at`` is the latest lookup of
    any kind, so a later miss refreshes the time but never erases a price.
    """
    return summaries_to_current(offer_summaries(offers))


def upsert_offers(state: DataFrame | None, new_offers: DataFrame) -> DataFrame:
    """Fold newly logged lookups into the stored current-offers state.

    The state is the table of ``offer_summaries``; it keeps the chosen rows'
    own update times, which the published table replaces by the key's latest
    time, so later merges still order rows correctly.
    """
    incoming = offer_summaries(new_offers)
    if state is None:
        return incoming
    return merge_summaries(state.select(*incoming.columns).unionByName(incoming))


def offer_price_changes(offers: DataFrame) -> DataFrame:
    """Per style, each found lookup whose price or stock differs from the previous found one.

    Misses in between are ignored; rows written twice count once.
    """
    found = offers.filter(F.col("found")).dropDuplicates(["seq"]).withColumn("style_key", style_key())
    w = Window.partitionBy("style_key").orderBy("updated_at", "seq")
    prev = found.select(
        "style_key", "seq", "updated_at", "goods_no", "price", "in_stock",
        F.lag("price").over(w).alias("prev_price"),
        F.lag("in_stock").over(w).alias("prev_in_stock"),
        F.lag("seq").over(w).alias("prev_seq"),
    )
    changed = prev.filter(
        F.col("prev_seq").isNotNull()
        & (~F.col("price").eqNullSafe(F.col("prev_price"))
           | ~F.col("in_stock").eqNullSafe(F.col("prev_in_stock")))
    )
    return changed.select(
        "style_key", "seq", "updated_at", "goods_no", "prev_price", "price", "prev_in_stock", "in_stock"
    )


def stock_summary(current: DataFrame, first_n: int = 5) -> DataFrame:
    """Per found current listing: in stock, first available sizes and counts.

    Array functions over the size list, no explode.
    """
    sizes = F.coalesce(F.col("sizes"), F.array().cast("array<struct<size:string,available:boolean>>"))
    avail = F.filter(sizes, lambda e: F.coalesce(e["available"], F.lit(False)))
    return current.filter(F.col("found")).select(
        "style_key",
        "goods_no",
        in_stock_from_sizes("sizes").alias("in_stock"),
        F.array_join(F.slice(F.transform(avail, lambda e: e["size"]), 1, first_n), ", ").alias("first_available"),
        F.size(F.filter(sizes, lambda e: e["available"] == F.lit(False))).cast("int").alias("sold_out"),
        F.size(F.filter(sizes, lambda e: e["available"].isNull())).cast("int").alias("unknown"),
        F.size(sizes).cast("int").alias("options"),
    )


def in_stock_from_sizes(sizes: str | Column) -> Column:
    """A listing is in stock when some size is known to be available."""
    c = F.col(sizes) if isinstance(sizes, str) else sizes
    return F.coalesce(F.exists(c, lambda e: F.coalesce(e["available"], F.lit(False))), F.lit(False))


def offer_size_stock(current: DataFrame) -> DataFrame:
    """One row per listed size of each found current listing, in list order."""
    return current.filter(F.col("found") & F.col("sizes").isNotNull()).select(
        "style_key",
        "goods_no",
        F.posexplode("sizes").alias("pos", "e"),
    ).select(
        "style_key", "goods_no", F.col("pos").cast("int").alias("pos"),
        F.col("e.size").alias("size"), F.col("e.available").alias("available"),
    )


def lookup_miss_streaks(offers: DataFrame) -> DataFrame:
    """Per style: lookups, misses since the last found lookup, and when it was last found.

    Styles the retailer keeps not finding can be retired from the daily
    lookups.  The window and the aggregation share one partitioning by
    style, so the log is shuffled once.
    """
    unique = offers.dropDuplicates(["seq"]).withColumn("style_key", style_key())
    by_style = Window.partitionBy("style_key")
    marked = unique.withColumn("last_found_at", F.max(F.when(F.col("found"), F.col("updated_at"))).over(by_style))
    after = F.col("last_found_at").isNull() | (F.col("updated_at") > F.col("last_found_at"))
    return marked.groupBy("style_key").agg(
        F.min("style_id").alias("style_id"),
        F.count(F.lit(1)).cast("bigint").alias("lookups"),
        F.count_if(~F.col("found") & after).cast("bigint").alias("misses_since_found"),
        F.max("last_found_at").alias("last_found_at"),
        F.max("updated_at").alias("last_lookup_at"),
    )
