"""Price and stock change detection for watched product sizes.

``change_history`` replays the monitor over a whole observation table in
one shuffle: rows are hash-partitioned by key and sorted by (key, SKU,
arrival) within each partition, and ``mapInPandas`` walks them with the
monitor's state machine, passing over copies (same ``seq``) and every SKU
but the key's smallest, which sorts first.  Memory is one key's state, not
one key's rows, so a key with very many observations streams through its
task (and spills in the sort) instead of being collected.  Alert text and
counts are built by Spark afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.functions.monitor import KeyWalker, State, alert_message

KEY = ["spu_id", "size_kr"]

OBSERVED = [
    "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name", "cn_lowest", "offer_price",
    "est_payout", "goods_no", "in_stock", "observed_at", "seq",
]

WALK_SCHEMA = (
    "spu_id bigint, size_kr string, sku_id bigint, style_id string, brand string, item_name string, "
    "cn_lowest bigint, offer_price bigint, est_payout bigint, goods_no string, in_stock boolean, "
    "observed_at timestamp, seq bigint, stored boolean, first_seen boolean, cn_changed boolean, "
    "price_changed boolean, stock_changed boolean, old_cn_lowest bigint, old_offer_price bigint, "
    "old_in_stock boolean"
)

STATE_COLUMNS = [
    "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name", "cn_lowest", "offer_price",
    "est_payout", "goods_no", "in_stock", "snapshot_at", "seq", "first_seen", "cn_changed",
    "price_changed", "stock_changed", "message",
]

OUTCOME_FIELDS = ["stored", "first_seen", "cn_changed", "price_changed", "stock_changed",
                  "old_cn_lowest", "old_offer_price", "old_in_stock"]


def _nulls_to_none(series: pd.Series):
    return series.astype(object).where(series.notna(), None).to_numpy()


def _walk_sorted(batches: Iterator[pd.DataFrame], seeded: bool = False) -> Iterator[pd.DataFrame]:
    """Walk rows sorted by (key, [seed first,] sku_id, seq), carrying the key across batches.

    The first SKU of a key's run is its smallest; rows of other SKUs and
    already seen ``seq`` values are passed over.  With ``seeded``, a key's
    run may start with a seed row holding its stored state (``seed`` true),
    and each key's state after the walk is emitted as a ``kind = 'state'``
    row in the observation columns (``stored`` tells whether it has one).
    """
    key = sku = last_seq = None
    walker: KeyWalker | None = None
    fresh = True
    states: list[tuple] = []

    def close_key():
        if seeded and key is not None:
            st = walker.state
            states.append((key[0], key[1], sku, st.snapshot_at if st else None, st.cn_lowest if st else None,
                           st.offer_price if st else None, st.in_stock if st else None, last_seq, st is not None))

    for pdf in batches:
        spu, size = pdf["spu_id"].to_numpy(), pdf["size_kr"].to_numpy()
        skus, seqs, at = pdf["sku_id"].to_numpy(), pdf["seq"].to_numpy(), pdf["observed_at"].to_numpy()
        cn, price = _nulls_to_none(pdf["cn_lowest"]), _nulls_to_none(pdf["offer_price"])
        stock = _nulls_to_none(pdf["in_stock"])
        seed = pdf["seed"].to_numpy() if seeded else None
        has_state = _nulls_to_none(pdf["has_state"]) if seeded else None
        keep, outcomes = [], []
        for i in range(len(pdf)):
            k = (spu[i], size[i])
            if k != key:
                close_key()
                key, sku, last_seq, walker, fresh = k, None, None, KeyWalker(), True
                if seeded and seed[i]:
                    sku, last_seq = skus[i], seqs[i]
                    if has_state[i]:
                        walker = KeyWalker(State(at[i], cn[i], price[i], stock[i], None))
                    continue
            if fresh:
                fresh = False
                if sku is None or skus[i] < sku:
                    sku, last_seq = skus[i], (last_seq if sku == skus[i] else None)
            if skus[i] != sku or (last_seq is not None and seqs[i] <= last_seq):
                continue
            last_seq = seqs[i]
            outcome = walker.observe(at[i], cn[i], price[i], stock[i], seqs[i])
            if outcome is not None:
                keep.append(i)
                outcomes.append(outcome)
        out = pd.concat(
            [pdf.iloc[keep][OBSERVED].reset_index(drop=True), pd.DataFrame(outcomes, columns=OUTCOME_FIELDS)],
            axis=1,
        )
        if seeded:
            out["kind"] = "walk"
        yield out
    if seeded:
        close_key()
        frame = pd.DataFrame(states, columns=STATE_FIELDS, dtype=object)
        empty = pd.Series([None] * len(frame), dtype=object)
        typed = pd.DataFrame({c: frame[c] if c in STATE_FIELDS else empty for c in OBSERVED + OUTCOME_FIELDS})
        typed["observed_at"] = pd.to_datetime(frame["observed_at"])
        yield typed.assign(kind="state")


STATE_FIELDS = ["spu_id", "size_kr", "sku_id", "observed_at", "cn_lowest", "offer_price", "in_stock", "seq",
                "stored"]


def walk(observations: DataFrame) -> DataFrame:
    """Every counted, not-skipped observation with the monitor's outcome.

    One shuffle: rows are hash-partitioned by key and sorted by
    (key, SKU, arrival) within partitions, which is all the walk needs to
    drop copies and other SKUs as it goes.
    """
    ordered = observations.select(*OBSERVED).repartition(*KEY).sortWithinPartitions(*KEY, "sku_id", "seq")
    return ordered.mapInPandas(_walk_sorted, WALK_SCHEMA)


def walk_seeded(observations: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """``walk`` continuing from stored per-key states; also emits each key's new state.

    ``seeds`` has the key, ``sku_id`` (the key's SKU), ``snapshot_at``,
    ``cn_lowest``, ``offer_price``, ``in_stock``, ``last_seq`` and
    ``has_state``.  Output rows have ``kind`` 'walk' (as ``walk``) or 'state'.
    """
    rows = observations.select(*OBSERVED).withColumns({
        "seed": F.lit(False), "has_state": F.lit(None).cast("boolean"),
    })
    if seeds is not None:
        seed_rows = seeds.select(
            "spu_id", "size_kr", "sku_id",
            *[F.lit(None).cast(t).alias(c) for c, t in
              (("style_id", "string"), ("brand", "string"), ("item_name", "string"))],
            "cn_lowest", "offer_price", F.lit(None).cast("bigint").alias("est_payout"),
            F.lit(None).cast("string").alias("goods_no"), "in_stock",
            F.col("snapshot_at").alias("observed_at"), F.col("last_seq").alias("seq"),
            F.lit(True).alias("seed"), "has_state",
        )
        rows = rows.unionByName(seed_rows)
    ordered = rows.repartition(*KEY).sortWithinPartitions(*KEY, F.col("seed").desc(), "sku_id", "seq")
    return ordered.mapInPandas(lambda it: _walk_sorted(it, seeded=True), WALK_SCHEMA + ", kind string")


def state_rows(walked: DataFrame) -> DataFrame:
    """Stored states: observed values with null prices as 0, and the alert text."""
    changed = F.col("cn_changed") | F.col("price_changed") | F.col("stock_changed")
    msg = alert_message(
        F.col("brand"), F.col("style_id"), F.col("size_kr"),
        F.col("cn_changed"), F.col("old_cn_lowest"), F.coalesce("cn_lowest", F.lit(0)),
        F.col("price_changed"), F.col("old_offer_price"), F.coalesce("offer_price", F.lit(0)),
        F.col("stock_changed"), F.col("old_in_stock"), F.col("in_stock"),
    )
    return walked.filter("stored").select(
        "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name",
        F.coalesce("cn_lowest", F.lit(0).cast("bigint")).alias("cn_lowest"),
        F.coalesce("offer_price", F.lit(0).cast("bigint")).alias("offer_price"),
        F.coalesce("est_payout", F.lit(0).cast("bigint")).alias("est_payout"),
        "goods_no", "in_stock",
        F.col("observed_at").alias("snapshot_at"),
        "seq", "first_seen", "cn_changed", "price_changed", "stock_changed",
        F.when(changed, msg).alias("message"),
    )


def change_history(observations: DataFrame) -> DataFrame:
    """Each key's first sighting and every change, as stored state rows."""
    return state_rows(walk(observations))


def change_summary(walked: DataFrame) -> DataFrame:
    """Per 30-minute cycle: rows checked, rows changed and changes per field."""
    return (
        walked.groupBy(F.window("observed_at", "30 minutes")["start"].alias("cycle_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("checked"),
            F.count_if(F.col("stored") & ~F.col("first_seen")).cast("bigint").alias("changed"),
            F.count_if("cn_changed").cast("bigint").alias("cn_changes"),
            F.count_if("price_changed").cast("bigint").alias("price_changes"),
            F.count_if("stock_changed").cast("bigint").alias("stock_changes"),
        )
    )


def latest_states(states: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per key, the stored state with the greatest time (then ``seq``) at or before ``as_of``."""
    if as_of is not None:
        states = states.filter(F.col("snapshot_at") <= F.lit(as_of).cast("timestamp"))
    fields = ["cn_lowest", "offer_price", "in_stock", "snapshot_at", "seq"]
    return (
        states.groupBy(*KEY)
        .agg(F.max_by(F.struct(*fields), F.struct("snapshot_at", "seq")).alias("s"))
        .select(*KEY, *[F.col(f"s.{c}").alias(c) for c in fields])
    )


def current_watch_rows(watch: DataFrame) -> DataFrame:
    """The watchlist reduced to one row per key: its smallest SKU."""
    fields = [c for c in watch.columns if c not in KEY]
    return (
        watch.groupBy(*KEY)
        .agg(F.min_by(F.struct(*fields), F.col("sku_id")).alias("w"))
        .select(*KEY, "w.*")
    )


def seed_states(current: DataFrame, states: DataFrame) -> DataFrame:
    """Baseline states for current keys with no stored state; nothing else changes."""
    new = current_watch_rows(current).join(states.select(*KEY).distinct(), KEY, "left_anti")
    zero = F.lit(0).cast("bigint")
    return new.select(
        "spu_id", "size_kr", "sku_id", "style_id", "brand", "item_name",
        F.coalesce("cn_lowest", zero).alias("cn_lowest"),
        F.coalesce("offer_price", zero).alias("offer_price"),
        F.coalesce("est_payout", zero).alias("est_payout"),
        zero.alias("avg_30_day"),
        zero.alias("total_sales"),
        "goods_no",
        "in_stock",
        F.current_timestamp().alias("snapshot_at"),
    )


def detect_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Compare current rows with the latest stored states, key by key."""
    cur = current_watch_rows(current)
    old = latest.select(*KEY, F.col("cn_lowest").alias("old_cn_lowest"),
                        F.col("offer_price").alias("old_offer_price"), F.col("in_stock").alias("old_in_stock"))
    j = cur.join(old, KEY)
    zero = F.lit(0)
    cn_changed = F.coalesce("old_cn_lowest", zero) != F.coalesce("cn_lowest", zero)
    price_changed = F.coalesce("old_offer_price", zero) != F.coalesce("offer_price", zero)
    stock_changed = ~F.col("old_in_stock").eqNullSafe(F.col("in_stock"))
    flagged = j.withColumns({
        "cn_changed": cn_changed, "price_changed": price_changed, "stock_changed": stock_changed,
    }).withColumn("changed", F.col("cn_changed") | F.col("price_changed") | F.col("stock_changed"))
    msg = alert_message(
        F.col("brand"), F.col("style_id"), F.col("size_kr"),
        F.col("cn_changed"), F.coalesce("old_cn_lowest", zero), F.coalesce("cn_lowest", zero),
        F.col("price_changed"), F.coalesce("old_offer_price", zero), F.coalesce("offer_price", zero),
        F.col("stock_changed"), F.col("old_in_stock"), F.col("in_stock"),
    )
    return flagged.select(
        "spu_id", "size_kr", "sku_id", "old_cn_lowest",
        F.col("cn_lowest").alias("new_cn_lowest"), "old_offer_price",
        F.col("offer_price").alias("new_offer_price"), "old_in_stock",
        F.col("in_stock").alias("new_in_stock"), "cn_changed", "price_changed", "stock_changed",
        "changed", F.when(F.col("changed"), msg).alias("message"),
    )
