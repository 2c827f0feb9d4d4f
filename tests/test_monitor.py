"""The price monitor replay against a plain Python replay and hand-made cases.

Observation rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from resalegap.operators.changes import change_history, change_summary, walk
from resalegap.schemas import PRICE_OBSERVATIONS
from resalegap.sources.tables import read_table

T0 = dt.datetime(2026, 11, 29, 8, 0)


def _obs(spark, rows):
    full = [(1, "ST1", "Acme", "Court", sku, "265", cn, 90, "4001", price, stock,
             T0 + dt.timedelta(minutes=m), seq) for seq, sku, cn, price, stock, m in rows]
    return spark.createDataFrame(full, PRICE_OBSERVATIONS)


def test_price_100_100_90_100(spark):
    obs = _obs(spark, [(1, 11, 100, 50, True, 0), (2, 11, 100, 50, True, 30),
                       (3, 11, 90, 50, True, 60), (4, 11, 100, 50, True, 90)])
    states = sorted(change_history(obs).collect(), key=lambda r: r.seq)
    assert [r.seq for r in states] == [1, 3, 4]
    assert [r.first_seen for r in states] == [True, False, False]
    assert states[1].message == "Acme ST1 (265) | CN최저가 100→90"
    assert states[0].message is None


def test_late_nulls_copies_and_other_skus(spark):
    obs = _obs(spark, [
        (1, 11, 100, 50, True, 0),
        (2, 12, 999, 1, False, 0),       # a second colour: ignored
        (3, 11, None, 50, True, 30),     # null price counts as 0: a change
        (3, 11, None, 50, True, 30),     # delivered twice
        (4, 11, 100, 50, True, 10),      # older than the stored state: skipped
        (5, 11, 0, 50, None, 40),        # stock to unknown: a change
        (6, 11, 0, 1234567, None, 50),
    ])
    states = sorted(change_history(obs).collect(), key=lambda r: r.seq)
    assert [r.seq for r in states] == [1, 3, 5, 6]
    assert states[1].cn_lowest == 0 and states[1].cn_changed
    assert states[2].stock_changed and states[2].message.endswith("재고 Y→N")
    assert states[3].message == "Acme ST1 (265) | 무신사가 50→1,234,567"
    cycles = {r.cycle_start: r for r in change_summary(walk(obs)).collect()}
    assert sorted(cycles) == [T0, T0 + dt.timedelta(minutes=30)]
    assert sum(r.checked for r in cycles.values()) == 4
    assert sum(r.changed for r in cycles.values()) == 3
    assert cycles[T0].checked == 1 and cycles[T0].changed == 0


def _python_replay(rows, checked=None):
    """Straightforward per-key replay used as the expected result.

    Returns the seq of every stored state; ``checked`` collects every row
    that was compared (first sightings and not-skipped rows) with its flags.
    """
    rows = {r["seq"]: r for r in rows}.values()
    smallest = {}
    for r in rows:
        k = (r["spu_id"], r["size_kr"])
        smallest[k] = min(smallest.get(k, r["sku_id"]), r["sku_id"])
    state, out = {}, []
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = (r["spu_id"], r["size_kr"])
        if r["sku_id"] != smallest[k]:
            continue
        cn, price = r["cn_lowest"] or 0, r["offer_price"] or 0
        s = state.get(k)
        if s is None:
            state[k] = (r["observed_at"], cn, price, r["in_stock"])
            out.append(r["seq"])
            if checked is not None:
                checked.append((r, True, False, False, False))
        elif r["observed_at"] >= s[0]:
            flags = (cn != s[1], price != s[2], r["in_stock"] != s[3])
            if checked is not None:
                checked.append((r, False, *flags))
            if any(flags):
                state[k] = (r["observed_at"], cn, price, r["in_stock"])
                out.append(r["seq"])
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_python_replay(spark, data_root, folder):
    obs = read_table(spark, os.path.join(data_root, folder), "price_observations")
    expected = _python_replay([r.asDict() for r in obs.collect()])
    got = sorted(r.seq for r in change_history(obs).collect())
    assert got == expected


def test_latest_states_and_cycle_counts_follow_the_replay(spark, data_root):
    from resalegap.operators.changes import latest_states

    obs = read_table(spark, os.path.join(data_root, "sf0.001"), "price_observations")
    rows = [r.asDict() for r in obs.collect()]
    checked = []
    stored = set(_python_replay(rows, checked))
    by_seq = {r["seq"]: r for r in rows}
    as_of = dt.datetime(2026, 11, 30, 12, 0)
    latest = {}
    for seq in stored:
        r = by_seq[seq]
        k = (r["spu_id"], r["size_kr"])
        if r["observed_at"] <= as_of and (k not in latest or (r["observed_at"], seq) > latest[k][:2]):
            latest[k] = (r["observed_at"], seq, r["cn_lowest"] or 0, r["offer_price"] or 0, r["in_stock"])
    got = {(r.spu_id, r.size_kr): (r.snapshot_at, r.seq, r.cn_lowest, r.offer_price, r.in_stock)
           for r in latest_states(change_history(obs), as_of).collect()}
    assert got == latest
    cycles = {}
    for r, first, cn, price, stock in checked:
        t = r["observed_at"]
        start = t.replace(minute=t.minute - t.minute % 30, second=0, microsecond=0)
        c = cycles.setdefault(start, [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += (not first) and (cn or price or stock)
        c[2] += cn
        c[3] += price
        c[4] += stock
    got_cycles = {r.cycle_start: [r.checked, r.changed, r.cn_changes, r.price_changes, r.stock_changes]
                  for r in change_summary(walk(obs)).collect()}
    assert got_cycles == cycles
