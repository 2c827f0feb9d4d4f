"""Second runs of a day, and brand price levels against a plain calculation."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from resalegap.operators.history import brand_price_index
from resalegap.plans import daily, jobs
from resalegap.schemas import TABLES


def test_second_run_of_a_day_does_only_what_is_left(spark, data_root):
    first, second = (r.asDict() for r in jobs.daily_rerun(spark, os.path.join(data_root, "sf0.01")).orderBy("run").collect())
    assert first["variants_loaded"] > 0 and first["looked_up"] >= first["found"] + first["misses"] > 0
    left = first["looked_up"] - first["found"] - first["misses"]
    assert second == {"run": 2, "variants_loaded": 0, "looked_up": left, "found": 0, "misses": 0, "picks": first["picks"], "seeded": 0, "changes": 0}


def test_both_runs_of_a_day_share_one_replay_of_the_observations(spark, tmp_path, monkeypatch):
    at = datetime(2026, 11, 1)
    rows = [(1, "A", "b", "n", 11, "260", price, 80, "g", 70, True, at + timedelta(hours=i), i) for i, price in enumerate((100, 100, 90))]
    spark.createDataFrame(rows, TABLES["price_observations"]).write.parquet(str(tmp_path / "price_observations.parquet"))
    given = []
    monkeypatch.setattr(daily, "counted_run", lambda ctx, out, *history: given.append(history) or (0,) * len(daily.RUN_COUNTS))
    jobs.daily_rerun(spark, str(tmp_path))
    (one,), (other,) = given
    assert one is other and not any("price_observations" in path for path in one.inputFiles())
    assert sorted((r.seq, r.cn_lowest) for r in one.collect()) == [(0, 100), (2, 90)]


def test_recorded_states_are_not_reported_again(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    assert jobs.detect_changes(spark, root, states_root=str(tmp_path / "s")).filter("changed").count() > 0
    assert jobs.detect_changes(spark, root, states_root=str(tmp_path / "s")).filter("changed").count() == 0


@pytest.mark.parametrize("factor", [1, 3])
def test_price_levels_match_a_plain_chain(spark, data_root, factor):
    clean = jobs.clean_export(spark, os.path.join(data_root, "sf0.001"))
    prices = defaultdict(dict)
    for r in sorted(clean.collect(), key=lambda r: r.row_no):
        if r.sku_id is not None and r.brand is not None and (r.cn_lowest or 0) > 0:
            prices[r.load_date].setdefault(r.sku_id, (r.brand.rstrip(" ").lower(), r.cn_lowest))
    days = sorted({r.load_date for r in clean.select("load_date").distinct().collect()})
    expected, level = {}, defaultdict(lambda: 100.0)
    for before, day in zip([None, *days], days):
        for brand in {b for d in prices.values() for b, _ in d.values()}:
            steps = [math.log(p / prices[before][sku][1]) for sku, (b, p) in prices[day].items() if b == brand and sku in prices.get(before, {})]
            level[brand] *= math.exp(sum(steps) / len(steps)) if steps else 1
            expected[day, brand] = (len(steps), level[brand])
    found = {(r.load_date, r.brand): (r.matched, r.price_index) for r in brand_price_index(clean.withColumn("cn_lowest", clean.cn_lowest * factor)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], x, rel_tol=1e-9) for k, (n, x) in expected.items())
