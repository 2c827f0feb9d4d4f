"""Miss streaks and margin bands against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from resalegap.operators.offers import lookup_miss_streaks
from resalegap.operators.reports import pick_margin_bands
from resalegap.plans import jobs
from resalegap.sources.tables import read_table


def test_lookup_miss_streaks(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "offer_log")
    rows = {r.seq: r for r in log.collect()}.values()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.style_id.rstrip(" ").lower()].append(r)
    want = {}
    for k, rs in by_key.items():
        found = [r.updated_at for r in rs if r.found]
        last_found = max(found) if found else None
        misses = sum(1 for r in rs if not r.found and (last_found is None or r.updated_at > last_found))
        want[k] = (min(r.style_id for r in rs), len(rs), misses, last_found, max(r.updated_at for r in rs))
    got = {r.style_key: (r.style_id, r.lookups, r.misses_since_found, r.last_found_at, r.last_lookup_at)
           for r in lookup_miss_streaks(log).collect()}
    assert got == want


def test_pick_margin_bands(spark, data_root):
    picks = jobs.pick_backfill(spark, os.path.join(data_root, "sf0.01"))
    rows = picks.collect()
    groups = defaultdict(list)
    for r in rows:
        band = math.floor(r.cn_margin_pct / 5) * 5
        key = (r.snap_date, None if r.brand is None else r.brand.rstrip(" ").lower(), band)
        groups[key].append(r)
    want = {}
    for (day, _, band), rs in groups.items():
        prices = [r.offer_price for r in rs if r.offer_price is not None]
        mean = (Decimal(sum(prices)) / len(prices)).quantize(Decimal(1), ROUND_HALF_UP) if prices else None
        brands = [r.brand for r in rs if r.brand is not None]
        want[(day, min(brands) if brands else None, band)] = (len(rs), None if mean is None else int(mean))
    got = {(r.snap_date, r.brand, r.band_start): (r.picks, r.avg_price)
           for r in pick_margin_bands(picks).collect()}
    assert got == want
