"""Streams equal their batch queries for any split into batches and across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from resalegap.operators.offers import current_offers
from resalegap.operators.changes import change_history
from resalegap.plans import jobs
from resalegap.plans.offer_table import OfferTable, upsert_by_day
from resalegap.settings import RunSettings
from resalegap.sources.tables import read_stream, read_table
from resalegap.streaming.monitor import run_monitor
from resalegap.streaming.offers import maintain_current_offers
from tests.conftest import multiset


def _chunks(df, n, folder):
    """Split ``df`` by ``seq`` into ``n`` consecutive ranges, one landing file each."""
    seqs = sorted(r.seq for r in df.select("seq").distinct().collect())
    size = -(-len(seqs) // n)
    for i in range(n):
        part = seqs[i * size:(i + 1) * size]
        if part:
            yield df.filter(F.col("seq").between(part[0], part[-1])), os.path.join(folder, f"part-{i:04d}.parquet")


def _land(part, path):
    """Write one landing file; it appears under its final name in one step."""
    tmp = path + ".dir"
    part.coalesce(1).write.mode("overwrite").parquet(tmp)
    [name] = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.rename(os.path.join(tmp, name), path)


def _run_stream(spark, table, data_root, start, n_chunks, restart_after):
    src = read_table(spark, os.path.join(data_root, "sf0.001"), table)
    landing, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, (part, path) in enumerate(_chunks(src, n_chunks, landing)):
        _land(part, path)
        if i in restart_after or i == n_chunks - 1:
            start(read_stream(spark, landing, table, glob="part-*.parquet"), run).awaitTermination()
    return src, run


def test_offer_stream_equals_one_pass(spark, data_root):
    def start(stream, run):
        return maintain_current_offers(stream, f"{run}/table", f"{run}/cp")

    src, run = _run_stream(spark, "offer_log", data_root, start, 5, restart_after={1, 3})
    got = OfferTable(spark, f"{run}/table").current()
    assert multiset(got.collect()) == multiset(current_offers(src).collect())


def test_day_by_day_upsert_in_any_order_equals_one_pass(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "sf0.01"), "offer_log")
    days = sorted(r.d for r in src.selectExpr("to_date(updated_at) AS d").distinct().collect())
    one = multiset(current_offers(src).collect())
    forward = upsert_by_day(spark, src, tempfile.mkdtemp(), days)
    assert multiset(forward.collect()) == one
    backward = upsert_by_day(spark, src, tempfile.mkdtemp(), list(reversed(days)))
    assert multiset(backward.collect()) == one


def test_monitor_stream_equals_replay(spark, data_root):
    def start(stream, run):
        return run_monitor(stream, f"{run}/out", f"{run}/cp")

    src, run = _run_stream(spark, "price_observations", data_root, start, 6, restart_after={0, 2, 3})
    got = spark.read.parquet(f"{run}/out/states").drop("batch")
    expected = change_history(src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())


def test_streaming_picks_and_ingest_equal_batch(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert multiset(jobs.streaming_picks(spark, root).collect()) == multiset(
        jobs.pick_opportunities(spark, root).collect())
    ingested = jobs.export_rows_stream(spark, root)
    clean = jobs.clean_export(spark, root).select(*ingested.columns)
    assert multiset(ingested.collect()) == multiset(clean.collect())


def test_production_monitor_entry(spark, data_root):
    src = read_table(spark, os.path.join(data_root, "sf0.001"), "price_observations")
    landing, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    for part, path in _chunks(src, 2, landing):
        _land(part, os.path.join(os.path.dirname(path), "price_observations.parquet")
              if path.endswith("0000.parquet") else path)
    # A short interval lets the query see that no further data has landed.
    settings = RunSettings(monitor_interval="1 second")
    query = jobs.start_price_monitor(spark, landing, f"{run}/out", f"{run}/cp", settings)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{run}/out/states").drop("batch")
    expected = change_history(src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())
