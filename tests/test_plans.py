"""Physical plan shapes: pushdown, pruning, no Python or nested loops where built-ins suffice."""

from __future__ import annotations

import contextlib
import io
import os

from resalegap.plans import jobs


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it, with scan metadata in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_scan_pushes_filters_and_prunes_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    plan = _plan(jobs.pick_opportunities(spark, root))
    assert "PushedFilters: [IsNotNull(file_name)" in plan
    assert "EqualTo(file_name,Export item search results" in plan
    assert "GreaterThan(price,0)" in plan
    # The offer scan reads only the four columns the join needs.
    assert "ReadSchema: struct<style_id:string,price:bigint,goods_no:string,in_stock:boolean>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_set_based_jobs_stay_in_the_jvm(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for job in (jobs.clean_export, jobs.variant_sizes, jobs.current_offer_upsert, jobs.lookup_worklist,
                jobs.size_availability, jobs.report_rows, jobs.export_price_changes):
        plan = _plan(job(spark, root))
        assert "Python" not in plan, job.__name__
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__


def test_brand_resolution_broadcasts_the_configured_names(spark, data_root):
    plan = _plan(jobs.brand_selection(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
