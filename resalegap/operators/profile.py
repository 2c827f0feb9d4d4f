"""Profiling raw tables: column statistics and frequent values.

Distinct counts are computed by unpivoting the profiled columns into
(position, value) pairs and de-duplicating those; Spark removes repeats in
each partition before the shuffle, so a value held by most rows costs one
row per partition.  The approximate profile uses HyperLogLog sketches and
falls back to exact counting only for columns whose sketch says they have
few values, which is cheap for exactly that reason.  Frequent values are
found with mergeable Misra-Gries summaries built inside each partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.functions.text import is_bucketed_sales


def _exact_distinct(df: DataFrame, positions: list[int]) -> DataFrame:
    """(position, distinct_count) for the given 1-based column positions."""
    cols = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(p).alias("position"), F.col(f"`{cols[p - 1]}`").cast("string").alias("value"))
        for p in positions
    ]))
    return (
        df.select(pairs.alias("pv"))
        .select("pv.position", "pv.value")
        .filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def _columns_frame(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def _count_frame(df: DataFrame) -> DataFrame:
    """(position, row_count, non_null_count) from one aggregate."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.col(f"`{c}`")).alias(f"nn{i + 1}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"nn{i + 1}").alias("non_null_count"))
        for i in range(len(cols))
    ]))
    return counts.select("row_count", stacked.alias("s")).select(
        F.col("s.position").alias("position"), "row_count", F.col("s.non_null_count").alias("non_null_count")
    )


def _assemble(df: DataFrame, distinct: DataFrame) -> DataFrame:
    return (
        _columns_frame(df)
        .join(_count_frame(df), "position")
        .join(distinct, "position", "left")
        .select(
            F.col("position").cast("int"),
            "column_name",
            "data_type",
            F.col("row_count").cast("bigint"),
            (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count"),
            F.col("non_null_count").cast("bigint"),
            F.col("distinct_count").cast("bigint"),
        )
        .orderBy("position")
    )


def profile(df: DataFrame, distinct_cols: int = 10) -> DataFrame:
    """Per column: position, type, row, null and non-null counts; exact
    distinct counts for the first ``distinct_cols`` columns, null after."""
    positions = list(range(1, min(distinct_cols, len(df.columns)) + 1))
    return _assemble(df, _exact_distinct(df, positions))


def approx_profile(df: DataFrame, lg_k: int = 14, exact_below: int = 100) -> DataFrame:
    """As ``profile`` with a distinct count for every column, from sketches.

    Each column gets a HyperLogLog sketch with 2**lg_k buckets (relative
    error about 0.8% at lg_k 14); sketches are a single binary state per
    column, merged across partitions.  A column whose estimate is below
    a safety margin over ``exact_below`` is recounted exactly, so small
    counts are exact.
    """
    cols = df.columns

    def sketchable(c: str):
        t = df.schema[c].dataType.simpleString()
        col = F.col(f"`{c}`")
        return col if t in ("string", "bigint", "int", "binary") else col.cast("string")

    sketch = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c), lg_k)).alias(f"d{i + 1}")
        for i, c in enumerate(cols)
    ]).first()
    estimates = {i + 1: sketch[f"d{i + 1}"] for i in range(len(cols))}
    margin = exact_below * 2
    small = [p for p, est in estimates.items() if est < margin]
    spark = df.sparkSession
    approx = spark.createDataFrame(
        [(p, int(est)) for p, est in estimates.items() if p not in small],
        "position int, distinct_count bigint",
    )
    if small:
        approx = approx.unionByName(_exact_distinct(df, small))
    return _assemble(df, approx)


def value_counts(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Frequencies of a column's non-null values, most frequent first.

    Ties go to the smaller value in binary order; ``top`` keeps the first
    values only, planned as a top-k.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(column).cast("binary"))
    )
    return counts.limit(top) if top is not None else counts


def sales_text_counts(raw: DataFrame, top: int = 30) -> DataFrame:
    """The most frequent raw sales texts, each flagged by the bucketed-sales rule."""
    return value_counts(raw, "total_sales", top).select(
        "total_sales", F.col("rows").cast("bigint"), is_bucketed_sales("total_sales").alias("bucketed")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary with at most ``k`` counters.

    Each batch is counted with pandas and merged; when more than ``k``
    counters remain, the (k+1)-th largest count is subtracted from all and
    non-positive ones dropped.  Every count is then at most N_p / (k + 1)
    below the true count of the partition's N_p values.
    """
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf[column].dropna().value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"value": summary.index.astype(str), "count": summary.values.astype("int64")})


def approx_value_counts(df: DataFrame, column: str, top: int, eps: float = 0.001) -> DataFrame:
    """Approximately the ``top`` most frequent values in one bounded-memory pass.

    Partition summaries keep at most ceil(1/eps) counters each; adding them
    per value underestimates every count by at most eps * N in total, which
    is enough to rank values to within 2 * eps * N at the cut.  Only the
    small summaries are shuffled.
    """
    k = math.ceil(1 / eps)
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        lambda it: _misra_gries(it, column, k), "value string, count bigint"
    )
    return (
        summaries.groupBy("value")
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("value").cast("binary"))
        .limit(top)
        .select(F.col("value").alias(column), F.col("rows").cast("bigint"))
    )


def approx_sales_text_counts(raw: DataFrame, top: int = 30, eps: float = 0.001) -> DataFrame:
    return approx_value_counts(raw, "total_sales", top, eps).select(
        "total_sales", "rows", is_bucketed_sales("total_sales").alias("bucketed")
    )


def group_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of a column, exactly as stored."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
