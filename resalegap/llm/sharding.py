"""Uniform random shards of exact size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTITION_ROWS = 1_000_000
CELL_ROWS = 100_000


def draw_counts(rng: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """How many of `rows` random places, drawn without replacement, fall to each shard with `left` free places."""
    total = int(left.sum())
    if total < 1_000_000_000:  # the limit of numpy's exact hypergeometric sampler
        return rng.multivariate_hypergeometric(left, rows, method="marginals")
    places = np.unique(rng.integers(0, total, rows))
    while len(places) < rows:
        places = np.unique(np.concatenate([places, rng.integers(0, total, rows - len(places))]))
    return np.bincount(np.searchsorted(np.cumsum(left), places, side="right"), minlength=len(left))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard in a uniform shuffle; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    left = np.full(shards, total // shards, np.int64)
    left[: total % shards] += 1
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for k, rows in enumerate(partition_rows):
        matrix[k] = draw_counts(rng, left, rows)
        left -= matrix[k]
    return matrix


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Adds shard (0 to shards - 1) and slot (gapless from 0 in each shard), a uniform shuffle of `rows`.

    Rows are dealt to partitions by a hash of `key`; the partitions' counts fix how many rows go from each to
    each shard; each partition is permuted and cut by these counts; each shard is permuted again, in cells of
    bounded size.  Both permutations order by seeded hashes, so a retried task repeats its result.  The hashes are
    taken before the rows move, so that counting the cells moves no other column.  An empty table gives no rows;
    repeated and null keys are rows like any other; columns named shard or slot are replaced, all others keep their
    values, whatever their names.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    parts = max(8, rows.count() // PARTITION_ROWS + 1)
    others = [c for c, kind in rows.dtypes if not kind.startswith("map")]
    mixed = lambda salt: F.xxhash64(F.lit(f"{seed}-{salt}"), *others)
    dealt = rows.select(
        F.struct(*columns).alias("row"), F.pmod(F.xxhash64(F.lit(seed), key, mixed("part")), F.lit(parts)).cast("int").alias("_part"),
        mixed("first").alias("_first"), mixed("second").alias("_mix"),
    )
    counts = {r["_part"]: r["count"] for r in dealt.groupBy("_part").count().collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    cuts = rows.sparkSession.createDataFrame([(p, np.cumsum(m).tolist()) for p, m in enumerate(matrix)], "_part int, _cuts array<long>")
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_first", f"row.{key}"))
    sent = dealt.withColumn("_place", place).join(F.broadcast(cuts), "_part").withColumn(
        "shard", F.array_size(F.filter("_cuts", lambda c: c < F.col("_place")))
    )
    cells = max(8, matrix.sum(axis=0).max() // CELL_ROWS + 1)
    sent = sent.withColumn("_cell", F.floor((F.col("_mix") / 2.0**64 + 0.5) * F.lit(int(cells))))
    sums = sent.groupBy("shard", "_cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    bases = sums.select("shard", "_cell", F.coalesce(before, F.lit(0)).alias("_base"))
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_mix", f"row.{key}"))
    return sent.withColumn("_inside", inside).join(bases, ["shard", "_cell"]).select(
        *[F.col("row").getField(c).alias(c) for c in columns], "shard", (F.col("_base") + F.col("_inside") - 1).alias("slot")
    )
