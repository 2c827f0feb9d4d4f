"""Connected components of a link table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that links reach) for every node of `links` (a, b).

    Alternates large-star and small-star steps until nothing changes.  Each step aggregates the smallest
    neighbour before the shuffle, so a node with very many links is never gathered in one task, and each
    step is written to shared storage, so that a lost executor costs one step and joins know their sizes.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    steps = count()

    def stored(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        frame.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path)

    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).alias("p")
    now = stored(links.where("a <> b").select(pair).select("p.*").distinct())
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        now = stored(
            hung.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
            .union(least.select("a", F.col("m").alias("b"))).distinct()
        )
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
