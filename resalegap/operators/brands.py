"""Resolving configured brand names to the seller site's brands.

Each configured name resolves to one brand: an exact match ignoring case
wins, else the first brand in list order whose name contains it (ignoring
case), else nothing.  The configured names are a short list from the
settings, so they are broadcast and the containment test runs as a
broadcast nested-loop join next to the brand list; no shuffle of the list
is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key


def configured_names(brands: str) -> list[str]:
    """Comma-separated names, trimmed, blanks dropped, first occurrence kept."""
    seen: dict[str, None] = {}
    for part in brands.split(","):
        name = part.strip()
        if name:
            seen.setdefault(name, None)
    return list(seen)


def brand_selection(spark: SparkSession, directory: DataFrame, brands: str) -> DataFrame:
    names = configured_names(brands)
    requested = spark.createDataFrame([(n,) for n in names], "requested string")
    req = F.lower(F.col("requested"))
    name = F.lower(F.col("brand_name"))
    cand = directory.join(F.broadcast(requested), name.contains(req))
    tier = F.when(name == req, 0).otherwise(1)
    best = cand.groupBy("requested").agg(
        F.min_by(
            F.struct("brand_id", "brand_name", F.when(tier == 0, "exact").otherwise("contains").alias("match")),
            F.struct(tier.alias("t"), F.col("list_pos")),
        ).alias("b")
    )
    return best.select("requested", "b.brand_id", "b.brand_name", "b.match")


def rows_of_brands(clean: DataFrame, selection: DataFrame) -> DataFrame:
    """Clean rows whose brand (ignoring case and trailing spaces) was selected.

    The selection has at most one row per configured name, so it is
    broadcast for the semi join.
    """
    keys = selection.select(F.lower(F.col("brand_name")).alias("_k")).distinct()
    return clean.join(F.broadcast(keys), fold_key("brand") == F.col("_k"), "left_semi")
