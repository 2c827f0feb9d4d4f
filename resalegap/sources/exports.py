"""Finding catalogue workbooks in the export landing folder.

The landing folder is listed into a small table (path, file name,
modification time); ``binaryFile`` without its content column gives the same
shape for a real folder.  Only names matching the export pattern in full
count: copies such as '(1)', partial downloads, other extensions and other
case do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Workbook names written by the marketplace export: the export date as yyyyMMdd.
EXPORT_NAME = r"^Export item search results(\d{8})\.xlsx$"

RECENCY_WINDOWS = {"1hour": 1, "4hour": 4}


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a real landing folder as (path, file_name, modified_at)."""
    files = (
        spark.read.format("binaryFile").load(folder).select("path", "modificationTime")
    )
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
    )


def export_candidates(files: DataFrame) -> DataFrame:
    """Files whose names match the export pattern, with the eight name digits."""
    digits = F.regexp_extract("file_name", EXPORT_NAME, 1)
    return (
        files.filter(F.col("file_name").rlike(EXPORT_NAME))
        .withColumn("name_digits", digits)
        .withColumn("name_date", F.try_to_date("name_digits", "yyyyMMdd"))
    )


def latest_export_file(files: DataFrame) -> DataFrame:
    """The candidate with the greatest name date, as one row.

    A single global aggregate always yields one row, so both failures are
    raised inside the plan: no candidate at all, or a greatest name that is
    not a real date.  Modification times play no part.
    """
    best = F.max_by(F.struct("path", "file_name", "name_date"), F.col("name_digits"))
    agg = export_candidates(files).agg(best.alias("f"), F.count(F.lit(1)).alias("n"))
    checked = F.when(
        F.col("n") == 0, F.raise_error(F.lit("no catalogue export in the landing folder"))
    ).when(
        F.col("f.name_date").isNull(),
        F.raise_error(F.concat(F.lit("export name is not a real date: "), F.col("f.file_name"))),
    )
    return agg.select(
        F.coalesce(checked.cast("string"), F.col("f.path")).alias("path"),
        F.col("f.file_name").alias("file_name"),
        F.col("f.name_date").alias("load_date"),
    )


def fresh_export_file(files: DataFrame, as_of: datetime, recency: str = "today") -> DataFrame:
    """An already downloaded workbook fresh enough to reuse, or no row.

    ``today``: the name date is the day of ``as_of``.  ``1hour`` / ``4hour``:
    modified between 0 and that many hours before ``as_of``.  ``0``: never
    reuse.  Any other value means ``today``.
    """
    at = F.lit(as_of).cast("timestamp")
    cand = export_candidates(files)
    age = F.unix_micros(at) - F.unix_micros(F.col("modified_at"))
    if recency == "0":
        cand = cand.filter(F.lit(False))
    elif recency in RECENCY_WINDOWS:
        limit = RECENCY_WINDOWS[recency] * 3600 * 1_000_000
        cand = cand.filter((age >= 0) & (age <= limit))
    else:
        cand = cand.filter(F.col("name_date") == F.to_date(at))
    best = cand.orderBy(F.col("modified_at").desc(), F.col("file_name").desc()).limit(1)
    return best.select(
        "path",
        "file_name",
        "modified_at",
        F.floor((F.unix_micros(at) - F.unix_micros(F.col("modified_at"))) / 1_000_000)
        .cast("bigint")
        .alias("age_seconds"),
    )
