"""Typed scans of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resalegap.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under ``root`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet reader because the
    scan is a plain ``spark.read``; callers may equally pass any DataFrame of
    the same shape (for example from ``spark.read.jdbc``) to the operators.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the landed tables of one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with table ``name``'s schema.

    ``glob`` limits the files picked up (for example ``export_rows.parquet``
    in a folder holding several tables).  The source's checkpoint remembers
    every file it has read, so a restarted query never reads a file twice.
    """
    reader = spark.readStream.schema(TABLES[name])
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a landed table ``<root>/<name>.parquet``, be it one file or a folder of part files.

    A stream's path must be a folder or a pattern; the bracket makes a pattern that only this name matches.
    """
    return spark.readStream.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parque[t]")
