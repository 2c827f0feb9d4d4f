"""Catalogues of several seller accounts, each loaded from the account's own landed workbooks.

What happens to a workbook depends on what its account's earlier workbooks left current: a date that was landed again is
loaded again only if its row count differs.  That depends on nothing but counts, so the loads of an account are first
decided in order from one row per workbook, all accounts in parallel.  The catalogues, with their history, then follow
from joins of all workbooks' rows with the decisions, in the same number of jobs for any number of workbooks.

    <root>/clean                                          clean rows of all workbooks
    <root>/current/{products,variants}/account_id=…        the current catalogues
    <root>/history/{products,variants}/account_id=…/load_date=…
    <root>/loads                                           one row per workbook, written last
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.plans.catalog import PRODUCT_COLUMNS, STORED_VARIANT_COLUMNS, catalog_of, key_violations

# A workbook landed again passes as unchanged if its row count differs by no more than both.
SAME_ROWS, SAME_PERCENT = 10, 1

DECISIONS = """path string, account_id bigint, file_name string, load_date date, expected bigint, loaded_before bigint,
    status string, variants bigint, step int, outgoing string, is_current boolean"""
LOAD_COLUMNS = ["path", "account_id", "file_name", "load_date", "expected", "loaded_before", "status", "variants", "archived"]


def _decide(files: pd.DataFrame) -> pd.DataFrame:
    """What happens to each of one account's workbooks, in order; a few values per workbook."""
    current, rows = None, []
    for step, f in enumerate(files.sort_values(["load_date", "modified_at", "path"]).itertuples()):
        before = current.expected if current is not None and current.file_name == f.file_name else 0
        apart = abs(f.expected - before)
        outgoing = None
        if f.expected == 0:
            status = "skipped"
        elif before and apart <= SAME_ROWS and 100 * apart <= SAME_PERCENT * f.expected:
            status = "pass"
        elif f.invalid:
            status = "refused"
        else:
            status = "reloaded" if before else "loaded"
            outgoing, current = current and current.path, f
        rows.append((f.path, f.account_id, f.file_name, f.load_date, f.expected, before, status,
                     current.expected if current is not None else 0, step, outgoing))
    out = pd.DataFrame(rows, columns=["path", "account_id", "file_name", "load_date", "expected", "loaded_before", "status",
                                      "variants", "step", "outgoing"])
    return out.assign(is_current=out["path"] == (current.path if current is not None else ""))


def decide_loads(files: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per workbook with what its load does, the workbook whose catalogue it archives, and whether it stays current.

    ``files``: path, account_id, file_name, modified_at and name_date, the date in the name; a name without a real date is
    refused.  ``clean``: the clean rows of the workbooks that could be read, with path.  A valid workbook lists no variant
    twice, so its rows are its variants.
    """
    by_path = clean.withColumn("file_name", F.col("path"))
    counts = clean.groupBy("path").agg(F.count("*").alias("expected"))
    bad = key_violations(by_path).select(F.col("file_name").alias("path")).distinct().withColumn("bad", F.lit(True))
    found = files.join(counts, "path", "left").join(bad, "path", "left").select(
        "path", "account_id", "file_name", "modified_at", F.col("name_date").alias("load_date"),
        F.coalesce("expected", F.lit(0)).alias("expected"), (F.col("bad").isNotNull() | F.col("name_date").isNull()).alias("invalid"))
    return found.groupBy("account_id").applyInPandas(_decide, DECISIONS)


def archived_rows(catalog: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """The history that the loads add: each outgoing catalogue under the date of the load that replaced it.

    A date loaded again archives again, but a key already archived under the date stays as it was first.  ``catalog`` has
    the rows of all loaded workbooks with path; ``archived_by`` is the workbook whose load archived the row.
    """
    loads = decisions.where("outgoing is not null").select(
        F.col("outgoing").alias("path"), F.col("path").alias("archived_by"), "account_id", F.col("load_date").alias("archive_date"), "step")
    rows = catalog.drop("account_id", "load_date").join(loads, "path")
    values = [c for c in rows.columns if c not in ("account_id", "archive_date", "step", key)]
    return rows.groupBy("account_id", "archive_date", key).agg(F.min_by(F.struct(*values), "step").alias("r")).select(
        "account_id", F.col("archive_date").alias("load_date"), key, "r.*").drop("path")


def load_accounts(files: DataFrame, clean: DataFrame, root: str) -> DataFrame:
    """Load all workbooks into their accounts' catalogues under ``root``, a new folder; returns the log of loads.

    The log is written last, so a folder without one is an unfinished run.  Refused, skipped and unchanged workbooks leave
    nothing in the catalogues.
    """
    spark = files.sparkSession

    def written(rows: DataFrame, name: str, *parts: str) -> DataFrame:
        dealt = rows.hint("rebalance", *parts) if parts else rows  # few large files per folder, however uneven the accounts
        dealt.write.partitionBy(*parts).parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    clean = written(clean, "clean")
    decisions = written(decide_loads(files, clean), "decisions")
    loaded = decisions.where(F.col("status").isin("loaded", "reloaded"))
    # Accounts land workbooks of the same name, so while products and sizes are derived a workbook goes by its path.
    by_path = clean.join(loaded.select("path"), "path", "left_semi").withColumn("file_name", F.col("path"))
    names = loaded.select("path", "account_id", F.col("file_name").alias("name"), "is_current")
    added = None
    for table, key, columns, rows in zip(("products", "variants"), ("spu_id", "sku_id"), (PRODUCT_COLUMNS, STORED_VARIANT_COLUMNS), catalog_of(by_path)):
        catalog = rows.withColumnRenamed("file_name", "path").join(names, "path").withColumnRenamed("name", "file_name")
        written(catalog.where("is_current").select("account_id", *columns), f"current/{table}", "account_id")
        history = written(archived_rows(catalog.drop("is_current"), decisions, key), f"history/{table}", "account_id", "load_date")
        added = history.groupBy(F.col("archived_by").alias("path")).agg(F.count("*").alias("archived"))
    log = decisions.join(added, "path", "left").withColumn("archived", F.coalesce("archived", F.lit(0)))
    return written(log.select(*LOAD_COLUMNS), "loads")
