"""Loading catalogue workbooks into current tables with dated history.

A load validates one workbook's keys, archives the outgoing catalogue to
history under the incoming workbook's date, and publishes the new products
and variants together as one new version.  Storage is append-only Parquet:

    <root>/versions/<version>/{products,variants}   one folder per load
    <root>/history/{products,variants}/load_date=…   archived catalogues
    <root>/commits                                   one row per published load

A version becomes current only when its commit row is appended, which is the
last write of a load; a load that fails validation writes nothing.

Replaying many workbooks is planned set-wise instead of one load after
another: the successful workbooks in date order give (outgoing file,
archive date) pairs, and every archived row is then one join of all
workbooks' variants with that small pair table.  The number of Spark jobs is
the same for one workbook or a thousand.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resalegap.operators.cleaning import export_products
from resalegap.operators.sizes import VARIANT_COLUMNS, with_sizes
from resalegap.plans.store import read_parquet_if_exists
from resalegap.sources.exports import export_candidates

PRODUCT_COLUMNS = [
    "spu_id", "style_id", "item_name", "brand", "primary_category", "spu_image", "file_name",
    "load_date",
]
STORED_VARIANT_COLUMNS = VARIANT_COLUMNS + ["load_date"]

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
])


class LoadFailed(Exception):
    """A workbook failed key validation; nothing was written."""


def key_violations(clean: DataFrame) -> DataFrame:
    """Per workbook, the key problems that fail its load.

    ``null_id``: rows without a product or variant ID.  ``duplicate_sku``:
    rows whose variant ID occurs more than once in the file (every copy
    counts).  ``orphan_variant``: rows whose product ID matches no product of
    the file; products are derived from the same rows, so these are exactly
    the rows without a product ID.

    One pass over the rows: counts per (workbook, variant ID), combined
    map-side, then rolled up per workbook.
    """
    per_sku = clean.groupBy("file_name", "sku_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("spu_id").isNull() | F.col("sku_id").isNull()).alias("null_id"),
        F.count_if(F.col("spu_id").isNull()).alias("orphan"),
    )
    repeated = F.col("sku_id").isNotNull() & (F.col("n") > 1)
    per_file = per_sku.groupBy("file_name").agg(
        F.sum("null_id").alias("null_id"),
        F.sum("orphan").alias("orphan"),
        F.sum(F.when(repeated, F.col("n"))).alias("dup_rows"),
        F.count_if(repeated).alias("dup_skus"),
    )
    kinds = F.array(
        F.struct(F.lit("null_id").alias("kind"), F.col("null_id").alias("bad_rows"),
                 F.lit(None).cast("bigint").alias("distinct_skus")),
        F.struct(F.lit("duplicate_sku").alias("kind"), F.col("dup_rows").alias("bad_rows"),
                 F.col("dup_skus").alias("distinct_skus")),
        F.struct(F.lit("orphan_variant").alias("kind"), F.col("orphan").alias("bad_rows"),
                 F.lit(None).cast("bigint").alias("distinct_skus")),
    )
    return (
        per_file.select("file_name", F.inline(kinds))
        .filter(F.col("bad_rows") > 0)
        .select("file_name", "kind", F.col("bad_rows").cast("bigint"), F.col("distinct_skus").cast("bigint"))
    )


def catalog_of(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products and sized variants of the given clean rows, per workbook."""
    products = export_products(clean)
    sized = with_sizes(clean, products)
    variants = sized.select(*STORED_VARIANT_COLUMNS)
    return products.select(*PRODUCT_COLUMNS), variants


def clean_of_file(clean: DataFrame, file_name: str) -> DataFrame:
    """Rows of one workbook; a literal filter that reaches the Parquet scan."""
    return clean.filter(F.col("file_name") == F.lit(file_name))


@dataclass(frozen=True)
class Workbook:
    file_name: str
    load_date: date


def loadable_workbooks(files: DataFrame, rows: DataFrame) -> list[Workbook]:
    """Export-pattern files that have workbook rows, in name-date order.

    ``rows`` may be raw or clean rows; only their file names are read.  The
    result is one entry per landed workbook, a short list of metadata.
    """
    named = export_candidates(files).filter(F.col("name_date").isNotNull())
    with_rows = rows.select("file_name").distinct()
    rows = (
        named.join(with_rows, "file_name", "left_semi")
        .select("file_name", "name_date")
        .orderBy("name_date", "file_name")
        .collect()
    )
    return [Workbook(r.file_name, r.name_date) for r in rows]


def failed_files(clean: DataFrame, names: list[str]) -> set[str]:
    """Workbooks among ``names`` whose keys fail validation."""
    scoped = clean.filter(F.col("file_name").isin(names))
    return {r.file_name for r in key_violations(scoped).select("file_name").distinct().collect()}


class CatalogStore:
    """Versioned current catalogue with dated history, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    def _version_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def _history_path(self, table: str) -> str:
        return f"{self.root}/history/{table}"

    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    # reads
    def commits(self) -> DataFrame:
        found = read_parquet_if_exists(self.spark, self._commits_path(), COMMIT_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def head(self):
        """The latest commit row, or None before the first load."""
        rows = self.commits().orderBy(F.col("load_date").desc(), F.col("committed_at").desc()).limit(1).collect()
        return rows[0] if rows else None

    def current(self) -> tuple[DataFrame, DataFrame] | None:
        head = self.head()
        if head is None:
            return None
        read = self.spark.read.parquet
        return read(self._version_path(head.version, "products")), read(
            self._version_path(head.version, "variants")
        )

    def history(self, table: str) -> DataFrame | None:
        return read_parquet_if_exists(self.spark, self._history_path(table))

    # writes
    def _append_history(self, table: str, rows: DataFrame, key: str) -> None:
        existing = self.history(table)
        if existing is not None:
            dates = [r.load_date for r in rows.select("load_date").distinct().collect()]
            present = existing.filter(F.col("load_date").isin(dates)).select(key, "load_date")
            rows = rows.join(present, [key, "load_date"], "left_anti")
        rows.write.mode("append").partitionBy("load_date").parquet(self._history_path(table))

    def _publish(self, wb: Workbook, products: DataFrame, variants: DataFrame) -> None:
        version = f"{wb.load_date:%Y%m%d}-{uuid.uuid4().hex[:8]}"
        products.write.parquet(self._version_path(version, "products"))
        variants.write.parquet(self._version_path(version, "variants"))
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(version, wb.file_name, wb.load_date, now)], COMMIT_SCHEMA
        ).write.mode("append").parquet(self._commits_path())

    def load(self, clean: DataFrame, workbooks: list[Workbook], skip_failed: bool,
             reload: bool = False) -> list[Workbook]:
        """Load workbooks in the given order; returns those that were loaded.

        A workbook dated on or before the last published load has been done
        already, so a stopped replay resumes after its last completed date;
        with ``reload`` true, one of the last load's date is loaded again and
        history gains only the keys it lacks.
        With ``skip_failed`` false, a failing workbook raises ``LoadFailed``
        before anything is published.

        Keys are validated before anything is written.  The clean rows are
        then written once to a staging folder of this load, which history and
        the new version read, so later stages start from a short lineage.
        """
        head = self.head()
        todo = [w for w in workbooks if head is None or w.load_date > head.load_date
                or reload and w.load_date == head.load_date]
        if not todo:
            return []
        bad = failed_files(clean, [w.file_name for w in todo])
        if bad and not skip_failed:
            raise LoadFailed(f"key validation failed for {sorted(bad)}")
        done = [w for w in todo if w.file_name not in bad]
        if not done:
            return []
        stage = f"{self.root}/staging/{uuid.uuid4().hex}"
        clean.filter(F.col("file_name").isin([w.file_name for w in done])).write.parquet(stage)
        staged = self.spark.read.parquet(stage)

        # Each successful load archives the catalogue that was current before
        # it: the stored head for the first, the previous workbook for the rest.
        archived: dict[str, list[DataFrame]] = {"products": [], "variants": []}
        if head is not None:
            cur_products, cur_variants = self.current()
            first = F.lit(done[0].load_date)
            archived["products"].append(cur_products.withColumn("load_date", first))
            archived["variants"].append(cur_variants.withColumn("load_date", first))
        pairs = [(a.file_name, b.load_date) for a, b in zip(done[:-1], done[1:])]
        if pairs:
            archive = self.spark.createDataFrame(pairs, "file_name string, archive_date date")
            products, variants = catalog_of(staged.filter(F.col("file_name").isin([p[0] for p in pairs])))
            # The pair table has one row per loaded workbook, so it is small
            # by construction and safe to broadcast.
            for table, rows in (("products", products), ("variants", variants)):
                archived[table].append(
                    rows.join(F.broadcast(archive), "file_name")
                    .withColumn("load_date", F.col("archive_date"))
                    .drop("archive_date")
                )
        for table, key, cols in (("products", "spu_id", PRODUCT_COLUMNS),
                                 ("variants", "sku_id", STORED_VARIANT_COLUMNS)):
            parts = [df.select(*cols) for df in archived[table]]
            if parts:
                rows = parts[0]
                for more in parts[1:]:
                    rows = rows.unionByName(more)
                self._append_history(table, rows, key)

        last = done[-1]
        products, variants = catalog_of(clean_of_file(staged, last.file_name))
        self._publish(last, products, variants)
        return done
