"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from resalegap.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("resalegap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="resalegap-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normal(v):
    """A comparable form of a value from either engine."""
    if isinstance(v, Row):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    return v


def multiset(rows) -> list:
    return sorted((normal(r) for r in rows), key=repr)


EXPORT_DEFAULTS = {
    "file_name": "Export item search results20261130.xlsx", "row_no": 1, "spu_id": 1, "style_id": "AB1234-001",
    "item_name": "Court Low", "brand": "Acme", "primary_category": "Shoes", "secondary_category": None,
    "spu_image": None, "sku_id": 11, "size_spec": "EU 42 KR 265", "sku_image": None, "listing_status": "1",
    "avg_30_day": "KRW85,000", "cn_lowest": "KRW100,000", "est_payout": "KRW90,000", "total_sales": "1,500+",
    "barcode": None,
}


def export_rows(spark, rows: list[dict]):
    """Workbook rows from partial dicts; unspecified cells take plain defaults."""
    from resalegap.schemas import EXPORT_ROWS

    full = []
    for i, r in enumerate(rows):
        d = dict(EXPORT_DEFAULTS, row_no=i + 1, sku_id=100 + i)
        d.update(r)
        full.append(tuple(d[f.name] for f in EXPORT_ROWS.fields))
    return spark.createDataFrame(full, EXPORT_ROWS)
