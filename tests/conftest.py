"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEEDS = ["dim_sales", "products", "new_products", "customers", "customer_signups", "shops", "staff", "staff_shifts", "till_receipts"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockroom-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        kinds = set(col.dropna().map(lambda v: type(v).__name__))
        if str(col.dtype).startswith("datetime") or kinds & {"date", "Timestamp", "datetime"}:
            df[c] = pd.to_datetime(col).astype(str).where(col.notna(), None)
        elif kinds & {"Decimal"}:
            df[c] = col.map(lambda v: None if v is None else float(v)).astype(float)
        elif col.dtype == object:
            df[c] = col.astype(object).where(col.notna(), None)
        elif pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            df[c] = col.astype("float64")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """The two frames hold the same multiset of rows (order ignored; floats to
    ``rtol``), with the same column names in the same order."""
    assert list(got.columns) == list(expected.columns)
    cols = list(got.columns)
    g = _normalise(got)
    e = _normalise(expected)

    def key(s: pd.Series) -> pd.Series:
        return s.astype(str)

    g = g.sort_values(cols, key=key).reset_index(drop=True)
    e = e.sort_values(cols, key=key).reset_index(drop=True)
    assert len(g) == len(e)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, check_exact=False, rtol=rtol)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def money_equal(a, b) -> bool:
    return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
