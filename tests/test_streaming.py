"""Streaming jobs over a feed that arrives file by file, stopped and restarted.

The feed rows are made up for the tests; a copy of one line arrives in a later
file, as re-deliveries do.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from stockroom import schemas
from stockroom.plans import monthly
from stockroom.plans.loads import new_warehouse
from stockroom.session import fresh_dir
from stockroom.streaming import sales as live

SALES_ARROW = pa.schema(
    [("sales_id", pa.int64()), ("sales_date", pa.timestamp("us")), ("product_code", pa.string()), ("quantity", pa.int32()),
     ("customer_id", pa.int64()), ("staff_id", pa.int64()), ("shop_id", pa.string())]
)


def _line(i, month, code="T0", q=1, cust=1):
    return (i, dt.datetime(2026, month, 3, 12, 0), code, q, cust, 1, "SHP001")


BATCHES = [
    [_line(1, 1), _line(2, 1, q=2), _line(3, 2)],
    [_line(4, 2, q=3), _line(1, 1), _line(5, 3, cust=9)],  # sales 1 again: a re-delivered copy
    [_line(6, 1, q=4), _line(7, 3, code=None), (8, None, "T0", 2, 1, 1, None)],  # a late January line
]


def _write(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: list(c) for f, c in zip(SALES_ARROW, cols)}, schema=SALES_ARROW)
    pq.write_table(table, os.path.join(folder, name))


def _products(spark):
    return spark.createDataFrame([("T0", "n", "d", "c", Decimal("2.50"), "k", 1)], schemas.PRODUCTS)


def _customers(spark):
    return spark.createDataFrame([(1, "A", "P", "e", "0", "1990-01-01", "F", "Standard", "Active")], schemas.CUSTOMERS_RAW)


def test_load_and_dedup_survive_restarts(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    base = fresh_dir(spark, "stream_test")
    expected_all = sorted(r for b in BATCHES for r in b)
    for n, batch in enumerate(BATCHES):
        _write(feed, f"dim_sales-{n:03d}.parquet", batch)
        for _ in range(2):  # a restart with nothing new changes nothing
            live.load_sales_stream(spark, feed, f"{base}/fact", f"{base}/cp", files_per_batch=1).awaitTermination()
            live.dedup_sales_stream(spark, feed, f"{base}/dedup", f"{base}/cp2", files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema(schemas.SALES).parquet(f"{base}/fact").collect())
    assert got == expected_all
    dedup = sorted(tuple(r) for r in spark.read.schema(schemas.SALES).parquet(f"{base}/dedup").collect())
    assert dedup == sorted(set(expected_all))


def test_live_totals_equal_batch_totals_with_late_lines(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    wh = new_warehouse(spark, "live_test")
    for n, batch in enumerate(BATCHES):
        _write(feed, f"dim_sales-{n:03d}.parquet", batch)
        live.monthly_sales_stream(spark, feed, _products(spark), _customers(spark), wh, f"{wh.location}/cp").awaitTermination()
        live.shop_daily_revenue_stream(spark, feed, _products(spark), wh, f"{wh.location}/cp2").awaitTermination()
    all_sales = spark.createDataFrame([r for b in BATCHES for r in b], schemas.SALES)
    expected = sorted((tuple(r) for r in monthly.monthly_sales(all_sales, _products(spark), _customers(spark)).collect()), key=str)
    assert sorted((tuple(r) for r in live.monthly_results(wh).collect()), key=str) == expected
    days = {(r["shop_id"], r["sale_day"]): (r["revenue"], r["sale_lines"]) for r in live.shop_daily_results(wh).collect()}
    assert days[("SHP001", dt.date(2026, 1, 3))] == (2.5 * 8, 4)
    assert days[(None, None)] == (5.0, 1)
