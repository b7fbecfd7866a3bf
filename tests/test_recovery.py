"""Writes that fail half-way, replayed batches and copies arriving late."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans.incremental import refresh_monthly_sales, stored_monthly_sales
from stockroom.plans.loads import new_warehouse


def _sales(spark, *lines):
    rows = [(i, dt.datetime(2026, month, 3), "T0", q, 1, 1, "SHP001") for i, month, q in lines]
    return spark.createDataFrame(rows, schemas.SALES)


def test_refresh_touches_only_months_of_the_batch(spark):
    products = spark.createDataFrame([("T0", "n", "d", "c", Decimal("2.50"), "k", 1)], schemas.PRODUCTS)
    customers = spark.createDataFrame([(1, *[None] * 8)], schemas.CUSTOMERS)
    wh = new_warehouse(spark, "refresh_test")
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"

    def stored(batch_id, *lines):
        refresh_monthly_sales(wh, _sales(spark, *lines), products, customers, batch_id)
        return {r["month_of_sale"]: r["total_sales"] for r in stored_monthly_sales(wh).collect()}

    assert stored("a", (1, 1, 2), (2, 2, 4), (3, 3, 1)) == {1: 5.0, 2: 10.0, 3: 2.5}
    assert stored("b", (4, 2, 2)) == {1: 5.0, 2: 15.0, 3: 2.5}
    assert stored("b", (4, 2, 2)) == {1: 5.0, 2: 15.0, 3: 2.5}  # replayed
    assert stored("c", (4, 2, 2), (5, 4, 2)) == {1: 5.0, 2: 20.0, 3: 2.5, 4: 5.0}  # 4 delivered again
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def _failing(df):
    """``df`` with a task that fails once other rows are written."""
    column = df.columns[0]
    broken = F.when(F.col(column).isNotNull(), F.raise_error(F.lit("stopped"))).cast(df.schema[column].dataType)
    return df.unionByName(df.withColumn(column, broken))


def test_a_replace_that_fails_half_way_keeps_the_table(spark):
    wh = new_warehouse(spark, "replace_test")
    wh.create_table("t", schemas.SHOPS)
    rows = [(f"S{i}", *"abcdefg") for i in range(5)]
    wh.append("t", spark.createDataFrame(rows, schemas.SHOPS))
    wh.create_view("v", f"SELECT shop_id FROM {wh.name('t')}")
    with pytest.raises(Exception, match="stopped"):
        wh.replace("t", _failing(wh.table("t")))
    assert wh.table("t").count() == 5 and not wh.has_pending_replace("t")
    wh.replace("t", wh.table("t").where("shop_id < 'S3'"))
    assert spark.table(wh.name("v")).count() == 3
    wh.append("t", spark.createDataFrame(rows[:1], schemas.SHOPS))
    wh.replace("t", wh.table("t").where("shop_id = 'S0'"))
    assert spark.table(wh.name("v")).count() == 2
