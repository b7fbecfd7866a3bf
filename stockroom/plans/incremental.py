"""Incremental refresh of stored monthly sales totals.

The store keeps, per month, the exact decimal total and the rounded figure; it is
partitioned by month, so a refresh rewrites only the months a new batch touches
(dynamic partition overwrite) and every other month's files stay as they are.

A refresh first writes the new rows of the touched months to a scratch table named
after the refresh, then records which sales it counted: the batch, by the id that the
caller gives it, with its range of sales ids and its lines (the commit point). Then it
overwrites the touched partitions from the scratch table and drops it. On the next
refresh a left-over scratch table is finished if its refresh was recorded and dropped
if not, so a stop at any point neither loses nor double-counts a sale. Running a batch
again adds nothing, while a re-delivered copy in a later batch counts, as it does in
the report over all sales.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions import money, month_name
from stockroom.plans.monthly import MONTH_KEYS, monthly_totals
from stockroom.sources import Warehouse

STORE = "monthly_sales_store"
COUNTED = "monthly_sales_counted"

STORE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("total_exact", T.DecimalType(38, 2)),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_of_sale", T.IntegerType()),
    ]
)
COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("refresh_id", T.StringType()),
        T.StructField("first_sales_id", T.LongType()),
        T.StructField("last_sales_id", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)
SCRATCH_PREFIX = STORE + "__refresh_"


def create_store(wh: Warehouse) -> None:
    wh.create_table(STORE, STORE_SCHEMA, partitioned_by=MONTH_KEYS)
    wh.create_table(COUNTED, COUNTED_SCHEMA)


def _finish(wh: Warehouse, scratch: str) -> None:
    """Overwrite the months in ``scratch``, and only those. insertInto takes the mode
    from the session alone, so it is set there for this write."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = wh.spark.conf.get(key)
    wh.spark.conf.set(key, "dynamic")
    try:
        wh.table(scratch).write.insertInto(wh.name(STORE), overwrite=True)
    finally:
        wh.spark.conf.set(key, before)
    wh.drop(scratch)


def recover_refresh(wh: Warehouse) -> None:
    """Complete or discard the scratch table of a refresh that was stopped."""
    for t in wh.spark.catalog.listTables(wh.database):
        if not t.name.startswith(SCRATCH_PREFIX):
            continue
        refresh_id = t.name[len(SCRATCH_PREFIX):]
        recorded = not wh.table(COUNTED).where(F.col("refresh_id") == refresh_id).isEmpty()
        if recorded:
            _finish(wh, t.name)
        else:
            wh.drop(t.name)


def refresh_monthly_sales(
    wh: Warehouse, batch: DataFrame, products: DataFrame, customers: DataFrame, batch_id: str
) -> None:
    """Add a batch of sales to the stored monthly totals, rewriting only the months
    that have new lines. A ``batch_id`` counted before is skipped."""
    create_store(wh)
    recover_refresh(wh)
    if not wh.table(COUNTED).where(F.col("batch_id") == batch_id).isEmpty():
        return
    refresh_id = uuid.uuid4().hex[:16]
    added = monthly_totals(batch, products, customers)
    stored = wh.table(STORE).select(*MONTH_KEYS, F.col("total_exact").alias("_old"))
    merged = added.join(
        stored,
        [added[k].eqNullSafe(stored[k]) for k in MONTH_KEYS],
        "left",
    ).select(*[added[k] for k in MONTH_KEYS], "value", "_old")
    total = F.when(F.col("value").isNull() & F.col("_old").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("value"), F.lit(0))
    ).cast("decimal(38,2)")
    rows = merged.select(
        month_name().alias("month"),
        total.alias("total_exact"),
        money(total).alias("total_sales"),
        *MONTH_KEYS,
    )
    scratch = SCRATCH_PREFIX + refresh_id
    rows.write.format("parquet").saveAsTable(f"{wh.database}.{scratch}")
    counted = batch.agg(
        F.min("sales_id").alias("first_sales_id"), F.max("sales_id").alias("last_sales_id"), F.count(F.lit(1)).alias("lines")
    )
    wh.append(COUNTED, counted.withColumns({"batch_id": F.lit(batch_id), "refresh_id": F.lit(refresh_id)}))
    _finish(wh, scratch)


def stored_monthly_sales(wh: Warehouse) -> DataFrame:
    return wh.table(STORE).select(*MONTH_KEYS, "month", "total_sales")
