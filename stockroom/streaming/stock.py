"""Stock on hand per product code while deliveries and sales stream in.

Both feeds run through one query, and either may be ahead of the other. Its state holds
the units sold per code and the units of each delivery's codes. After every batch the
changed totals are merged into ``stock_totals``; levels follow from that table and the
catalogue. A delivery that turns out to stage a code twice is refused as a whole, so what
it added before is taken back. All totals are absolute, so repeating a batch after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockroom.plans.loads import new_warehouse
from stockroom.plans.stock import STOCKOUT_REPORT_SQL, opening_stock
from stockroom.sources import RetailTables, Warehouse
from stockroom.streaming.feeds import feed_stream, merge_by_key, start

TOTALS = "stock_totals"
ALERTS = "low_stock_alerts"
LOW_STOCK = 10

# A row without delivery_id holds the units sold.
_KEYS = ["delivery_id", "product_code"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("product_code", T.StringType()),
    T.StructField("units", T.LongType()), T.StructField("lines", T.LongType()),
])
ALERTS_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()), T.StructField("stock_on_hand", T.LongType()),
])


def stock_on_hand(products: DataFrame, totals: DataFrame, low: int = LOW_STOCK) -> DataFrame:
    """Per code of the catalogue or of an accepted delivery: stock_on_hand, and low_stock,
    whether it is below ``low``. Sales of units that were never booked in take it below zero."""
    delivered = totals.where("delivery_id IS NOT NULL")
    refused = delivered.where("lines > 1").select("delivery_id").distinct()
    accepted = delivered.join(refused, "delivery_id", "left_anti")
    added = accepted.groupBy("product_code").agg(F.sum("units").alias("_added"))
    sold = totals.where("delivery_id IS NULL").select("product_code", F.col("units").alias("_sold"))
    levels = opening_stock(products, accepted).join(added, "product_code", "left").join(sold, "product_code", "left")
    units = [F.coalesce(F.col(c), F.lit(0)) for c in ("_added", "_sold")]
    stock = F.col("opening_stock") + units[0] * F.col("listings") - units[1]
    return levels.select("product_code", stock.alias("stock_on_hand"), (stock < low).alias("low_stock"))


def raise_alerts(wh: Warehouse, products: DataFrame, low: int = LOW_STOCK) -> None:
    """Add an alert for each code that is low now and never had one."""
    levels = stock_on_hand(products, wh.table(TOTALS), low).where("low_stock")
    wh.append(ALERTS, levels.join(wh.table(ALERTS).select("product_code"), "product_code", "left_anti").drop("low_stock"))


def stock_stream(
    spark: SparkSession, source_dir: str, products: DataFrame, wh: Warehouse, checkpoint: str,
    files_per_batch: int | None = None, until_caught_up: bool = True, low: int = LOW_STOCK,
) -> StreamingQuery:
    """Keep ``stock_totals`` and ``low_stock_alerts`` current. Copies of a sale count once,
    however late they arrive; sales without date, quantity or code don't count."""
    if not wh.exists(TOTALS):
        wh.create_table(TOTALS, TOTALS_SCHEMA)
    if not wh.exists(ALERTS):
        wh.create_table(ALERTS, ALERTS_SCHEMA)
    raise_alerts(wh, products, low)  # codes that are low before anything moves
    merge = merge_by_key(wh, TOTALS, _KEYS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        raise_alerts(wh, products, low)

    sales = feed_stream(spark, source_dir, "dim_sales", files_per_batch)
    sales = sales.where("sales_date IS NOT NULL AND quantity IS NOT NULL AND product_code IS NOT NULL")
    sold = sales.dropDuplicates(["sales_id"]).select(F.lit(None).cast("long").alias("delivery_id"), "product_code", "quantity")
    staged = feed_stream(spark, source_dir, "new_products", files_per_batch)
    moved = staged.select("delivery_id", "product_code", F.col("product_quantity").alias("quantity")).unionByName(sold)
    totals = moved.groupBy(*_KEYS).agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"))
    return start(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint, until_caught_up)


def streaming_stock_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock levels after both feeds have been streamed."""
    products = RetailTables(spark, tables_dir).products
    wh = new_warehouse(spark, "stock_stream")
    stock_stream(spark, tables_dir, products, wh, f"{wh.location}/checkpoint").awaitTermination()
    return stock_on_hand(products, wh.table(TOTALS))


STREAMING_STOCK_LEVELS_SQL = f"""
SELECT product_code, closing_stock AS stock_on_hand, closing_stock < {LOW_STOCK} AS low_stock FROM ({STOCKOUT_REPORT_SQL})
"""
