"""Streaming loads and running totals of the sales feed.

* ``load_sales_stream``   -- append every arriving line to the fact files.
* ``dedup_sales_stream``  -- append lines whose sales_id was never seen before;
  the seen ids are streaming state, kept however late a copy arrives.
* ``monthly_sales_stream`` and ``shop_daily_revenue_stream`` -- exact running
  totals in streaming state (no watermark, so late lines always count), with the
  updated groups merged into a results table after every batch.

The Parquet file sink records committed batches in its own log, so together with
the checkpoint each line lands exactly once. On a cluster the state store should
be RocksDB (``spark.sql.streaming.stateStore.providerClass``) so the seen-id state
of the de-duplication can grow beyond executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom import schemas
from stockroom.functions import money, month_name
from stockroom.plans.loads import new_warehouse
from stockroom.plans.monthly import MONTHLY_SALES_SQL
from stockroom.session import fresh_dir
from stockroom.sources import RetailTables, Warehouse
from stockroom.streaming.feeds import feed_stream, merge_by_key, start

SALES_COLUMNS = schemas.SALES.fieldNames()
MONTHLY_RESULTS = "monthly_sales_live"
SHOP_DAILY_RESULTS = "shop_daily_revenue_live"


def load_sales_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    stream = feed_stream(spark, source_dir, "dim_sales", files_per_batch)
    writer = stream.writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, until_caught_up, path=target)


def dedup_sales_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    stream = feed_stream(spark, source_dir, "dim_sales", files_per_batch).dropDuplicates(["sales_id"])
    writer = stream.writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, until_caught_up, path=target)


def _prices(products: DataFrame) -> DataFrame:
    """One row per code: the summed price and the number of catalogue rows, so a
    code listed many times multiplies no stream rows."""
    return products.groupBy("product_code").agg(
        F.sum("product_price").alias("price_sum"), F.count(F.lit(1)).alias("listings")
    )


def monthly_sales_stream(
    spark: SparkSession, source_dir: str, products: DataFrame, customers: DataFrame, wh: Warehouse,
    checkpoint: str, files_per_batch: int | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Monthly totals of sales with a known product and customer (every matching
    dimension row counts), joined to the dimensions as they stand."""
    stream = feed_stream(spark, source_dir, "dim_sales", files_per_batch)
    matches = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    lines = stream.join(_prices(products), "product_code").join(matches, "customer_id")
    value = F.col("quantity") * F.col("price_sum") * F.col("customer_rows")
    totals = lines.groupBy(
        F.year("sales_date").alias("year"), F.month("sales_date").alias("month_of_sale")
    ).agg(F.sum(value).alias("value"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        merge_by_key(wh, MONTHLY_RESULTS, ["year", "month_of_sale"])
    )
    return start(writer, checkpoint, until_caught_up)


def shop_daily_revenue_stream(
    spark: SparkSession, source_dir: str, products: DataFrame, wh: Warehouse,
    checkpoint: str, files_per_batch: int | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    stream = feed_stream(spark, source_dir, "dim_sales", files_per_batch)
    lines = stream.join(_prices(products), "product_code")
    totals = lines.groupBy("shop_id", F.to_date("sales_date").alias("sale_day")).agg(
        F.sum(F.col("quantity") * F.col("price_sum")).alias("value"), F.sum("listings").alias("sale_lines")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        merge_by_key(wh, SHOP_DAILY_RESULTS, ["shop_id", "sale_day"])
    )
    return start(writer, checkpoint, until_caught_up)


def monthly_results(wh: Warehouse) -> DataFrame:
    r = wh.table(MONTHLY_RESULTS)
    return r.select("year", "month_of_sale", month_name().alias("month"), money("value").alias("total_sales"))


def shop_daily_results(wh: Warehouse) -> DataFrame:
    r = wh.table(SHOP_DAILY_RESULTS)
    return r.select("shop_id", "sale_day", money("value").alias("revenue"), F.col("sale_lines").cast("bigint"))


# -- jobs: run each stream over the feed until it has caught up -------------------


def streaming_sales_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sales_stream")
    load_sales_stream(spark, tables_dir, f"{base}/fact", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.SALES).parquet(f"{base}/fact")


def streaming_sales_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sales_dedup_stream")
    dedup_sales_stream(spark, tables_dir, f"{base}/fact", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.SALES).parquet(f"{base}/fact")


def streaming_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    wh = new_warehouse(spark, "monthly_stream")
    monthly_sales_stream(spark, tables_dir, t.products, t.customers, wh, f"{wh.location}/checkpoint").awaitTermination()
    return monthly_results(wh)


def streaming_shop_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    wh = new_warehouse(spark, "shop_daily_stream")
    shop_daily_revenue_stream(spark, tables_dir, t.products, wh, f"{wh.location}/checkpoint").awaitTermination()
    return shop_daily_results(wh)


STREAMING_SALES_LOAD_SQL = f"SELECT {', '.join(SALES_COLUMNS)} FROM dim_sales"
STREAMING_SALES_DEDUP_SQL = f"SELECT DISTINCT {', '.join(SALES_COLUMNS)} FROM dim_sales"

STREAMING_SHOP_DAILY_REVENUE_SQL = """
SELECT s.shop_id, CAST(s.sales_date AS DATE) AS sale_day,
       CAST(round(sum(s.quantity * p.product_price), 2) AS DOUBLE) AS revenue, count(*) AS sale_lines
FROM dim_sales s JOIN products p ON s.product_code = p.product_code GROUP BY 1, 2
"""

STREAMING_MONTHLY_SALES_SQL = MONTHLY_SALES_SQL
