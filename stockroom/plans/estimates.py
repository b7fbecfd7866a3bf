"""Estimates with bounded error (see ``stockroom.operators.sketches``): distinct
buying customers per month (HyperLogLog++), line-value percentiles per shop (exact,
from counts per value), and the products that each sell at least 1% of all units
(exact sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.sketches import approx_distinct, heavy_hitters, weighted_quantiles
from stockroom.plans.monthly import MONTH_KEYS, with_month
from stockroom.sources import RetailTables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = with_month(sales).where(F.col("sales_date").isNotNull() & F.col("customer_id").isNotNull())
    return s.groupBy(*MONTH_KEYS).agg(approx_distinct("customer_id", rsd).alias("est_customers"))


def approx_line_value_quantiles_by_shop(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per recorded shop: the number of valued lines with a quantity, and the 50th,
    90th and 99th percentile line values (each an actual line value at the exact
    rank ceil(q * lines), which is within any stated error).

    Lines are counted per (shop, code, quantity) map-side before they meet the
    catalogue, so the fact is never joined row by row; each catalogue row of a code
    gives a line value of its own, as in the valued-line reports."""
    counted = (
        sales.where(F.col("quantity").isNotNull() & F.col("product_code").isNotNull())
        .groupBy("shop_id", "product_code", "quantity")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    valued = counted.join(products.select("product_code", "product_price"), "product_code").select(
        "shop_id", (F.col("quantity") * F.col("product_price")).alias("value"), "_lines"
    )
    q = weighted_quantiles(valued, ["shop_id"], "value", "_lines", QUANTILES, ["p50", "p90", "p99"])
    return q.select(
        "shop_id",
        F.col("n").cast("bigint").alias("lines"),
        *[F.col(c).cast("double").alias(c) for c in ("p50", "p90", "p99")],
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    s = sales.where(F.col("product_code").isNotNull() & F.col("quantity").isNotNull())
    hh = heavy_hitters(s, "product_code", "quantity", share, out="est_units")
    return hh.select("product_code", F.col("est_units").cast("double"))


def approx_distinct_customers_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(RetailTables(spark, tables_dir).sales)


def approx_line_value_quantiles_by_shop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return approx_line_value_quantiles_by_shop(t.sales, t.products)


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(RetailTables(spark, tables_dir).sales)


# The heavy-hitter totals are exact, so SQL can state this result.
APPROX_TOP_PRODUCTS_SQL = """
WITH u AS (SELECT product_code, sum(quantity) AS units FROM dim_sales
           WHERE product_code IS NOT NULL AND quantity IS NOT NULL GROUP BY 1)
SELECT product_code, CAST(units AS DOUBLE) AS est_units FROM u
WHERE units >= 0.01 * (SELECT sum(units) FROM u)
"""

# The quantiles are exact, so SQL can state them: the value at row ceil(q * n).
APPROX_LINE_VALUE_QUANTILES_BY_SHOP_SQL = """
WITH v AS (SELECT s.shop_id, s.quantity * p.product_price AS value
           FROM dim_sales s JOIN products p ON s.product_code = p.product_code
           WHERE s.quantity IS NOT NULL),
r AS (SELECT shop_id, value, row_number() OVER (PARTITION BY shop_id ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY shop_id) AS n FROM v)
SELECT shop_id, n AS lines,
       CAST(max(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN value END) AS DOUBLE) AS p50,
       CAST(max(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN value END) AS DOUBLE) AS p90,
       CAST(max(CASE WHEN rn = CAST(ceil(0.99 * n) AS BIGINT) THEN value END) AS DOUBLE) AS p99
FROM r GROUP BY shop_id, n
"""
