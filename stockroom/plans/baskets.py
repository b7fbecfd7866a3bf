"""What customers take to the till at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.duplicates import drop_exact_copies
from stockroom.sources import RetailTables

_MONTH = ["shop_id", "year", "month_of_sale"]


def basket_size_by_shop_month(sales: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Per shop and month: the number of baskets, and how many lines, units and pounds one
    holds on average. A basket is the lines of a till receipt; a receipt number that comes
    back in another shop or month is another basket. Re-delivered lines count once, lines
    without receipt, shop or date not at all. Units of an unknown quantity and the value of
    codes that the catalogue lacks add nothing; a code listed twice counts at both prices."""
    known = drop_exact_copies(sales.where("shop_id IS NOT NULL AND sales_date IS NOT NULL"))
    lines = known.join(receipts.where("receipt_id IS NOT NULL").select("sales_id", "receipt_id").distinct(), "sales_id")
    prices = products.groupBy("product_code").agg(F.sum("product_price").alias("_price"))
    baskets = lines.join(prices, "product_code", "left").groupBy(
        "shop_id", F.year("sales_date").alias("year"), F.month("sales_date").alias("month_of_sale"), "receipt_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("_price")).alias("value")
    )
    means = [
        (F.coalesce(F.sum(c).cast("double"), F.lit(0.0)) / F.count(F.lit(1))).alias(f"{c}_per_basket") for c in ("lines", "units", "value")
    ]
    return baskets.groupBy(*_MONTH).agg(F.count(F.lit(1)).alias("baskets"), *means)


def basket_size_by_shop_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return basket_size_by_shop_month(t.sales, t.till_receipts, t.products)


BASKET_SIZE_BY_SHOP_MONTH_SQL = """
WITH l AS (SELECT s.*, r.receipt_id FROM (SELECT DISTINCT * FROM dim_sales) s
           JOIN (SELECT DISTINCT * FROM till_receipts) r ON s.sales_id = r.sales_id
           WHERE shop_id IS NOT NULL AND sales_date IS NOT NULL AND receipt_id IS NOT NULL),
v AS (SELECT shop_id, year(sales_date) AS y, month(sales_date) AS m, sum(quantity * product_price) AS value
      FROM l JOIN products p ON l.product_code = p.product_code GROUP BY ALL),
b AS (SELECT shop_id, year(sales_date) AS y, month(sales_date) AS m, count(DISTINCT receipt_id) AS baskets, count(*) AS n, sum(quantity) AS units
      FROM l GROUP BY ALL)
SELECT b.shop_id, CAST(b.y AS INT) AS year, CAST(b.m AS INT) AS month_of_sale, baskets, n / baskets AS lines_per_basket,
       CAST(coalesce(units, 0) AS DOUBLE) / baskets AS units_per_basket, CAST(coalesce(value, 0) AS DOUBLE) / baskets AS value_per_basket
FROM b LEFT JOIN v ON v.shop_id = b.shop_id AND v.y = b.y AND v.m = b.m
"""
