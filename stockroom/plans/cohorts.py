"""How long customers keep buying after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources import RetailTables


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase (the cohort) and number of months after it: how many of
    the cohort's customers bought then, and their share. Months in which none did are left
    out. A customer's lines become one row per month before they are shuffled, so an account
    with very many lines is no larger than others."""
    month = F.year("sales_date") * 12 + F.month("sales_date") - 1
    active = sales.where("sales_date IS NOT NULL AND customer_id IS NOT NULL").select("customer_id", month.alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("_first", first).groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active_customers"))
    whole = F.max(F.when(F.col("_month") == F.col("_first"), F.col("active_customers"))).over(Window.partitionBy("_first"))
    return counts.withColumn("cohort_customers", whole).select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"), (F.col("_first") % 12 + 1).alias("cohort_month"),
        (F.col("_month") - F.col("_first")).alias("months_since"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohort_retention(RetailTables(spark, tables_dir).sales)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', sales_date) AS m FROM dim_sales WHERE sales_date IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS f FROM s GROUP BY 1),
n AS (SELECT f, count(*) AS customers FROM c GROUP BY 1)
SELECT CAST(year(f) AS INT) AS cohort_year, CAST(month(f) AS INT) AS cohort_month, CAST(date_diff('month', f, m) AS INT) AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(customers) AS retention
FROM s JOIN c USING (customer_id) JOIN n USING (f) GROUP BY f, m
"""
