"""Monthly sales and month-on-month growth, valued at current catalogue prices.

A sale counts when its product code and customer id both match catalogue and
customer rows exactly; every matching row counts (a code listed twice doubles the
sale). Totals are exact decimal sums rounded once to pence. Growth compares each
month with the previous month that has sales (months are not filled in), and the
rows sort with the NULL-date group first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import money, month_name
from stockroom.operators.rollup import line_measures
from stockroom.sources import RetailTables

MONTH_KEYS = ["year", "month_of_sale"]


def with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumns({"year": F.year("sales_date"), "month_of_sale": F.month("sales_date")})


def customer_lines(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keys: list[str],
    customer_attrs: list[str] = (),
) -> DataFrame:
    """Valued sales lines with a known product and customer, rolled up to
    ``keys`` (sale columns) plus ``customer_attrs`` (customer columns), with
    exact ``value``, ``units`` and ``lines``.

    Sales are joined to the plain customer and catalogue rows, every match counting,
    and aggregated after that, map-side first. Both sides of each join come straight
    from a scan or shuffle, which lets adaptive execution broadcast a small table and
    split the partition of the guest account or of a hot product code."""
    attrs = list(customer_attrs)
    s = sales.where(F.col("product_code").isNotNull() & F.col("customer_id").isNotNull()).select(
        "product_code", "customer_id", "quantity", *keys
    )
    lines = s.join(customers.select("customer_id", *attrs), "customer_id").join(
        products.select("product_code", "product_price"), "product_code"
    )
    return lines.groupBy(*attrs, *keys).agg(*line_measures())


def monthly_totals(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """year, month_of_sale and the exact decimal ``value`` of each month."""
    lines = customer_lines(with_month(sales), products, customers, MONTH_KEYS)
    return lines.select(*MONTH_KEYS, "value")


def monthly_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """year, month_of_sale, month (Jan..Dec), total_sales."""
    return present_monthly(monthly_totals(sales, products, customers))


def present_monthly(totals: DataFrame) -> DataFrame:
    return totals.select(
        *MONTH_KEYS, month_name().alias("month"), money("value").alias("total_sales")
    )


def _month_order() -> Window:
    return Window.orderBy(F.col("year").asc_nulls_first(), F.col("month_of_sale").asc_nulls_first())


def monthly_growth(monthly: DataFrame, delta_places: int | None = 0) -> DataFrame:
    """Add previous_month_sales and month_growth to monthly sales rows.

    month_growth is (total - previous), rounded to ``delta_places`` places (no
    rounding when None), divided by previous; NULL when either total is NULL or
    the previous is zero. The window sees one row per month, so it stays small."""
    total = F.col("total_sales").cast("decimal(38,2)")
    prev = F.lag(total).over(_month_order())
    g = monthly.withColumn("_total", total).withColumn("_prev", prev)
    delta = F.col("_total") - F.col("_prev")
    if delta_places is not None:
        delta = F.round(delta, delta_places)
    growth = F.when(F.col("_prev") != 0, delta.cast("double") / F.col("_prev").cast("double"))
    return g.select(
        *MONTH_KEYS,
        "month",
        "total_sales",
        F.col("_prev").cast("double").alias("previous_month_sales"),
        growth.alias("month_growth"),
    )


def latest_month(growth: DataFrame) -> DataFrame:
    """The row with the greatest (year, month_of_sale) pair; none if no month has
    a year. Columns year, month, total_sales, month_growth."""
    return (
        growth.where(F.col("year").isNotNull())
        .orderBy(F.col("year").desc(), F.col("month_of_sale").desc())
        .limit(1)
        .select("year", "month", "total_sales", "month_growth")
    )


def latest_month_independent_max(growth: DataFrame) -> DataFrame:
    """The literal form: the row whose month number is the greatest month number
    and whose year is the greatest year, each maximum taken separately. Empty
    when the last year has no sales in the highest month number seen. The maxima
    come from a window over all month rows, which are few."""
    everything = Window.partitionBy()
    return (
        growth.withColumn("_m", F.max("month_of_sale").over(everything))
        .withColumn("_y", F.max("year").over(everything))
        .where((F.col("month_of_sale") == F.col("_m")) & (F.col("year") == F.col("_y")))
        .select("year", "month", "total_sales", "month_growth")
    )


def cumulative_monthly_sales(monthly: DataFrame) -> DataFrame:
    """Monthly rows with running_total, the sum of total_sales so far."""
    w = _month_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("total_sales").cast("decimal(38,2)")).over(w)
    return monthly.select(*MONTH_KEYS, "month", "total_sales", running.cast("double").alias("running_total"))


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Each month against the same month a year earlier."""
    cur = monthly.where(F.col("year").isNotNull())
    last = cur.select(
        (F.col("year") + 1).alias("year"), "month_of_sale", F.col("total_sales").alias("last_year_sales")
    )
    j = cur.join(last, MONTH_KEYS, "left")
    t = F.col("total_sales").cast("decimal(38,2)")
    p = F.col("last_year_sales").cast("decimal(38,2)")
    return j.select(
        *MONTH_KEYS,
        "total_sales",
        "last_year_sales",
        F.when(p != 0, (t - p).cast("double") / p.cast("double")).alias("yoy_growth"),
    )


# -- jobs -------------------------------------------------------------------------


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return monthly_sales(t.sales, t.products, t.customers)


def monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _monthly(spark, tables_dir)


def monthly_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_growth(_monthly(spark, tables_dir))


def monthly_growth_unrounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_growth(_monthly(spark, tables_dir), delta_places=None)


def latest_month_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_month(monthly_growth(_monthly(spark, tables_dir)))


def latest_month_independent_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_month_independent_max(monthly_growth(_monthly(spark, tables_dir)))


def cumulative_monthly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_monthly_sales(_monthly(spark, tables_dir))


def year_over_year_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year_growth(_monthly(spark, tables_dir))


# -- reference SQL (DuckDB, over the feeds registered as views) -------------------

MONTHLY_SALES_SQL = """
SELECT CAST(year(s.sales_date) AS INTEGER) AS year,
       CAST(month(s.sales_date) AS INTEGER) AS month_of_sale,
       strftime(s.sales_date, '%b') AS month,
       CAST(round(sum(s.quantity * p.product_price), 2) AS DOUBLE) AS total_sales
FROM dim_sales s
JOIN products p ON s.product_code = p.product_code
JOIN customers c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""

_GROWTH_BASE = f"""
WITH m AS ({MONTHLY_SALES_SQL}),
g AS (
  SELECT *, CAST(total_sales AS DECIMAL(38,2)) AS t,
         lag(CAST(total_sales AS DECIMAL(38,2))) OVER (ORDER BY year NULLS FIRST, month_of_sale NULLS FIRST) AS p
  FROM m)
"""

MONTHLY_GROWTH_SQL = _GROWTH_BASE + """
SELECT year, month_of_sale, month, total_sales, CAST(p AS DOUBLE) AS previous_month_sales,
       CASE WHEN p <> 0 THEN CAST(round(t - p, 0) AS DOUBLE) / CAST(p AS DOUBLE) END AS month_growth
FROM g
"""

MONTHLY_GROWTH_UNROUNDED_SQL = _GROWTH_BASE + """
SELECT year, month_of_sale, month, total_sales, CAST(p AS DOUBLE) AS previous_month_sales,
       CASE WHEN p <> 0 THEN CAST(t - p AS DOUBLE) / CAST(p AS DOUBLE) END AS month_growth
FROM g
"""

LATEST_MONTH_GROWTH_SQL = f"""
SELECT year, month, total_sales, month_growth FROM ({MONTHLY_GROWTH_SQL})
WHERE year IS NOT NULL ORDER BY year DESC, month_of_sale DESC LIMIT 1
"""

LATEST_MONTH_INDEPENDENT_MAX_SQL = f"""
WITH g AS ({MONTHLY_GROWTH_SQL})
SELECT year, month, total_sales, month_growth FROM g
WHERE month_of_sale = (SELECT max(month_of_sale) FROM g) AND year = (SELECT max(year) FROM g)
"""

CUMULATIVE_MONTHLY_SALES_SQL = f"""
SELECT year, month_of_sale, month, total_sales,
       CAST(sum(CAST(total_sales AS DECIMAL(38,2))) OVER (ORDER BY year NULLS FIRST, month_of_sale NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM ({MONTHLY_SALES_SQL})
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT a.year, a.month_of_sale, a.total_sales, b.total_sales AS last_year_sales,
       CASE WHEN CAST(b.total_sales AS DECIMAL(38,2)) <> 0
            THEN CAST(CAST(a.total_sales AS DECIMAL(38,2)) - CAST(b.total_sales AS DECIMAL(38,2)) AS DOUBLE)
                 / b.total_sales END AS yoy_growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month_of_sale = a.month_of_sale
WHERE a.year IS NOT NULL
"""
