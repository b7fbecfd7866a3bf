"""Reports on the dimensions: stock, customers, shops and staff.

Dates are measured in completed years on a fixed ``as_of`` date (see
``stockroom.functions.completed_years``); money is exact until the final rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import age_band, completed_years, fold_gender, money, strict_date, whole_pounds
from stockroom.sources import RetailTables

AS_OF = dt.date(2026, 6, 30)
SHOP_DOMAIN = "shops.example"


def stock_valuation(products: DataFrame) -> DataFrame:
    """Each catalogue row with its whole-pound ``price`` and the whole-pound
    ``revenue`` of its stock (exact price times quantity, then rounded)."""
    return products.select(
        "product_code",
        "product_name",
        "product_description",
        "product_category",
        whole_pounds("product_price").alias("price"),
        "product_colour",
        "product_quantity",
        whole_pounds(F.col("product_price") * F.col("product_quantity")).alias("revenue"),
    )


def stock_value_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        money(F.sum(F.col("product_price") * F.col("product_quantity"))).alias("stock_value"),
    )


def customer_ages(customers: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """The customer rows as stored, with birth_date parsed strictly (NULL when it
    is not a valid yyyy-MM-dd date) and ``age`` in completed years on ``as_of``."""
    born = strict_date("birth_date")
    return customers.select(
        "customer_id",
        "customer_name",
        "customer_postal",
        "customer_email",
        "customer_phone",
        born.alias("birth_date"),
        completed_years(born, as_of).alias("age"),
        "customer_gender",
        "membership_type",
        "status",
    )


def customer_age_distribution(customers: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Distinct customers per age band and folded gender."""
    c = customers.select(
        "customer_id",
        age_band(completed_years(strict_date("birth_date"), as_of)).alias("age_band"),
        fold_gender("customer_gender").alias("gender"),
    )
    return c.groupBy("age_band", "gender").agg(F.count_distinct("customer_id").alias("customers"))


def staff_per_shop(staff: DataFrame, shops: DataFrame) -> DataFrame:
    """Staff counted per shop *name*: two shops with one name form one row; staff
    at a shop that is not in the shop list are not counted."""
    joined = staff.join(shops.select("shop_id", "shop_name"), "shop_id")
    return joined.groupBy("shop_name").agg(F.count("staff_name").alias("staff_number"))


def shop_emails(shops: DataFrame, domain: str = SHOP_DOMAIN) -> DataFrame:
    return shops.select("shop_id", F.concat("shop_id", F.lit("@" + domain)).alias("shop_email"))


def staff_tenure(staff: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    return staff.select(
        "staff_id",
        "shop_id",
        "job_title",
        "status",
        completed_years("date_of_joining", as_of).alias("tenure_years"),
        completed_years("date_of_birth", as_of).alias("age"),
    )


def salary_by_job_title(staff: DataFrame) -> DataFrame:
    return staff.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.min("salary").cast("double").alias("min_salary"),
        F.max("salary").cast("double").alias("max_salary"),
        # The exact decimal mean, then DOUBLE.
        (F.sum("salary") / F.count("salary")).cast("double").alias("avg_salary"),
    )


def payroll_by_shop(staff: DataFrame, shops: DataFrame) -> DataFrame:
    """Staff and salary bill per staff shop_id, with the shop's name when the shop
    list has it (NULL otherwise)."""
    per_shop = staff.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("staff_count"), F.sum("salary").cast("double").alias("total_salary")
    )
    names = shops.select("shop_id", "shop_name")
    return per_shop.join(names, "shop_id", "left").select(
        "shop_id", "shop_name", "staff_count", "total_salary"
    )


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.where(F.col("product_code").isNotNull()).select("product_code").distinct()
    return products.join(sold, "product_code", "left_anti").select(
        "product_code", "product_name", "product_quantity"
    )


def customers_without_purchase(customers: DataFrame, sales: DataFrame) -> DataFrame:
    buyers = sales.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.select("customer_id").distinct().join(buyers, "customer_id", "left_anti")


def shops_without_staff(shops: DataFrame, staff: DataFrame) -> DataFrame:
    staffed = staff.select("shop_id").distinct()
    return shops.join(staffed, "shop_id", "left_anti").select("shop_id", "shop_name")


COVER_WINDOW_DAYS = 28


def stock_cover_days(products: DataFrame, sales: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of stock cover per product code: stock on hand (all catalogue rows of
    the code) divided by the average daily units sold over the last
    ``window_days`` days up to the latest sale day. Codes sold nowhere in the
    window have NULL cover.

    The latest sale day is one number, read first; the window then becomes a
    literal date filter that reaches the Parquet scan."""
    last = sales.agg(F.max(F.to_date("sales_date"))).first()[0]
    stock = products.groupBy("product_code").agg(F.sum("product_quantity").cast("bigint").alias("stock_on_hand"))
    if last is None:
        recent = stock.select("product_code").withColumn("units_in_window", F.lit(0).cast("bigint")).limit(0)
    else:
        start = last - dt.timedelta(days=window_days - 1)
        recent = (
            sales.where(
                (F.col("sales_date") >= F.expr(f"TIMESTAMP_NTZ '{start.isoformat()} 00:00:00'"))
                & F.col("product_code").isNotNull()
                & F.col("quantity").isNotNull()
            )
            .groupBy("product_code")
            .agg(F.sum("quantity").cast("bigint").alias("units_in_window"))
        )
    j = stock.join(recent, "product_code", "left").withColumn(
        "units_in_window", F.coalesce(F.col("units_in_window"), F.lit(0).cast("bigint"))
    )
    daily = F.col("units_in_window") / F.lit(float(window_days))
    return j.select(
        "product_code",
        "stock_on_hand",
        "units_in_window",
        daily.alias("avg_daily_units"),
        F.when(F.col("units_in_window") > 0, F.col("stock_on_hand") / daily).alias("cover_days"),
    )


# -- jobs -------------------------------------------------------------------------


def stock_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_valuation(RetailTables(spark, tables_dir).products)


def stock_value_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_value_by_category(RetailTables(spark, tables_dir).products)


def customer_ages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_ages(RetailTables(spark, tables_dir).customers)


def customer_age_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_age_distribution(RetailTables(spark, tables_dir).customers)


def staff_per_shop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return staff_per_shop(t.staff, t.shops)


def shop_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_emails(RetailTables(spark, tables_dir).shops)


def staff_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_tenure(RetailTables(spark, tables_dir).staff)


def salary_by_job_title_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by_job_title(RetailTables(spark, tables_dir).staff)


def payroll_by_shop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return payroll_by_shop(t.staff, t.shops)


def products_never_sold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return products_never_sold(t.products, t.sales)


def customers_without_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return customers_without_purchase(t.customers, t.sales)


def stock_cover_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return stock_cover_days(t.products, t.sales)


def shops_without_staff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return shops_without_staff(t.shops, t.staff)


# -- reference SQL (DuckDB) -------------------------------------------------------

STOCK_VALUATION_SQL = """
SELECT product_code, product_name, product_description, product_category,
       CAST(round(product_price, 0) AS DOUBLE) AS price, product_colour, product_quantity,
       CAST(round(product_price * product_quantity, 0) AS DOUBLE) AS revenue
FROM products
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
SELECT product_category, count(*) AS product_rows, CAST(sum(product_quantity) AS BIGINT) AS units,
       CAST(round(sum(product_price * product_quantity), 2) AS DOUBLE) AS stock_value
FROM products GROUP BY 1
"""


def _completed_years_sql(born: str, as_of: str) -> str:
    return (
        f"(year({as_of}) - year({born}) - CASE WHEN {born} + to_months(CAST(12 * (year({as_of}) - year({born})) "
        f"AS INTEGER)) > {as_of} THEN 1 ELSE 0 END)"
    )


_BORN = "(CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birth_date AS DATE) END)"
_ASOF = "DATE '2026-06-30'"

CUSTOMER_AGES_SQL = f"""
SELECT customer_id, customer_name, customer_postal, customer_email, customer_phone, {_BORN} AS birth_date,
       CAST({_completed_years_sql(_BORN, _ASOF)} AS INTEGER) AS age,
       customer_gender, membership_type, status
FROM customers
"""

_AGE = _completed_years_sql(_BORN, _ASOF)
CUSTOMER_AGE_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN {_AGE} IS NULL THEN 'unknown' WHEN {_AGE} < 18 THEN 'under 18' WHEN {_AGE} < 25 THEN '18-24'
            WHEN {_AGE} < 35 THEN '25-34' WHEN {_AGE} < 45 THEN '35-44' WHEN {_AGE} < 55 THEN '45-54'
            WHEN {_AGE} < 65 THEN '55-64' ELSE '65+' END AS age_band,
       CASE WHEN lower(trim(customer_gender, E' \\t\\n\\r\\f\\v')) IN ('f', 'female') THEN 'Female'
            WHEN lower(trim(customer_gender, E' \\t\\n\\r\\f\\v')) IN ('m', 'male') THEN 'Male'
            ELSE 'Unknown' END AS gender,
       count(DISTINCT customer_id) AS customers
FROM customers GROUP BY 1, 2
"""

STAFF_PER_SHOP_SQL = """
SELECT h.shop_name, count(t.staff_name) AS staff_number
FROM staff t JOIN shops h ON t.shop_id = h.shop_id GROUP BY 1
"""

SHOP_EMAILS_SQL = """
SELECT shop_id, shop_id || '@shops.example' AS shop_email FROM shops
"""

STAFF_TENURE_SQL = f"""
SELECT staff_id, shop_id, job_title, status,
       CAST({_completed_years_sql('date_of_joining', _ASOF)} AS INTEGER) AS tenure_years,
       CAST({_completed_years_sql('date_of_birth', _ASOF)} AS INTEGER) AS age
FROM staff
"""

SALARY_BY_JOB_TITLE_SQL = """
SELECT job_title, count(*) AS staff_count, CAST(min(salary) AS DOUBLE) AS min_salary,
       CAST(max(salary) AS DOUBLE) AS max_salary, CAST(avg(salary) AS DOUBLE) AS avg_salary
FROM staff GROUP BY 1
"""

PAYROLL_BY_SHOP_SQL = """
SELECT t.shop_id, h.shop_name, t.staff_count, t.total_salary
FROM (SELECT shop_id, count(*) AS staff_count, CAST(sum(salary) AS DOUBLE) AS total_salary FROM staff GROUP BY 1) t
LEFT JOIN shops h ON t.shop_id = h.shop_id
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_code, product_name, product_quantity FROM products p
WHERE NOT EXISTS (SELECT 1 FROM dim_sales s WHERE s.product_code = p.product_code)
"""

CUSTOMERS_WITHOUT_PURCHASE_SQL = """
SELECT DISTINCT customer_id FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM dim_sales s WHERE s.customer_id = c.customer_id)
"""

SHOPS_WITHOUT_STAFF_SQL = """
SELECT shop_id, shop_name FROM shops h
WHERE NOT EXISTS (SELECT 1 FROM staff t WHERE t.shop_id = h.shop_id)
"""

STOCK_COVER_DAYS_SQL = """
WITH last AS (SELECT max(CAST(sales_date AS DATE)) AS d FROM dim_sales),
stock AS (SELECT product_code, CAST(sum(product_quantity) AS BIGINT) AS stock_on_hand FROM products GROUP BY 1),
recent AS (SELECT product_code, CAST(sum(quantity) AS BIGINT) AS u FROM dim_sales
           WHERE CAST(sales_date AS DATE) >= (SELECT d FROM last) - INTERVAL 27 DAY
             AND product_code IS NOT NULL AND quantity IS NOT NULL GROUP BY 1)
SELECT s.product_code, s.stock_on_hand, coalesce(r.u, 0) AS units_in_window,
       coalesce(r.u, 0) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(r.u, 0) > 0 THEN s.stock_on_hand / (r.u / 28.0) END AS cover_days
FROM stock s LEFT JOIN recent r ON s.product_code = r.product_code
"""
