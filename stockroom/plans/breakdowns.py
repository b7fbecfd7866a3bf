"""Sales value broken down by shop, product, category, staff, customer and time.

A *valued line* is a sales row joined to every catalogue row with exactly its
product code (NULL or unknown codes drop out; a code listed twice counts twice;
re-delivered copies count). ``revenue`` is the exact sum of quantity times price
rounded once to pence, NULL when no line has a quantity; ``units`` sums quantity;
``sale_lines`` counts valued lines. The fact is rolled up map-side to the report
keys before it meets the catalogue (see ``stockroom.operators.rollup``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import age_band, completed_years, fold_gender, money, strict_date
from stockroom.operators.ranking import rank_within, top_k_per_group
from stockroom.operators.rollup import line_measures, reaggregate, sales_rollup, with_matches, with_value
from stockroom.plans.monthly import MONTH_KEYS, customer_lines, with_month
from stockroom.sources import RetailTables

AS_OF = dt.date(2026, 6, 30)


def valued(sales: DataFrame, products: DataFrame, keys: list[str], product_attrs: list[str] = ()) -> DataFrame:
    """Valued lines rolled up to ``keys`` (sale columns) and ``product_attrs``."""
    rolled = sales_rollup(sales, keys)
    return reaggregate(with_value(rolled, products, list(product_attrs)), [*product_attrs, *keys])


def _measures(revenue: str = "revenue", units: bool = True, lines: str = "sale_lines") -> list:
    out = [money("value").alias(revenue)]
    if units:
        out.append(F.col("units").cast("bigint").alias("units"))
    out.append(F.col("lines").cast("bigint").alias(lines))
    return out


def revenue_by_shop_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    v = valued(with_month(sales), products, ["shop_id", *MONTH_KEYS])
    return v.select("shop_id", *MONTH_KEYS, *_measures())


def revenue_by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    v = valued(with_month(sales), products, MONTH_KEYS, ["product_category"])
    return v.select("product_category", *MONTH_KEYS, *_measures())


def revenue_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    per_code = with_value(sales_rollup(sales, []), products)
    return per_code.select("product_code", *_measures())


def revenue_by_region_month(sales: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    v = valued(with_month(sales), products, ["shop_id", *MONTH_KEYS])
    m = with_matches(v, shops, "shop_id", ["shop_state"])
    r = reaggregate(m, ["shop_state", *MONTH_KEYS])
    return r.select("shop_state", *MONTH_KEYS, *_measures(units=False))


def _shop_month_exact(sales: DataFrame, products: DataFrame) -> DataFrame:
    v = valued(with_month(sales), products, ["shop_id", *MONTH_KEYS])
    return v.where(F.col("shop_id").isNotNull() & F.col("year").isNotNull())


def shop_rank_per_month(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    v = _shop_month_exact(sales, products).where(F.col("value").isNotNull())
    top = top_k_per_group(
        v, MONTH_KEYS, [F.col("value").desc(), F.col("shop_id").asc()], k, item=["shop_id"]
    )
    return top.select(*MONTH_KEYS, F.col("rank").cast("int"), "shop_id", money("value").alias("revenue"))


def shop_month_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    v = _shop_month_exact(sales, products).withColumn("_rev", F.round("value", 2))
    w = Window.partitionBy("shop_id").orderBy("year", "month_of_sale")
    prev = F.lag("_rev").over(w)
    g = v.withColumn("_prev", prev)
    growth = F.when(
        F.col("_prev") != 0,
        F.round(F.col("_rev") - F.col("_prev"), 0).cast("double") / F.col("_prev").cast("double"),
    )
    return g.select(
        "shop_id",
        *MONTH_KEYS,
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("previous_revenue"),
        growth.alias("growth"),
    )


def top_products_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    s = with_month(sales).where(
        F.col("sales_date").isNotNull() & F.col("product_code").isNotNull() & F.col("quantity").isNotNull()
    )
    units = s.groupBy(*MONTH_KEYS, "product_code").agg(F.sum("quantity").alias("units"))
    top = top_k_per_group(
        units, MONTH_KEYS, [F.col("units").desc(), F.col("product_code").asc()], k, item=["product_code"]
    )
    return top.select(*MONTH_KEYS, F.col("rank").cast("int"), "product_code", F.col("units").cast("bigint"))


def _staff_exact(sales: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    v = valued(sales, products, ["staff_id"])
    return with_matches(v, staff, "staff_id", ["staff_name", "shop_id"])


def revenue_by_staff(sales: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    return _staff_exact(sales, products, staff).select("staff_id", "staff_name", "shop_id", *_measures())


def staff_rank_in_shop(sales: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff ranked within their shop by the exact value they sold (ties share a
    rank and leave a gap); a very large shop is still ranked by many tasks."""
    v = _staff_exact(sales, products, staff).where(F.col("value").isNotNull())
    ranked = rank_within(v, ["shop_id"], "value", "rank_in_shop")
    return ranked.select("shop_id", "staff_id", money("value").alias("revenue"), "rank_in_shop")


def customer_lifetime_value(sales: DataFrame, products: DataFrame) -> DataFrame:
    s = sales.where(F.col("customer_id").isNotNull() & F.col("product_code").isNotNull())
    lines = s.join(products.select("product_code", "product_price"), "product_code")
    per_customer = lines.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_sale"), F.max("sales_date").alias("last_sale"), *line_measures()
    )
    return per_customer.select(
        "customer_id",
        "first_sale",
        "last_sale",
        F.col("lines").cast("bigint").alias("sale_lines"),
        F.col("units").cast("bigint").alias("units"),
        money("value").alias("revenue"),
    )


def revenue_by_membership_month(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    v = customer_lines(with_month(sales), products, customers, MONTH_KEYS, ["membership_type"])
    return v.select(
        "membership_type", *MONTH_KEYS, money("value").alias("total_sales"), F.col("lines").cast("bigint").alias("sale_lines")
    )


def customer_age_bands(customers: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """customers with an ``age_band`` column (age from the strict birth date)."""
    return customers.withColumn("age_band", age_band(completed_years(strict_date("birth_date"), as_of)))


def revenue_by_age_band(
    sales: DataFrame, products: DataFrame, customers: DataFrame, as_of: dt.date | None = AS_OF
) -> DataFrame:
    v = customer_lines(sales, products, customer_age_bands(customers, as_of), [], ["age_band"])
    return v.select("age_band", money("value").alias("total_sales"), F.col("lines").cast("bigint").alias("sale_lines"))


def revenue_by_gender(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.withColumn("gender", fold_gender("customer_gender"))
    v = customer_lines(sales, products, c, [], ["gender"])
    return v.select("gender", money("value").alias("total_sales"), F.col("lines").cast("bigint").alias("sale_lines"))


def daily_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    s = sales.withColumn("sale_day", F.to_date("sales_date"))
    return valued(s, products, ["sale_day"]).select("sale_day", *_measures())


def rolling_seven_day_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale day, with the day's
    revenue (0 if none) and the total of that day and the six before it.

    The calendar has one row per day of the sales period, so the window over it
    stays small whatever the number of sales."""
    s = sales.withColumn("sale_day", F.to_date("sales_date")).where(F.col("sale_day").isNotNull())
    days = valued(s, products, ["sale_day"]).select("sale_day", "value")
    span = days.agg(F.min("sale_day").alias("lo"), F.max("sale_day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_day")
    )
    filled = calendar.join(days, "sale_day", "left").withColumn(
        "_v", F.coalesce(F.col("value"), F.lit(0).cast("decimal(38,2)"))
    )
    w = Window.orderBy(F.unix_date("sale_day")).rangeBetween(-6, 0)
    return filled.select(
        "sale_day",
        money("_v").alias("day_revenue"),
        money(F.sum("_v").over(w)).alias("rolling_7d_revenue"),
    )


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    s = with_month(sales).where(F.col("sales_date").isNotNull() & F.col("customer_id").isNotNull())
    # Distinct (month, customer) pairs first: partial aggregation removes repeats
    # of one customer (the guest account) before the shuffle.
    pairs = s.select(*MONTH_KEYS, "customer_id").distinct()
    return pairs.groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("active_customers"))


def repeat_customer_share(sales: DataFrame) -> DataFrame:
    s = with_month(sales).where(F.col("sales_date").isNotNull() & F.col("customer_id").isNotNull())
    pairs = s.select(*MONTH_KEYS, "customer_id").distinct().withColumn(
        "_ym", F.col("year") * 12 + F.col("month_of_sale")
    )
    first = pairs.groupBy("customer_id").agg(F.min("_ym").alias("_first"))
    j = pairs.join(first, "customer_id")
    agg = j.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_first") < F.col("_ym")).alias("returning_customers"),
    )
    return agg.select(
        *MONTH_KEYS,
        "active_customers",
        "returning_customers",
        (F.col("returning_customers") / F.col("active_customers")).alias("returning_share"),
    )


def units_by_weekday_hour(sales: DataFrame) -> DataFrame:
    s = sales.where(F.col("sales_date").isNotNull())
    g = s.groupBy(
        (F.weekday("sales_date") + 1).alias("weekday"), F.hour("sales_date").alias("hour")
    ).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sale_lines"))
    return g.select(F.col("weekday").cast("int"), F.col("hour").cast("int"), F.col("units").cast("bigint"), "sale_lines")


# -- jobs -------------------------------------------------------------------------


def revenue_by_shop_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_shop_month(t.sales, t.products)


def revenue_by_category_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_category_month(t.sales, t.products)


def revenue_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_product(t.sales, t.products)


def revenue_by_region_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_region_month(t.sales, t.products, t.shops)


def shop_rank_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return shop_rank_per_month(t.sales, t.products)


def shop_month_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return shop_month_growth(t.sales, t.products)


def top_products_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_month(RetailTables(spark, tables_dir).sales)


def revenue_by_staff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_staff(t.sales, t.products, t.staff)


def staff_rank_in_shop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return staff_rank_in_shop(t.sales, t.products, t.staff)


def customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return customer_lifetime_value(t.sales, t.products)


def revenue_by_membership_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_membership_month(t.sales, t.products, t.customers)


def revenue_by_age_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_age_band(t.sales, t.products, t.customers)


def revenue_by_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return revenue_by_gender(t.sales, t.products, t.customers)


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return daily_sales(t.sales, t.products)


def rolling_seven_day_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return rolling_seven_day_sales(t.sales, t.products)


def monthly_active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_customers(RetailTables(spark, tables_dir).sales)


def repeat_customer_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_customer_share(RetailTables(spark, tables_dir).sales)


def units_by_weekday_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_weekday_hour(RetailTables(spark, tables_dir).sales)


# -- reference SQL (DuckDB) -------------------------------------------------------

_YM = "CAST(year(s.sales_date) AS INTEGER) AS year, CAST(month(s.sales_date) AS INTEGER) AS month_of_sale"
_REV = "CAST(round(sum(s.quantity * p.product_price), 2) AS DOUBLE) AS revenue"
_UNITS = "CAST(sum(s.quantity) AS BIGINT) AS units"
_LINES = "count(*) AS sale_lines"
_VALUED = "dim_sales s JOIN products p ON s.product_code = p.product_code"

REVENUE_BY_SHOP_MONTH_SQL = f"""
SELECT s.shop_id, {_YM}, {_REV}, {_UNITS}, {_LINES} FROM {_VALUED} GROUP BY 1, 2, 3
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT p.product_category, {_YM}, {_REV}, {_UNITS}, {_LINES} FROM {_VALUED} GROUP BY 1, 2, 3
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT s.product_code, {_REV}, {_UNITS}, {_LINES} FROM {_VALUED} GROUP BY 1
"""

REVENUE_BY_REGION_MONTH_SQL = f"""
SELECT h.shop_state, {_YM}, {_REV}, {_LINES}
FROM {_VALUED} JOIN shops h ON s.shop_id = h.shop_id GROUP BY 1, 2, 3
"""

_SHOP_MONTH_EXACT = f"""
SELECT s.shop_id, {_YM}, sum(s.quantity * p.product_price) AS v
FROM {_VALUED} WHERE s.shop_id IS NOT NULL AND s.sales_date IS NOT NULL GROUP BY 1, 2, 3
"""

SHOP_RANK_PER_MONTH_SQL = f"""
SELECT year, month_of_sale, CAST(rank AS INTEGER) AS rank, shop_id, CAST(round(v, 2) AS DOUBLE) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY year, month_of_sale ORDER BY v DESC, shop_id) AS rank
      FROM ({_SHOP_MONTH_EXACT}) WHERE v IS NOT NULL)
WHERE rank <= 3
"""

SHOP_MONTH_GROWTH_SQL = f"""
SELECT shop_id, year, month_of_sale, CAST(r AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS previous_revenue,
       CASE WHEN p <> 0 THEN CAST(round(r - p, 0) AS DOUBLE) / CAST(p AS DOUBLE) END AS growth
FROM (SELECT *, lag(r) OVER (PARTITION BY shop_id ORDER BY year, month_of_sale) AS p
      FROM (SELECT *, round(v, 2) AS r FROM ({_SHOP_MONTH_EXACT})))
"""

TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT year, month_of_sale, CAST(rank AS INTEGER) AS rank, product_code, units
FROM (SELECT *, row_number() OVER (PARTITION BY year, month_of_sale ORDER BY units DESC, product_code) AS rank
      FROM (SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month_of_sale,
                   product_code, CAST(sum(quantity) AS BIGINT) AS units
            FROM dim_sales
            WHERE sales_date IS NOT NULL AND product_code IS NOT NULL AND quantity IS NOT NULL
            GROUP BY 1, 2, 3))
WHERE rank <= 5
"""

REVENUE_BY_STAFF_SQL = f"""
SELECT t.staff_id, t.staff_name, t.shop_id, {_REV}, {_UNITS}, {_LINES}
FROM {_VALUED} JOIN staff t ON s.staff_id = t.staff_id GROUP BY 1, 2, 3
"""

STAFF_RANK_IN_SHOP_SQL = f"""
SELECT shop_id, staff_id, CAST(round(v, 2) AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY shop_id ORDER BY v DESC) AS INTEGER) AS rank_in_shop
FROM (SELECT t.shop_id, t.staff_id, sum(s.quantity * p.product_price) AS v
      FROM {_VALUED} JOIN staff t ON s.staff_id = t.staff_id GROUP BY 1, 2)
WHERE v IS NOT NULL
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT s.customer_id, min(s.sales_date) AS first_sale, max(s.sales_date) AS last_sale, {_LINES}, {_UNITS}, {_REV}
FROM {_VALUED} WHERE s.customer_id IS NOT NULL GROUP BY 1
"""

_CUST_VALUED = f"{_VALUED} JOIN customers c ON s.customer_id = c.customer_id"
_TOTAL = "CAST(round(sum(s.quantity * p.product_price), 2) AS DOUBLE) AS total_sales"

REVENUE_BY_MEMBERSHIP_MONTH_SQL = f"""
SELECT c.membership_type, {_YM}, {_TOTAL}, {_LINES} FROM {_CUST_VALUED} GROUP BY 1, 2, 3
"""

# Completed years from the strict birth date to 2026-06-30, then the bands.
_AGE = """
(CASE WHEN regexp_full_match(c.birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.birth_date AS DATE) END)
"""
AGE_SQL_EXPR = f"""
(year(DATE '2026-06-30') - year({_AGE})
 - CASE WHEN {_AGE} + to_months(CAST(12 * (year(DATE '2026-06-30') - year({_AGE})) AS INTEGER)) > DATE '2026-06-30'
        THEN 1 ELSE 0 END)
"""
AGE_BAND_SQL_EXPR = f"""
CASE WHEN {AGE_SQL_EXPR} IS NULL THEN 'unknown'
     WHEN {AGE_SQL_EXPR} < 18 THEN 'under 18'
     WHEN {AGE_SQL_EXPR} < 25 THEN '18-24'
     WHEN {AGE_SQL_EXPR} < 35 THEN '25-34'
     WHEN {AGE_SQL_EXPR} < 45 THEN '35-44'
     WHEN {AGE_SQL_EXPR} < 55 THEN '45-54'
     WHEN {AGE_SQL_EXPR} < 65 THEN '55-64'
     ELSE '65+' END
"""
GENDER_SQL_EXPR = """
CASE WHEN lower(trim(c.customer_gender, E' \\t\\n\\r\\f\\v')) IN ('f', 'female') THEN 'Female'
     WHEN lower(trim(c.customer_gender, E' \\t\\n\\r\\f\\v')) IN ('m', 'male') THEN 'Male'
     ELSE 'Unknown' END
"""

REVENUE_BY_AGE_BAND_SQL = f"""
SELECT {AGE_BAND_SQL_EXPR} AS age_band, {_TOTAL}, {_LINES} FROM {_CUST_VALUED} GROUP BY 1
"""

REVENUE_BY_GENDER_SQL = f"""
SELECT {GENDER_SQL_EXPR} AS gender, {_TOTAL}, {_LINES} FROM {_CUST_VALUED} GROUP BY 1
"""

DAILY_SALES_SQL = f"""
SELECT CAST(s.sales_date AS DATE) AS sale_day, {_REV}, {_UNITS}, {_LINES} FROM {_VALUED} GROUP BY 1
"""

ROLLING_SEVEN_DAY_SALES_SQL = f"""
WITH d AS (SELECT CAST(s.sales_date AS DATE) AS sale_day, sum(s.quantity * p.product_price) AS v
           FROM {_VALUED} WHERE s.sales_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM d),
f AS (SELECT cal.sale_day, coalesce(d.v, 0) AS v FROM cal LEFT JOIN d USING (sale_day))
SELECT sale_day, CAST(round(v, 2) AS DOUBLE) AS day_revenue,
       CAST(round(sum(v) OVER (ORDER BY sale_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 2) AS DOUBLE)
         AS rolling_7d_revenue
FROM f
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month_of_sale,
       count(DISTINCT customer_id) AS active_customers
FROM dim_sales WHERE sales_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
"""

REPEAT_CUSTOMER_SHARE_SQL = """
WITH p AS (SELECT DISTINCT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month_of_sale,
                  customer_id, year(sales_date) * 12 + month(sales_date) AS ym
           FROM dim_sales WHERE sales_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(ym) AS first_ym FROM p GROUP BY 1)
SELECT year, month_of_sale, count(*) AS active_customers,
       count(*) FILTER (WHERE f.first_ym < p.ym) AS returning_customers,
       CAST(count(*) FILTER (WHERE f.first_ym < p.ym) AS DOUBLE) / count(*) AS returning_share
FROM p JOIN f USING (customer_id) GROUP BY 1, 2
"""

UNITS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(sales_date) AS INTEGER) AS weekday, CAST(hour(sales_date) AS INTEGER) AS hour,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sale_lines
FROM dim_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2
"""
