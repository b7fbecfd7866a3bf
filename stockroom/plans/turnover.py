"""Prices over time, slow stock, and how often and together with what customers buy.

Prices in force are found with a running maximum over deliveries and sales in time
order, which cuts even a very frequent product code into many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import money
from stockroom.operators.changes import split_deliveries
from stockroom.operators.duplicates import drop_exact_copies
from stockroom.operators.prefix import running_total
from stockroom.session import work_root
from stockroom.sources import RetailTables

SLOW_DAYS = 90
SLOW_PERCENT = 10
VALUE_BANDS = 5
GUEST_ACCOUNT = 1


def _price_set() -> Column:
    """A delivery's price, in an order in which the latest delivery is the greatest."""
    return F.struct("delivered_at", "delivery_id", "product_price")


def restock_price_changes(products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Every price that an accepted delivery changed. A code's first delivery is compared
    with the catalogue, where a code listed at two prices can change twice; later ones
    with the delivery before."""
    accepted, _ = split_deliveries(new_products)
    lines = accepted.select("delivery_id", "delivered_at", "product_code", "product_price", _price_set().alias("_set"))
    order = [F.col("delivered_at").asc(), F.col("delivery_id").asc()]
    known = running_total(lines, "_set", order, ["product_code"], out="_before", how="max", include_current=False)
    listed = products.select("product_code", F.col("product_price").alias("_listed")).distinct()
    first = known.where("_before IS NULL").join(listed, "product_code").withColumn("old_price", F.col("_listed"))
    later = known.where("_before IS NOT NULL").withColumn("old_price", F.col("_before.product_price"))
    columns = ["delivery_id", "delivered_at", "product_code", "old_price", F.col("product_price").alias("new_price")]
    return first.select(*columns).unionByName(later.select(*columns)).where("old_price != new_price")


def sales_at_price_of_sale(sales: DataFrame, products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Each dated sales line at the price its product had at that time: that of the latest
    accepted delivery up to then, else the catalogue's. Lines sold before their code was in
    the catalogue are left out; a code listed twice gives its lines twice."""
    accepted, _ = split_deliveries(new_products)
    sold = sales.where("sales_date IS NOT NULL AND product_code IS NOT NULL").select(
        "product_code", F.col("sales_date").alias("_at"), F.lit(True).alias("_sale"), "sales_id", "quantity"
    )
    priced = accepted.select(
        "product_code", F.col("delivered_at").alias("_at"), F.lit(False).alias("_sale"), _price_set().alias("_set")
    )
    events = sold.unionByName(priced, allowMissingColumns=True)
    order = [F.col("_at").asc(), F.col("_sale").asc()]
    known = running_total(events, "_set", order, ["product_code"], out="_last", how="max").where("_sale")
    listed = products.select("product_code", F.col("product_price").alias("_listed"))
    price = F.coalesce("_last.product_price", "_listed")
    return (
        known.join(listed, "product_code", "left")
        .withColumn("price_at_sale", price)
        .where("price_at_sale IS NOT NULL")
        .select(
            "sales_id", F.col("_at").alias("sales_date"), "product_code", "quantity", "price_at_sale",
            (F.col("quantity") * F.col("price_at_sale")).cast("double").alias("total_amount"),
        )
    )


def slow_movers(products: DataFrame, sales: DataFrame, days: int = SLOW_DAYS, percent: int = SLOW_PERCENT) -> DataFrame:
    """Catalogue rows that sold less than ``percent`` of their stock in the ``days`` up to
    the latest sale day. Re-delivered sales lines count once."""
    last = sales.agg(F.max(F.to_date("sales_date"))).first()[0]
    recent = sales.where(F.to_date("sales_date") > F.date_sub(F.lit(last).cast("date"), days))
    sold = drop_exact_copies(recent).groupBy("product_code").agg(F.sum("quantity").alias("_sold"))
    units = F.coalesce("_sold", F.lit(0)).cast("long")
    return (
        products.join(sold, "product_code", "left")
        .select("product_code", "product_name", "product_category", "product_quantity", units.alias("units_sold"))
        .where(F.col("units_sold") * 100 < F.col("product_quantity").cast("long") * percent)
    )


def customer_recency_frequency(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer: days since the last purchase, purchases per month with any, the
    value bought at current prices and its band, from 1 (lowest) to VALUE_BANDS.

    The guest account's lines are added up per month first. Bands come from the few values
    at which they start, so customers are never ranked in one task."""
    work_root(sales.sparkSession)
    lines = drop_exact_copies(sales.where("customer_id IS NOT NULL AND sales_date IS NOT NULL"))
    # A plain stored table, so that the join below can split a hot product code.
    prices = products.groupBy("product_code").agg(F.sum("product_price").alias("_price")).checkpoint()
    monthly = (
        lines.join(prices, "product_code", "left")
        .groupBy("customer_id", F.trunc("sales_date", "month").alias("_month"))
        .agg(
            F.max(F.to_date("sales_date")).alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("quantity") * F.col("_price")).alias("_value"),
        )
    )
    customers = monthly.groupBy("customer_id").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("purchases"), F.count(F.lit(1)).alias("_months"), F.sum("_value").alias("_value")
    ).checkpoint()
    latest, valued = customers.agg(F.max("_last"), F.count("_value")).first()
    values = customers.where("_value IS NOT NULL").groupBy("_value").agg(F.count(F.lit(1)).alias("_n"))
    below = running_total(values, "_n", [F.col("_value").asc()], out="_below", include_current=False)
    starts = below.agg(
        *[F.min(F.when(F.col("_below") * VALUE_BANDS >= k * valued, F.col("_value"))) for k in range(1, VALUE_BANDS)]
    ).first()
    band = sum(((F.col("_value") >= F.lit(v)).cast("int") for v in starts if v is not None), F.lit(1))
    return customers.select(
        "customer_id",
        F.datediff(F.lit(latest).cast("date"), "_last").alias("days_since_last"),
        "purchases",
        (F.col("purchases") / F.col("_months")).alias("purchases_per_active_month"),
        money("_value").alias("revenue"),
        F.when(F.col("_value").isNotNull(), band).alias("value_band"),
    )


def products_bought_together(sales: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """Pairs of product codes that one customer bought on one day, and how much more often
    than chance (lift). The guest account, which many people share, is left out, so a basket
    holds what one person buys in a day."""
    work_root(sales.sparkSession)
    known = sales.where((F.col("customer_id") != guest) & F.col("sales_date").isNotNull() & F.col("product_code").isNotNull())
    baskets = (
        known.groupBy("customer_id", F.to_date("sales_date").alias("_day"))
        .agg(F.array_sort(F.collect_set("product_code")).alias("codes"))
        .select("codes")
        .checkpoint()
    )
    total = baskets.count()
    single = baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.where(F.size("codes") > 1).select("codes", F.posexplode("codes").alias("i", "product_a"))
    pairs = first.select("product_a", F.explode(F.expr("slice(codes, i + 2, size(codes))")).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
    a, b = single.toDF("product_a", "baskets_a"), single.toDF("product_b", "baskets_b")
    lift = F.col("baskets_together").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift")
    )


# -- jobs -------------------------------------------------------------------------

def restock_price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return restock_price_changes(t.products, t.new_products)


def sales_at_price_of_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return sales_at_price_of_sale(t.sales, t.products, t.new_products)


def slow_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return slow_movers(t.products, t.sales)


def customer_recency_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return customer_recency_frequency(t.sales, t.products)


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(RetailTables(spark, tables_dir).sales)


# -- reference SQL (DuckDB) -------------------------------------------------------

_ACCEPTED = """
acc AS (SELECT * FROM new_products WHERE delivery_id NOT IN
        (SELECT delivery_id FROM new_products GROUP BY delivery_id, product_code HAVING count(*) > 1))
"""

RESTOCK_PRICE_CHANGES_SQL = f"""
WITH {_ACCEPTED},
h AS (SELECT *, lag(product_price) OVER w AS before, row_number() OVER w AS r FROM acc
      WINDOW w AS (PARTITION BY product_code ORDER BY delivered_at, delivery_id))
SELECT delivery_id, delivered_at, product_code, before AS old_price, product_price AS new_price
FROM h WHERE r > 1 AND before <> product_price
UNION ALL
SELECT DISTINCT h.delivery_id, h.delivered_at, h.product_code, p.product_price, h.product_price
FROM h JOIN products p ON p.product_code = h.product_code WHERE r = 1 AND p.product_price <> h.product_price
"""

SALES_AT_PRICE_OF_SALE_SQL = f"""
WITH {_ACCEPTED},
h AS (SELECT product_code, delivered_at, arg_max(product_price, delivery_id) AS price FROM acc GROUP BY 1, 2),
s AS (SELECT s.*, h.price FROM dim_sales s ASOF LEFT JOIN h
      ON s.product_code = h.product_code AND s.sales_date >= h.delivered_at WHERE s.sales_date IS NOT NULL)
SELECT sales_id, sales_date, s.product_code, quantity, coalesce(price, product_price) AS price_at_sale,
       CAST(quantity * coalesce(price, product_price) AS DOUBLE) AS total_amount
FROM s LEFT JOIN products p ON p.product_code = s.product_code WHERE coalesce(price, product_price) IS NOT NULL
"""

SLOW_MOVERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM dim_sales),
u AS (SELECT product_code, sum(quantity) AS n FROM s
      WHERE CAST(sales_date AS DATE) > (SELECT max(CAST(sales_date AS DATE)) FROM s) - 90 GROUP BY 1)
SELECT p.product_code, product_name, product_category, product_quantity, CAST(coalesce(n, 0) AS BIGINT) AS units_sold
FROM products p LEFT JOIN u ON u.product_code = p.product_code WHERE coalesce(n, 0) * 10 < product_quantity
"""

CUSTOMER_RECENCY_FREQUENCY_SQL = """
WITH s AS (SELECT DISTINCT * FROM dim_sales WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL),
v AS (SELECT customer_id, sum(quantity * product_price) AS value FROM s JOIN products USING (product_code) GROUP BY 1),
c AS (SELECT customer_id, max(CAST(sales_date AS DATE)) AS last, count(*) AS n,
             count(DISTINCT date_trunc('month', sales_date)) AS months FROM s GROUP BY 1),
b AS (SELECT customer_id, rank() OVER (ORDER BY value) - 1 AS below, count(*) OVER () AS n FROM v WHERE value IS NOT NULL)
SELECT customer_id, CAST((SELECT max(last) FROM c) - last AS INTEGER) AS days_since_last, c.n AS purchases,
       c.n / months AS purchases_per_active_month, CAST(value AS DOUBLE) AS revenue,
       CAST(1 + (5 * below) // b.n AS INTEGER) AS value_band
FROM c LEFT JOIN v USING (customer_id) LEFT JOIN b USING (customer_id)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH k AS (SELECT DISTINCT customer_id, CAST(sales_date AS DATE) AS day, product_code AS code FROM dim_sales
           WHERE customer_id <> 1 AND sales_date IS NOT NULL AND product_code IS NOT NULL),
n AS (SELECT code, count(*) AS n FROM k GROUP BY 1),
t AS (SELECT a.code AS product_a, b.code AS product_b, count(*) AS baskets_together
      FROM k a JOIN k b ON a.customer_id = b.customer_id AND a.day = b.day AND a.code < b.code GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       baskets_together * (SELECT count(DISTINCT (customer_id, day)) FROM k) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN n a ON a.code = product_a JOIN n b ON b.code = product_b
"""
