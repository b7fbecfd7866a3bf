"""A stored history of every product's price.

The store has a row for each time a price was set: by the catalogue as it was at first, or
by an accepted delivery, also if it set the price that already held. So a delivery that
comes late can split a stored period, and the periods of a code follow from its own rows
alone. Extending the history reworks only the codes that the new deliveries stage, and then
switches the table to its new version at once. Deliveries can come in any order and grouping,
and again after a failed run: the history is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.changes import split_deliveries
from stockroom.operators.prefix import running_total
from stockroom.plans.loads import new_warehouse
from stockroom.schemas import MONEY
from stockroom.sources import RetailTables, Warehouse

STORE = "product_prices_set"
STORE_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("listing", T.IntegerType()),  # tells catalogue rows with one code apart
        T.StructField("set_at", T.TimestampNTZType()),  # null: before any delivery
        T.StructField("delivery_id", T.LongType()),
        T.StructField("product_price", MONEY),
        T.StructField("changed", T.BooleanType()),  # whether a period begins here
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)
_KEY = ["product_code", "listing"]
_FAR = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"


def with_periods(prices: DataFrame) -> DataFrame:
    """``prices`` set (the first five columns of the store) with changed and valid_to. Of
    prices set at one instant only that of the last delivery counts and is kept."""
    last = F.max(F.struct("delivery_id", "product_price")).alias("_last")
    settled = prices.groupBy(*_KEY, "set_at").agg(last).select(*_KEY, "set_at", "_last.*")
    price = F.struct("set_at", "product_price")
    before = running_total(settled.withColumn("_price", price), "_price", [F.col("set_at").asc_nulls_first()], _KEY, out="_before", how="max", include_current=False)
    changed = before.withColumn("changed", ~F.col("product_price").eqNullSafe(F.col("_before.product_price")))
    # The nearest later change is the one that is furthest from a day beyond all others.
    until = changed.withColumn("_until", F.expr(f"CASE WHEN changed THEN {_FAR} - set_at END"))
    after = running_total(until, "_until", [F.col("set_at").desc_nulls_last()], _KEY, out="_next", how="max", include_current=False)
    return after.withColumn("valid_to", F.expr(f"CASE WHEN changed THEN {_FAR} - _next END")).select(*STORE_SCHEMA.fieldNames())


def start_price_history(wh: Warehouse, products: DataFrame) -> None:
    """Store the catalogue's prices as they are before any delivery."""
    wh.create_table(STORE, STORE_SCHEMA)
    number = F.row_number().over(Window.partitionBy("product_code").orderBy("product_price"))
    first = products.select(
        "product_code", number.alias("listing"), F.lit(None).alias("set_at"), F.lit(None).alias("delivery_id"), "product_price",
        F.lit(True).alias("changed"), F.lit(None).alias("valid_to"),
    )
    wh.replace(STORE, first)


def extend_price_history(wh: Warehouse, deliveries: DataFrame) -> None:
    """Add whole ``deliveries`` to the stored history. Those that stage a code twice are left
    out; those added before change nothing."""
    if wh.has_pending_replace(STORE):  # of a run that stopped; its deliveries come again
        wh.discard_replace(STORE)
    accepted, _ = split_deliveries(deliveries)
    store = wh.table(STORE)
    codes = accepted.select("product_code").distinct()
    listings = store.select(*_KEY).distinct().join(codes, "product_code", "left_semi")
    new = accepted.join(listings, "product_code", "left").select(
        "product_code", F.coalesce("listing", F.lit(1)).alias("listing"), F.col("delivered_at").alias("set_at"), "delivery_id", "product_price"
    )
    touched = store.join(codes, "product_code", "left_semi").select(*new.columns)
    untouched = store.join(codes, "product_code", "left_anti")
    wh.replace(STORE, untouched.unionByName(with_periods(touched.unionByName(new))))


def product_price_history(wh: Warehouse) -> DataFrame:
    """The periods in which each price held: product_code, product_price, valid_from (null:
    before any delivery) and valid_to (null: still), which no longer belongs to the period."""
    return wh.table(STORE).where("changed").select("product_code", "product_price", F.col("set_at").alias("valid_from"), "valid_to")


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    wh = new_warehouse(spark, "price_history")
    start_price_history(wh, t.products)
    extend_price_history(wh, t.new_products)
    return product_price_history(wh)


# -- reference SQL (DuckDB) -------------------------------------------------------

PRODUCT_PRICE_HISTORY_SQL = """
WITH acc AS (SELECT * FROM new_products WHERE delivery_id NOT IN
             (SELECT delivery_id FROM new_products GROUP BY delivery_id, product_code HAVING count(*) > 1)),
p AS (SELECT product_code, product_price, row_number() OVER (PARTITION BY product_code ORDER BY product_price) AS k FROM products),
l AS (SELECT product_code, delivered_at, arg_max(product_price, delivery_id) AS product_price FROM acc GROUP BY 1, 2),
s AS (SELECT product_code, k, CAST(NULL AS TIMESTAMP) AS t, product_price FROM p
      UNION ALL SELECT l.product_code, coalesce(k, 1), delivered_at, l.product_price FROM l LEFT JOIN p ON l.product_code = p.product_code),
b AS (SELECT *, lag(product_price) OVER (PARTITION BY product_code, k ORDER BY t NULLS FIRST) AS old FROM s)
SELECT product_code, product_price, t AS valid_from, lead(t) OVER (PARTITION BY product_code, k ORDER BY t NULLS FIRST) AS valid_to
FROM b WHERE old IS NULL OR old <> product_price
"""
