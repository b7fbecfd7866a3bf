"""Loading the whole warehouse: parents first, then the fact, the view and audits.

``load_warehouse`` creates the namespace and tables if missing and *replaces* their
contents, so running it twice gives the same tables. Shops, staff and products
load every row; customers load the rows the typed load accepts, the rest going to
``customer_rejects``; the fact loads every row, copies included, with dense
``sales_key`` values. Foreign keys are not enforced: orphans are loaded and
reported. Afterwards the duplicate-key and orphan audits are stored as tables and
the ``sales_view`` view is registered over the current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schemas
from stockroom.operators.audits import duplicate_keys, orphans, union_all
from stockroom.operators.prefix import dense_keys
from stockroom.plans.loads import (
    FACT,
    QUARANTINE,
    SALES_COLUMNS,
    SALES_KEY_ORDER,
    customer_rejects,
    typed_customers,
    new_warehouse,
)
from stockroom.plans.sales_view import VIEW_TABLES, sales_view_sql
from stockroom.sources import RetailTables, Warehouse

LOAD_ORDER = ["shops", "staff", "customers", "products", "dim_sales"]

KEY_AUDIT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
ORPHAN_AUDIT = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("child_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

def create_warehouse_tables(wh: Warehouse) -> None:
    wh.create()
    wh.create_table("shops", schemas.SHOPS)
    wh.create_table("staff", schemas.STAFF)
    wh.create_table("customers", schemas.CUSTOMERS)
    wh.create_table("customer_rejects", QUARANTINE)
    wh.create_table("products", schemas.PRODUCTS)
    wh.create_table("dim_sales", FACT)
    wh.create_table("key_audit", KEY_AUDIT)
    wh.create_table("orphan_audit", ORPHAN_AUDIT)


def load_warehouse(wh: Warehouse, feeds: RetailTables) -> DataFrame:
    """Replace the warehouse contents from the feeds; return rows per loaded table."""
    create_warehouse_tables(wh)
    wh.overwrite("shops", feeds.shops, required=schemas.SHOPS.fieldNames())
    wh.overwrite("staff", feeds.staff, required=schemas.STAFF.fieldNames())
    wh.overwrite("customers", typed_customers(feeds.customers), required=schemas.CUSTOMERS.fieldNames())
    wh.overwrite("customer_rejects", customer_rejects(feeds.customers))
    wh.overwrite("products", feeds.products, required=schemas.PRODUCTS.fieldNames())
    keyed = dense_keys(feeds.sales.select(*SALES_COLUMNS), SALES_KEY_ORDER, key="sales_key", start=0)
    wh.overwrite("dim_sales", keyed.withColumn("load_batch", F.lit(1)), required=["sales_key", "sales_id"])

    wh.create_view("sales_view", sales_view_sql({t: wh.name(t) for t in VIEW_TABLES}))
    store_audits(wh)
    return table_counts(wh)


def store_audits(wh: Warehouse) -> None:
    """Write the duplicate-key and orphan audits of the loaded tables."""
    tables = {t: wh.table(t) for t in LOAD_ORDER}
    keys = union_all([duplicate_keys(tables[t], t, k) for t, k in schemas.PRIMARY_KEYS.items()])
    wh.overwrite("key_audit", keys)
    dangling = []
    for child, col, parent, pcol in schemas.RELATIONS:
        key = schemas.PRIMARY_KEYS[child]
        dangling.append(orphans(tables[child], child, col, key, tables[parent], pcol))
    wh.overwrite("orphan_audit", union_all(dangling))


def table_counts(wh: Warehouse) -> DataFrame:
    return union_all(
        [wh.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in LOAD_ORDER]
    )


def warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "warehouse")
    return load_warehouse(wh, RetailTables(spark, tables_dir))


WAREHOUSE_LOAD_SQL = """
SELECT 'shops' AS table_name, count(*) AS rows FROM shops
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'customers', count(*) FROM customers
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_postal IS NOT NULL
    AND customer_email IS NOT NULL AND customer_phone IS NOT NULL AND birth_date IS NOT NULL
    AND customer_gender IS NOT NULL AND membership_type IS NOT NULL AND status IS NOT NULL
    AND length(rtrim(customer_postal, ' ')) <= 15
    AND regexp_full_match(customer_phone, '\\s*[0-9]+\\s*')
    AND try_cast(trim(customer_phone, E' \\t\\n\\r\\f\\v') AS BIGINT) IS NOT NULL
    AND regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birth_date AS DATE) IS NOT NULL
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'dim_sales', count(*) FROM dim_sales
"""
