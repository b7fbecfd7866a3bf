"""The denormalised sales lines: each sale with its product, customer, seller and
shop, valued at the current catalogue price.

A sale appears once per combination of matching product, customer, staff and shop
rows (exact key matches); a NULL or unknown key drops it. ``sales_view_exclusions``
explains every dropped sale, so the two partition the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import money
from stockroom.operators.audits import unknown_values
from stockroom.operators.rollup import line_measures
from stockroom.sources import RetailTables

VIEW_COLUMNS = [
    "sales_id",
    "sales_date",
    "customer_name",
    "product_code",
    "product_description",
    "quantity",
    "total_amount",
    "staff_name",
    "shop_name",
]


def sales_view(
    sales: DataFrame, products: DataFrame, customers: DataFrame, staff: DataFrame, shops: DataFrame
) -> DataFrame:
    """The denormalised sales lines. Joins are inner equi-joins without hints:
    adaptive execution broadcasts the sides whose measured size is small and
    splits skewed partitions (a hot product code) of the others."""
    p = products.select("product_code", "product_description", "product_price")
    c = customers.select("customer_id", "customer_name")
    t = staff.select("staff_id", "staff_name")
    h = shops.select("shop_id", "shop_name")
    j = sales.join(p, "product_code").join(c, "customer_id").join(t, "staff_id").join(h, "shop_id")
    return j.select(
        "sales_id",
        "sales_date",
        "customer_name",
        "product_code",
        "product_description",
        "quantity",
        money(F.col("quantity") * F.col("product_price")).alias("total_amount"),
        "staff_name",
        "shop_name",
    )


# The sales lines in Spark SQL, over five table references (catalog tables or
# Parquet paths). A view defined by this text is analysed again on every read, so
# it always sees the tables' current contents.
SALES_VIEW_SPARK_SQL = """
SELECT s.sales_id, s.sales_date, c.customer_name, p.product_code, p.product_description, s.quantity,
       CAST(round(s.quantity * p.product_price, 2) AS DOUBLE) AS total_amount, t.staff_name, h.shop_name
FROM {dim_sales} s
JOIN {products} p ON s.product_code = p.product_code
JOIN {customers} c ON s.customer_id = c.customer_id
JOIN {staff} t ON s.staff_id = t.staff_id
JOIN {shops} h ON s.shop_id = h.shop_id
"""

VIEW_TABLES = ["dim_sales", "products", "customers", "staff", "shops"]


def sales_view_sql(tables: dict[str, str]) -> str:
    """The view text over the given table references."""
    return SALES_VIEW_SPARK_SQL.format(**tables)


def register_sales_view(spark: SparkSession, view: str, tables_dir: str) -> DataFrame:
    """Register ``view`` (a session view) over the Parquet feeds in ``tables_dir``
    and return it; every read of the view re-reads the files."""
    base = tables_dir.rstrip("/")
    refs = {t: f"parquet.`{base}/{t}.parquet`" for t in VIEW_TABLES}
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS {sales_view_sql(refs)}")
    return spark.table(view)


def sales_detail_preview(view: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` view rows by sales_id, then the other columns (NULLs first).
    Spark plans this as a per-task top-n, so it never sorts the whole view."""
    order = [F.col(c).asc_nulls_first() for c in VIEW_COLUMNS]
    return view.orderBy(*order).limit(n)


def sales_revenue_total(
    sales: DataFrame, products: DataFrame, customers: DataFrame, staff: DataFrame, shops: DataFrame
) -> DataFrame:
    """Lines, units and value of the sales view, as one reconciliation row.

    Only the key columns are read; each join is one of plain tables, so that hot keys
    can be split, and every matching row counts."""
    v = sales.select("product_code", "customer_id", "staff_id", "shop_id", "quantity")
    for key, dimension in (("shop_id", shops), ("staff_id", staff), ("customer_id", customers)):
        v = v.join(dimension.select(key), key)
    v = v.join(products.select("product_code", "product_price"), "product_code").agg(*line_measures())
    return v.select(
        F.col("lines").cast("bigint").alias("sale_lines"), F.col("units").cast("bigint"), money("value").alias("total_amount")
    )


EXCLUSION_CHECKS = [
    ("product_code", "products"),
    ("customer_id", "customers"),
    ("staff_id", "staff"),
    ("shop_id", "shops"),
]


def sales_view_exclusions(
    sales: DataFrame, products: DataFrame, customers: DataFrame, staff: DataFrame, shops: DataFrame
) -> DataFrame:
    """Each sale the view leaves out, with the first failing reason:
    '<key> null' or '<key> unknown', keys checked in the order product, customer,
    staff, shop.

    The unknown values of each key are found from distinct values first (a small
    set of orphans), and only those sets meet the fact rows, so the fact is not
    shuffled once per dimension."""
    dims = {"products": products, "customers": customers, "staff": staff, "shops": shops}
    j = sales
    for key, table in EXCLUSION_CHECKS:
        unknown = unknown_values(sales, key, dims[table])
        j = j.join(unknown.withColumn(f"_unknown_{key}", F.lit(True)), key, "left")
    reason = None
    for key, _ in EXCLUSION_CHECKS:
        for cond, label in (
            (F.col(key).isNull(), f"{key} null"),
            (F.col(f"_unknown_{key}").isNotNull(), f"{key} unknown"),
        ):
            reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return j.select("sales_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# -- jobs -------------------------------------------------------------------------


def _dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    t = RetailTables(spark, tables_dir)
    return t.sales, t.products, t.customers, t.staff, t.shops


def sales_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_sales_view(spark, "sales_view", tables_dir)


def sales_detail_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_detail_preview(sales_view(*_dims(spark, tables_dir)))


def sales_revenue_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_revenue_total(*_dims(spark, tables_dir))


def sales_view_exclusions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_view_exclusions(*_dims(spark, tables_dir))


# -- reference SQL (DuckDB) -------------------------------------------------------

SALES_VIEW_SQL = """
SELECT s.sales_id, s.sales_date, c.customer_name, p.product_code, p.product_description, s.quantity,
       CAST(round(s.quantity * p.product_price, 2) AS DOUBLE) AS total_amount, t.staff_name, h.shop_name
FROM dim_sales s
JOIN products p ON s.product_code = p.product_code
JOIN customers c ON s.customer_id = c.customer_id
JOIN staff t ON s.staff_id = t.staff_id
JOIN shops h ON s.shop_id = h.shop_id
"""

SALES_DETAIL_PREVIEW_SQL = f"""
SELECT * FROM ({SALES_VIEW_SQL})
ORDER BY sales_id NULLS FIRST, sales_date NULLS FIRST, customer_name NULLS FIRST, product_code NULLS FIRST,
         product_description NULLS FIRST, quantity NULLS FIRST, total_amount NULLS FIRST, staff_name NULLS FIRST,
         shop_name NULLS FIRST
LIMIT 10
"""

SALES_REVENUE_TOTAL_SQL = """
SELECT count(*) AS sale_lines, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(round(sum(s.quantity * p.product_price), 2) AS DOUBLE) AS total_amount
FROM dim_sales s
JOIN products p ON s.product_code = p.product_code
JOIN customers c ON s.customer_id = c.customer_id
JOIN staff t ON s.staff_id = t.staff_id
JOIN shops h ON s.shop_id = h.shop_id
"""

SALES_VIEW_EXCLUSIONS_SQL = """
SELECT sales_id, reason FROM (
  SELECT s.sales_id,
    CASE WHEN s.product_code IS NULL THEN 'product_code null'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = s.product_code) THEN 'product_code unknown'
         WHEN s.customer_id IS NULL THEN 'customer_id null'
         WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id) THEN 'customer_id unknown'
         WHEN s.staff_id IS NULL THEN 'staff_id null'
         WHEN NOT EXISTS (SELECT 1 FROM staff t WHERE t.staff_id = s.staff_id) THEN 'staff_id unknown'
         WHEN s.shop_id IS NULL THEN 'shop_id null'
         WHEN NOT EXISTS (SELECT 1 FROM shops h WHERE h.shop_id = s.shop_id) THEN 'shop_id unknown'
    END AS reason
  FROM dim_sales s)
WHERE reason IS NOT NULL
"""
