"""Data-quality reports: constraint audits, duplicate deliveries, phone casts.

The warehouse's NOT NULL, VARCHAR(n), primary-key and foreign-key declarations
are not enforced by Parquet tables, so these reports are how they are checked.
Values compare exactly: case, leading and trailing spaces all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions import digits_to_long
from stockroom.operators.audits import duplicate_keys, null_counts, orphans, over_length, union_all
from stockroom.operators.duplicates import drop_exact_copies, exact_copies
from stockroom.sources import RetailTables

AUDITED = ["products", "new_products", "customers", "shops", "staff", "dim_sales"]


def required_column_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per required column, one row per (table, column)."""
    return union_all([null_counts(tables[t], t, schemas.REQUIRED[t]) for t in AUDITED if t in tables])


def text_length_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer than their declared bound, one row per offending row and column."""
    frames = []
    for t, bounds in schemas.TEXT_BOUNDS.items():
        df = tables[t]
        frames.append(over_length(df, t, bounds, df.columns[0]))
    return union_all(frames)


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_keys(tables[t], t, k) for t, k in schemas.PRIMARY_KEYS.items()])


def orphan_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for child, col, parent, pcol in schemas.RELATIONS:
        c = tables[child]
        frames.append(orphans(c, child, col, c.columns[0], tables[parent], pcol))
    return union_all(frames)


def exact_duplicate_sales(sales: DataFrame) -> DataFrame:
    return exact_copies(sales)


def sales_deduplicated(sales: DataFrame) -> DataFrame:
    return drop_exact_copies(sales)


def staged_duplicate_codes(new_products: DataFrame) -> DataFrame:
    """Deliveries staging one code more than once (the restock jobs reject them)."""
    return (
        new_products.groupBy("delivery_id", "product_code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
    )


def shop_path_mismatch(sales: DataFrame, staff: DataFrame) -> DataFrame:
    """Sales recorded at a shop other than the seller's own shop.

    Distinct (seller, shop) pairs of the fact are compared with the staff list
    first; only sales behind a mismatched pair are then picked out, so the fact
    is not shuffled against the staff table."""
    s = sales.where(F.col("shop_id").isNotNull() & F.col("staff_id").isNotNull())
    pairs = s.select("staff_id", "shop_id").distinct()
    seller = staff.select("staff_id", F.col("shop_id").alias("staff_shop_id"))
    mismatched = pairs.join(seller, "staff_id").where(F.col("shop_id") != F.col("staff_shop_id"))
    return s.join(mismatched, ["staff_id", "shop_id"]).select(
        "sales_id", "staff_id", F.col("shop_id").alias("sale_shop_id"), "staff_shop_id"
    )


def phone_number_cast(customers: DataFrame, shops: DataFrame) -> DataFrame:
    """Phone texts with the integer the warehouse stores (NULL when not digits)."""

    def one(df: DataFrame, table: str, key: str, col: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("record_key"),
            F.col(col).alias("raw_phone"),
            digits_to_long(col).alias("phone"),
        )

    return one(customers, "customers", "customer_id", "customer_phone").unionByName(
        one(shops, "shops", "shop_id", "shop_phone")
    )


def signups_per_month(signups: DataFrame) -> DataFrame:
    """Sign-ups per month, counting rows and distinct rows (double submissions once)."""
    keyed = signups.withColumns({"_y": F.year("signup_ts"), "_m": F.month("signup_ts")})
    per_row = keyed.groupBy("_y", "_m", *signups.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(F.col("_y").alias("year"), F.col("_m").alias("month_of_signup")).agg(
        F.sum("_n").alias("signup_rows"), F.count(F.lit(1)).alias("distinct_signups")
    )


# -- jobs -------------------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = RetailTables(spark, tables_dir)
    return {
        "products": t.products,
        "new_products": t.new_products,
        "customers": t.customers,
        "shops": t.shops,
        "staff": t.staff,
        "dim_sales": t.sales,
    }


def required_column_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_column_audit(_tables(spark, tables_dir))


def text_length_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_length_audit(_tables(spark, tables_dir))


def duplicate_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_audit(_tables(spark, tables_dir))


def orphan_row_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_row_audit(_tables(spark, tables_dir))


def exact_duplicate_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_sales(RetailTables(spark, tables_dir).sales)


def sales_deduplicated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_deduplicated(RetailTables(spark, tables_dir).sales)


def staged_duplicate_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_duplicate_codes(RetailTables(spark, tables_dir).new_products)


def shop_path_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return shop_path_mismatch(t.sales, t.staff)


def phone_number_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return phone_number_cast(t.customers, t.shops)


def signups_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signups_per_month(RetailTables(spark, tables_dir).customer_signups)


# -- reference SQL (DuckDB) -------------------------------------------------------


def _null_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
        for c in cols
    )


REQUIRED_COLUMN_AUDIT_SQL = " UNION ALL ".join(_null_sql(t, schemas.REQUIRED[t]) for t in AUDITED)


def _length_sql(table: str, col: str, bound: int, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({key} AS VARCHAR) AS record_key, "
        f"{col} AS value, CAST(length(rtrim({col}, ' ')) AS INTEGER) AS length FROM {table} "
        f"WHERE length(rtrim({col}, ' ')) > {bound}"
    )


TEXT_LENGTH_AUDIT_SQL = " UNION ALL ".join(
    _length_sql(t, c, n, schemas.FEEDS[t].fieldNames()[0]) for t, bounds in schemas.TEXT_BOUNDS.items() for c, n in bounds
)

DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS rows FROM {t} GROUP BY {k} "
    f"HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in schemas.PRIMARY_KEYS.items()
)

ORPHAN_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS relation, CAST({schemas.FEEDS[c].fieldNames()[0]} AS VARCHAR) AS child_key, "
    f"CAST({col} AS VARCHAR) AS value FROM {c} x WHERE {col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{col})"
    for c, col, p, pcol in schemas.RELATIONS
)

_SALES_COLS = "sales_id, sales_date, product_code, quantity, customer_id, staff_id, shop_id"

EXACT_DUPLICATE_SALES_SQL = f"""
SELECT {_SALES_COLS}, count(*) AS copies FROM dim_sales GROUP BY ALL HAVING count(*) > 1
"""

SALES_DEDUPLICATED_SQL = f"SELECT DISTINCT {_SALES_COLS} FROM dim_sales"

STAGED_DUPLICATE_CODES_SQL = """
SELECT delivery_id, product_code, count(*) AS lines FROM new_products GROUP BY 1, 2 HAVING count(*) > 1
"""

SHOP_PATH_MISMATCH_SQL = """
SELECT s.sales_id, s.staff_id, s.shop_id AS sale_shop_id, t.shop_id AS staff_shop_id
FROM dim_sales s JOIN staff t ON s.staff_id = t.staff_id
WHERE s.shop_id IS NOT NULL AND s.shop_id <> t.shop_id
"""

_PHONE = "CAST(CASE WHEN regexp_full_match({c}, '\\s*[0-9]+\\s*') THEN try_cast(trim({c}, E' \\t\\n\\r\\f\\v') AS BIGINT) END AS BIGINT)"
PHONE_NUMBER_CAST_SQL = f"""
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_key, customer_phone AS raw_phone,
       {_PHONE.format(c='customer_phone')} AS phone FROM customers
UNION ALL
SELECT 'shops', shop_id, shop_phone, {_PHONE.format(c='shop_phone')} FROM shops
"""

SIGNUPS_PER_MONTH_SQL = """
SELECT CAST(year(signup_ts) AS INTEGER) AS year, CAST(month(signup_ts) AS INTEGER) AS month_of_signup,
       CAST(sum(n) AS BIGINT) AS signup_rows, count(*) AS distinct_signups
FROM (SELECT signup_ts, customer_name, customer_postal, customer_email, customer_phone, birth_date,
             customer_gender, membership_type, status, count(*) AS n
      FROM customer_signups GROUP BY ALL)
GROUP BY 1, 2
"""
