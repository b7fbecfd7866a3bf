"""Typed loads into the warehouse: the customer dimension and the sales fact.

Customer rows are accepted only when every column is present, the postcode fits
its 15 characters (trailing spaces aside), the phone is digits (surrounding white
space aside) and the birth date is a valid yyyy-MM-dd date. Accepted rows keep
their strings exactly; the phone becomes a BIGINT (losing its leading zero) and the
birth date a DATE. Rejected rows go to a quarantine table, one row per failing
column, so nothing is lost silently.

Surrogate keys (customer ids for sign-ups, ``sales_key`` for the fact) are dense
and follow a total order of the rows, so they do not depend on partitioning; each
batch continues from the table's current maximum (``stockroom.operators.prefix``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions import digits_to_long, stored_length, strict_date
from stockroom.operators.prefix import dense_keys
from stockroom.session import fresh_dir, fresh_name
from stockroom.sources import RetailTables, Warehouse

CUSTOMER_COLUMNS = schemas.CUSTOMERS.fieldNames()
SIGNUP_COLUMNS = schemas.CUSTOMER_SIGNUPS.fieldNames()
SALES_COLUMNS = schemas.SALES.fieldNames()

# Order that fixes the fact's surrogate keys.
SALES_KEY_ORDER = ["sales_date", "sales_id", "product_code", "quantity", "customer_id", "staff_id", "shop_id"]
# Order that fixes the ids of new sign-ups.
SIGNUP_ID_ORDER = [
    "signup_ts",
    "customer_email",
    "customer_name",
    "customer_postal",
    "customer_phone",
    "birth_date",
    "customer_gender",
    "membership_type",
    "status",
]

POSTAL_BOUND = dict(schemas.TEXT_BOUNDS["customers"])["customer_postal"]

QUARANTINE = schemas.T.StructType(
    [
        schemas.T.StructField("customer_id", schemas.T.LongType()),
        schemas.T.StructField("failed_column", schemas.T.StringType()),
        schemas.T.StructField("raw_value", schemas.T.StringType()),
    ]
)

FACT = schemas.T.StructType(
    [
        schemas.T.StructField("sales_key", schemas.T.LongType()),
        *schemas.SALES.fields,
        schemas.T.StructField("load_batch", schemas.T.IntegerType()),
    ]
)

CUSTOMER_MASTER = schemas.CUSTOMERS_RAW


# -- customer rules ---------------------------------------------------------------


def _column_ok(column: str) -> Column:
    """TRUE when the raw ``column`` passes every rule that applies to it."""
    c = F.col(column)
    ok = c.isNotNull()
    if column == "customer_postal":
        ok = ok & (stored_length(c) <= POSTAL_BOUND)
    elif column == "customer_phone":
        ok = ok & digits_to_long(c).isNotNull()
    elif column == "birth_date":
        ok = ok & strict_date(c).isNotNull()
    return ok


def customer_failures(raw: DataFrame) -> Column:
    """Array of (failed_column, raw_value) for the columns a raw row fails."""
    checks = F.array(
        *[
            F.struct(
                (~_column_ok(c)).alias("failed"),
                F.lit(c).alias("failed_column"),
                F.col(c).cast("string").alias("raw_value"),
            )
            for c in CUSTOMER_COLUMNS
        ]
    )
    return F.filter(checks, lambda x: x["failed"])


def typed_customers(raw: DataFrame) -> DataFrame:
    """Accepted raw customer rows, typed; copies are kept."""
    ok = None
    for c in CUSTOMER_COLUMNS:
        ok = _column_ok(c) if ok is None else ok & _column_ok(c)
    return raw.where(ok).select(
        "customer_id",
        "customer_name",
        "customer_postal",
        "customer_email",
        digits_to_long("customer_phone").alias("customer_phone"),
        strict_date("birth_date").alias("birth_date"),
        "customer_gender",
        "membership_type",
        "status",
    )


def customer_rejects(raw: DataFrame) -> DataFrame:
    """One row per raw customer row and failing column."""
    f = raw.select("customer_id", F.explode(customer_failures(raw)).alias("f"))
    return f.select("customer_id", "f.failed_column", "f.raw_value")


class CustomerLoadRejected(Exception):
    """Raised by a strict load when some rows break the rules."""


def create_customer_tables(wh: Warehouse) -> None:
    wh.create_table("customers", schemas.CUSTOMERS)
    wh.create_table("customer_rejects", QUARANTINE)
    wh.create_table("customer_master", CUSTOMER_MASTER)


def load_customers(wh: Warehouse, raw: DataFrame, strict: bool = False) -> None:
    """Append accepted rows to ``customers`` and quarantine the failures.

    In strict mode any rejected row fails the whole load before anything is
    written, leaving the tables unchanged."""
    create_customer_tables(wh)
    rejects = customer_rejects(raw)
    if strict and not rejects.isEmpty():
        raise CustomerLoadRejected("customer rows break the load rules; see customer_load_rejects")
    wh.append("customers", typed_customers(raw), required=CUSTOMER_COLUMNS)
    wh.append("customer_rejects", rejects)
    wh.append("customer_master", raw)


def max_key(df: DataFrame, column: str) -> int:
    """The largest value of ``column`` (0 for an empty table). One number."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def number_signups(signups: DataFrame, start: int) -> DataFrame:
    """Sign-ups with ``customer_id`` from ``start + 1``, dense, in the sign-up order
    (copies of a double submission each get their own id)."""
    keyed = dense_keys(signups.select(*SIGNUP_COLUMNS), SIGNUP_ID_ORDER, key="customer_id", start=start)
    return keyed.select("customer_id", *SIGNUP_COLUMNS)


def register_signups(wh: Warehouse, signups: DataFrame) -> DataFrame:
    """Number a batch of sign-ups after the largest id issued so far and record
    them in ``customer_master``. Returns the numbered batch, as stored."""
    create_customer_tables(wh)
    start = max_key(wh.table("customer_master"), "customer_id")
    numbered = number_signups(signups, start)
    batch = fresh_name("signups")
    wh.create_table(batch, numbered.schema)
    wh.append(batch, numbered)
    stored = wh.table(batch)
    wh.append("customer_master", stored.select(*schemas.CUSTOMERS_RAW.fieldNames()))
    return stored


def add_signups_to_dimension(wh: Warehouse, numbered: DataFrame) -> None:
    """Type numbered sign-ups by the customer rules: accepted rows join the
    dimension, rejected ones are quarantined (their ids are not reused)."""
    raw = numbered.select(*CUSTOMER_COLUMNS)
    wh.append("customers", typed_customers(raw), required=CUSTOMER_COLUMNS)
    wh.append("customer_rejects", customer_rejects(raw))


# -- sales fact -------------------------------------------------------------------


def create_fact(wh: Warehouse) -> None:
    wh.create_table("dim_sales", FACT)


def append_sales(wh: Warehouse, rows: DataFrame, batch: int = 1) -> None:
    """Append sales rows to the fact with dense keys continuing after the fact's
    current maximum key. Every row is kept, copies included; a NULL sales_id
    fails the write."""
    create_fact(wh)
    start = max_key(wh.table("dim_sales"), "sales_key")
    keyed = dense_keys(rows.select(*SALES_COLUMNS), SALES_KEY_ORDER, key="sales_key", start=start)
    wh.append("dim_sales", keyed.withColumn("load_batch", F.lit(batch)), required=["sales_key", "sales_id"])


# -- jobs -------------------------------------------------------------------------


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh warehouse database in its own folder under the work root."""
    return Warehouse(spark, fresh_name(purpose), fresh_dir(spark, purpose)).create()


def customer_typed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "customer_load")
    load_customers(wh, RetailTables(spark, tables_dir).customers)
    return wh.table("customers")


def customer_load_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rejects(RetailTables(spark, tables_dir).customers)


def customer_signup_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    wh = new_warehouse(spark, "customer_signups")
    create_customer_tables(wh)
    wh.append("customer_master", t.customers)
    return register_signups(wh, t.customer_signups)


def customer_dimension_with_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    wh = new_warehouse(spark, "customer_dimension")
    load_customers(wh, t.customers)
    add_signups_to_dimension(wh, register_signups(wh, t.customer_signups))
    return wh.table("customers")


def sales_fact_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "sales_fact")
    append_sales(wh, RetailTables(spark, tables_dir).sales)
    return wh.table("dim_sales").select("sales_key", *SALES_COLUMNS)


# -- reference SQL (DuckDB) -------------------------------------------------------

_DIGITS = "regexp_full_match({c}, '\\s*[0-9]+\\s*')"
_PHONE = "try_cast(trim({c}, E' \\t\\n\\r\\f\\v') AS BIGINT)"
_DATE_OK = "regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birth_date AS DATE) IS NOT NULL"


def _accepted_sql(source: str) -> str:
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in CUSTOMER_COLUMNS)
    return f"""
SELECT customer_id, customer_name, customer_postal, customer_email,
       {_PHONE.format(c='customer_phone')} AS customer_phone, CAST(birth_date AS DATE) AS birth_date,
       customer_gender, membership_type, status
FROM {source}
WHERE {not_null} AND length(rtrim(customer_postal, ' ')) <= 15
  AND {_DIGITS.format(c='customer_phone')} AND {_PHONE.format(c='customer_phone')} IS NOT NULL AND {_DATE_OK}
"""


CUSTOMER_TYPED_LOAD_SQL = _accepted_sql("customers")


def _reject_sql(source: str) -> str:
    parts = []
    for c in CUSTOMER_COLUMNS:
        cond = f"{c} IS NULL"
        if c == "customer_postal":
            cond += " OR length(rtrim(customer_postal, ' ')) > 15"
        elif c == "customer_phone":
            cond += f" OR NOT {_DIGITS.format(c=c)} OR {_PHONE.format(c=c)} IS NULL"
        elif c == "birth_date":
            cond += f" OR NOT ({_DATE_OK})"
        parts.append(
            f"SELECT customer_id, '{c}' AS failed_column, CAST({c} AS VARCHAR) AS raw_value FROM {source} WHERE {cond}"
        )
    return " UNION ALL ".join(parts)


CUSTOMER_LOAD_REJECTS_SQL = _reject_sql("customers")

_SIGNUP_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SIGNUP_ID_ORDER)
CUSTOMER_SIGNUP_IDS_SQL = f"""
SELECT (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY {_SIGNUP_ORDER_SQL}) AS customer_id,
       {', '.join(SIGNUP_COLUMNS)}
FROM customer_signups
"""

CUSTOMER_DIMENSION_WITH_SIGNUPS_SQL = (
    CUSTOMER_TYPED_LOAD_SQL + " UNION ALL " + _accepted_sql(f"({CUSTOMER_SIGNUP_IDS_SQL})")
)

_SALES_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SALES_KEY_ORDER)
SALES_FACT_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY {_SALES_ORDER_SQL}) AS sales_key, {', '.join(SALES_COLUMNS)} FROM dim_sales
"""
