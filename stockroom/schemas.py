"""Declared schemas, keys, text bounds and relations of the retail warehouse.

Every feed is read with its schema declared here (never inferred). Column names
are lower-case snake case; Spark resolves names case-insensitively anyway.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SALES = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("sales_date", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("shop_id", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_price", MONEY),
        T.StructField("product_colour", T.StringType()),
        T.StructField("product_quantity", T.IntegerType()),
    ]
)

NEW_PRODUCTS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        *PRODUCTS.fields,
    ]
)

# Customer master as exported: phone and birth date are still text.
CUSTOMERS_RAW = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_postal", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# The typed customer dimension.
CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_postal", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_phone", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

CUSTOMER_SIGNUPS = T.StructType(
    [T.StructField("signup_ts", T.TimestampNTZType()), *CUSTOMERS_RAW.fields[1:]]
)

SHOPS = T.StructType(
    [
        T.StructField("shop_id", T.StringType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("shop_address", T.StringType()),
        T.StructField("shop_city", T.StringType()),
        T.StructField("shop_state", T.StringType()),
        T.StructField("shop_country", T.StringType()),
        T.StructField("shop_postcode", T.StringType()),
        T.StructField("shop_phone", T.StringType()),
    ]
)

STAFF = T.StructType(
    [
        T.StructField("staff_id", T.LongType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("staff_name", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("date_of_joining", T.DateType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("salary", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

STAFF_SHIFTS = T.StructType(
    [
        T.StructField("shift_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("shift_start", T.TimestampNTZType()),
        T.StructField("shift_end", T.TimestampNTZType()),
    ]
)

# The till receipt that each sales line was printed on.
TILL_RECEIPTS = T.StructType([T.StructField("sales_id", T.LongType()), T.StructField("receipt_id", T.LongType())])

# Feed schemas by table name, as stored in the tables folder.
FEEDS: dict[str, T.StructType] = {
    "dim_sales": SALES,
    "products": PRODUCTS,
    "new_products": NEW_PRODUCTS,
    "customers": CUSTOMERS_RAW,
    "customer_signups": CUSTOMER_SIGNUPS,
    "shops": SHOPS,
    "staff": STAFF,
    "staff_shifts": STAFF_SHIFTS,
    "till_receipts": TILL_RECEIPTS,
}

# Columns the warehouse declares NOT NULL. Every dimension and staging column is
# required; of the sales fact only its id is.
REQUIRED: dict[str, list[str]] = {
    "products": PRODUCTS.fieldNames(),
    "new_products": NEW_PRODUCTS.fieldNames(),
    "customers": CUSTOMERS_RAW.fieldNames(),
    "shops": SHOPS.fieldNames(),
    "staff": STAFF.fieldNames(),
    "dim_sales": ["sales_id"],
}

# Bounded text columns (declared VARCHAR(n)): table -> [(column, n)].
TEXT_BOUNDS: dict[str, list[tuple[str, int]]] = {
    "customers": [("customer_postal", 15)],
    "shops": [("shop_id", 20), ("shop_postcode", 15)],
    "staff": [("shop_id", 20)],
    "dim_sales": [("shop_id", 20)],
}

# Primary keys of the keyed tables.
PRIMARY_KEYS: dict[str, str] = {
    "products": "product_code",
    "customers": "customer_id",
    "shops": "shop_id",
    "staff": "staff_id",
    "dim_sales": "sales_id",
}

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONS: list[tuple[str, str, str, str]] = [
    ("staff", "shop_id", "shops", "shop_id"),
    ("dim_sales", "product_code", "products", "product_code"),
    ("dim_sales", "customer_id", "customers", "customer_id"),
    ("dim_sales", "staff_id", "staff", "staff_id"),
    ("dim_sales", "shop_id", "shops", "shop_id"),
]


def ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
