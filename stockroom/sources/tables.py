"""Reading the retail feeds.

Each feed is one Parquet table (``<tables_dir>/<name>.parquet``) read with its
declared schema, so no schema is inferred and a type drift in a feed fails the
read instead of silently changing a report. Reads are lazy: filters and column
selections of the reports reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockroom import schemas


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``tables_dir`` with its declared schema."""
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class RetailTables:
    """The feeds of one tables folder, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return f"{self.tables_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def sales(self) -> DataFrame:
        return self.feed("dim_sales")

    @cached_property
    def products(self) -> DataFrame:
        return self.feed("products")

    @cached_property
    def new_products(self) -> DataFrame:
        return self.feed("new_products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.feed("customers")

    @cached_property
    def customer_signups(self) -> DataFrame:
        return self.feed("customer_signups")

    @cached_property
    def shops(self) -> DataFrame:
        return self.feed("shops")

    @cached_property
    def staff(self) -> DataFrame:
        return self.feed("staff")

    @cached_property
    def staff_shifts(self) -> DataFrame:
        return self.feed("staff_shifts")

    @cached_property
    def till_receipts(self) -> DataFrame:
        return self.feed("till_receipts")
