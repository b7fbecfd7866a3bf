"""Valuing sales lines without moving every fact row through every join.

A report on sales value joins the fact to the catalogue (for the price) and often
to customers (to keep only known customers). Done naively, every fact row is
shuffled once per join and a hot product code or the guest account lands in one
task. Instead the fact is first rolled up, with map-side partial aggregation, to
one row per join key and report key (``units`` = summed quantity, ``lines`` =
row count); the joins then see one row per key, and the dimension's multiplicity
(a code listed twice, a customer exported twice) multiplies the measures, which
is exactly what joining every matching row would give:

    sum over matches of quantity * price  ==  units * (sum of the code's prices)

All arithmetic stays decimal, so the totals are exact.

This pays where the roll-up is much smaller than the fact. Reports per customer, or
over many keys at once, join row by row instead and aggregate afterwards
(``line_measures``); adaptive execution then splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("units", "lines", "value")


def line_measures() -> list[Column]:
    """The measures of sales lines that are joined to their catalogue rows."""
    return [
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("product_price")).alias("value"),
    ]


def sales_rollup(
    sales: DataFrame, keys: Sequence[str], require: Sequence[str] = ()
) -> DataFrame:
    """Fact rows with a product code (and the ``require`` columns) rolled up to
    ``product_code`` plus ``keys``: ``units`` (sum of quantity, NULL if all NULL)
    and ``lines`` (rows, copies included)."""
    cond = F.col("product_code").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return (
        sales.where(cond)
        .groupBy("product_code", *keys)
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )


def _scale(df: DataFrame, factor: str) -> DataFrame:
    present = [m for m in MEASURES if m in df.columns]
    return df.withColumns({m: F.col(m) * F.col(factor) for m in present}).drop(factor)


def with_matches(
    rolled: DataFrame, dimension: DataFrame, key: str, attrs: Sequence[Column | str] = ()
) -> DataFrame:
    """Inner-join rolled-up lines to a dimension on ``key``, keeping ``attrs`` of
    the matched rows and multiplying the measures by the number of matching rows
    (per distinct attribute combination). Unmatched or NULL keys drop out."""
    mult = dimension.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_matches"))
    return _scale(rolled.join(mult, key), "_matches")


def with_value(
    rolled: DataFrame, products: DataFrame, attrs: Sequence[Column | str] = ()
) -> DataFrame:
    """Inner-join rolled-up lines to the catalogue on ``product_code`` and add the
    exact ``value``: units times the summed price of the matching catalogue rows.
    ``units`` and ``lines`` count once per matching catalogue row."""
    prices = products.groupBy("product_code", *attrs).agg(
        F.sum("product_price").alias("_price_sum"), F.count(F.lit(1)).alias("_listings")
    )
    if "value" in rolled.columns:
        raise ValueError("lines are already valued")
    joined = rolled.join(prices, "product_code")
    joined = joined.withColumn("_value", F.col("units") * F.col("_price_sum"))
    return _scale(joined, "_listings").withColumnRenamed("_value", "value").drop("_price_sum")


def reaggregate(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum the measures present in ``df`` up to ``keys``."""
    present = [m for m in MEASURES if m in df.columns]
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in present])
