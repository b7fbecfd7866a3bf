"""Exact duplicate rows: re-delivered copies of whole rows.

Rows are duplicates when every column is equal, NULLs counting as equal. Both
operators are aggregations, so copies collapse map-side before any shuffle, even
when one row is repeated a very large number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row that occurs twice or more, with its count."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where(F.col(count_col) > 1)


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row."""
    return df.dropDuplicates()
