"""Data-quality audits standing in for constraints Parquet tables do not enforce.

* ``null_counts``    -- NOT NULL: NULLs per required column.
* ``over_length``    -- VARCHAR(n): values longer than their bound.
* ``duplicate_keys`` -- PRIMARY KEY: key values held by several rows, and NULL keys.
* ``orphans``        -- FOREIGN KEY: child rows whose value matches no parent key.
* ``unknown_values`` -- the distinct values of such rows, for joins with the child rows.

Each audit but the last is a lazy DataFrame with a fixed schema; audits of several
tables are unioned into one report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import stored_length
from stockroom.session import fresh_dir


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_rows (0 if none).
    One scan computes every column's count."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def over_length(
    df: DataFrame, table: str, bounds: Sequence[tuple[str, int]], record_key: str
) -> DataFrame:
    """One row per row and bounded column whose value, without trailing spaces,
    is longer than the bound: table_name, column_name, record_key, value, length."""
    parts = []
    for column, bound in bounds:
        length = stored_length(column)
        parts.append(
            df.where(length > bound).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(record_key).cast("string").alias("record_key"),
                F.col(column).alias("value"),
                length.cast("int").alias("length"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, plus one row for NULL keys:
    table_name, key_value (text; NULL for the NULL-key row), rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows"
    )


def orphans(
    child: DataFrame,
    child_table: str,
    child_col: str,
    child_key: str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Child rows whose non-NULL ``child_col`` equals no parent key exactly:
    relation ('table.column'), child_key (the child's key as text), value.

    A plain anti join of the two tables: adaptive execution broadcasts a small parent
    and otherwise splits the partition of a value that very many child rows hold."""
    keys = parent.select(F.col(parent_col).alias("_value"))
    rows = child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_value"), "left_anti")
    return rows.select(
        F.lit(f"{child_table}.{child_col}").alias("relation"),
        F.col(child_key).cast("string").alias("child_key"),
        F.col(child_col).cast("string").alias("value"),
    )


def unknown_values(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The distinct non-NULL values of ``column`` in ``child`` that equal none in ``parent``.

    Child rows collapse to their values before any shuffle, so hot values cost no more than
    others; Spark would move an anti join down to the single rows. The values are stored, so
    that Spark knows how few they are and can hand them to the child rows where these lie."""
    sides = [df.where(F.col(column).isNotNull()).select(column, F.lit(known).alias("_known")) for df, known in ((child, False), (parent, True))]
    unknown = sides[0].unionByName(sides[1]).groupBy(column).agg(F.bool_or("_known").alias("_known")).where("NOT _known").select(column)
    path = fresh_dir(child.sparkSession, f"unknown-{column}")
    unknown.write.parquet(path)
    return child.sparkSession.read.schema(unknown.schema).parquet(path)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
