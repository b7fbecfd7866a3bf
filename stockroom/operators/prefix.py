"""Running totals and dense surrogate keys that hold up under skew.

A running total over a global order (or over the rows of one very large key)
written as a plain window puts all rows of a window partition into one task. Here
rows are range-partitioned on the (partition key, order) instead, so every task
gets a similar share even when one key holds a third of the data. Each task sums
its own rows; the totals of earlier tasks for the same key, a table with one row
per task and key, are summed by a small window and added back.

The range-partitioned rows are checkpointed first. That fixes which task each
row belongs to, so the per-task totals and the rows always agree, even if an
executor is lost and the work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import work_root

# Exact copies of one row are numbered in chunks of this many, so a row repeated
# millions of times is still numbered by many tasks.
COPY_CHUNK = 100_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in keys])


def running_total(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    out: str = "running_total",
    how: str = "sum",
    include_current: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` ('sum' or 'max') of ``value`` over every earlier
    row of its ``partition_by`` group in ``order``, and over this row too when
    ``include_current``. NULL values add nothing: a running sum starts at 0 and a
    running max is NULL until a value is seen. ``order`` must be total within a
    group, or ties are taken in an arbitrary order.

    ``partitions`` is the number of ranges the rows are cut into (default: the
    session's ``spark.sql.shuffle.partitions``); size it so that one range fits a
    task comfortably, since ranges are not split afterwards."""
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate: {how}")
    agg = F.sum if how == "sum" else F.max
    zero = F.lit(0) if how == "sum" else F.lit(None)
    work_root(df.sparkSession)
    keys = list(partition_by)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_task", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    last = Window.currentRow if include_current else -1
    within = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    local = ranged.withColumn("_local", agg(value).over(within))

    totals = ranged.groupBy("_task", *keys).agg(agg(value).alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", agg("_t").over(earlier)).drop("_t")

    joined = _null_safe_join(local, offsets, ["_task", *keys])
    if how == "sum":
        combined = F.coalesce(F.col("_local"), zero) + F.coalesce(F.col("_offset"), zero)
    else:
        combined = F.greatest(F.col("_local"), F.col("_offset"))
    return joined.withColumn(out, combined).drop("_task", "_local", "_offset")


def dense_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key: str = "key",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number every row of ``df`` from ``start + 1`` in ascending ``order_by``
    (NULLs first, the remaining columns breaking ties), with no gaps.

    The numbering depends only on the rows, not on how they are split into
    partitions: exact copies of a row take consecutive numbers. Copies are first
    collapsed map-side to one row with a count, the distinct rows get their first
    number from a skew-safe running total of counts, and the copies are then
    expanded again, in chunks so that a heavily repeated row is spread over tasks.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = running_total(distinct, "_copies", order, out="_upto", partitions=partitions)
    base = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    numbered = numbered.withColumn("_first", base + F.col("_upto") - F.col("_copies") + 1)

    small = numbered.where(F.col("_copies") <= COPY_CHUNK).select(
        *cols,
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias(key),
    )
    chunk = F.lit(COPY_CHUNK).cast("bigint")
    big = (
        numbered.where(F.col("_copies") > COPY_CHUNK)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk))),
        )
        .repartition("_first", "_chunk")
        .withColumn("_lo", F.col("_first") + F.col("_chunk") * chunk)
        .select(
            *cols,
            F.explode(
                F.sequence(F.col("_lo"), F.least(F.col("_first") + F.col("_copies") - 1, F.col("_lo") + chunk - 1))
            ).alias(key),
        )
    )
    return small.unionByName(big).select(key, *cols)
