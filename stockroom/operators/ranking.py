"""Top-k per group without a single task per group.

A plain ``row_number`` window over a group puts the whole group in one task. When
a group (one month, say) holds millions of candidate rows, the group is first cut
into shards by a hash of the row's item key; each shard keeps only its own top k,
and the group's top k is then picked from at most ``shards * k`` candidates. The
result is exact because the top k of a group is contained in the union of its
shards' top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column],
    k: int,
    item: Sequence[str],
    rank_col: str = "rank",
    shards: int = 32,
) -> DataFrame:
    """Rows numbered 1..k within each ``group_by`` group in ``order`` (which must
    be total, e.g. ending in the item key), as ``rank_col``."""
    shard = F.pmod(F.xxhash64(*item), F.lit(shards))
    first = Window.partitionBy(*group_by, "_shard").orderBy(*order)
    candidates = (
        df.withColumn("_shard", shard)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_shard", "_r")
    )
    final = Window.partitionBy(*group_by).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def rank_within(
    df: DataFrame, partition_by: Sequence[str], value: str, rank_col: str = "rank"
) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending within ``partition_by``: 1 plus the
    number of rows of the group with a strictly greater value (ties share a rank).

    Rows are counted per (group, value), and a skew-safe running total of those
    counts in descending value order gives each value its rank, so a group holding
    a large share of the rows is still ranked by many tasks."""
    from stockroom.operators.prefix import running_total

    keys = [*partition_by, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_total(counts, "_n", [F.col(value).desc()], partition_by=list(partition_by), out="_upto")
    ranks = upto.select(*keys, (F.col("_upto") - F.col("_n") + 1).cast("int").alias(rank_col))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(ranks[k])
        cond = c if cond is None else cond & c
    return df.join(ranks, cond).select(*[df[c] for c in df.columns], ranks[rank_col])
