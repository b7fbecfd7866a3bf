"""Approximate aggregates with bounded error, all partially aggregated.

* distinct counts: HyperLogLog++ (``approx_count_distinct``); a relative standard
  deviation of 1% keeps estimates well inside a few percent of the exact count.
* quantiles: exact, from counts per value and a skew-safe running count.
* heavy hitters: exact sums per item, formed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    return F.approx_count_distinct(col, rsd).cast("double")


def heavy_hitters(df: DataFrame, item: str, weight: str, share: float, out: str = "weight") -> DataFrame:
    """Items whose summed ``weight`` (whole numbers) is at least ``share`` of the total
    weight, with their exact totals. Sums are formed before the shuffle, so a frequent
    item costs no more than any other, and compared in whole numbers."""
    frac = Fraction(str(share))
    per_item = df.groupBy(item).agg(F.sum(weight).alias(out))
    total = df.agg(F.sum(weight)).scalar()
    return per_item.where(F.col(out) * F.lit(frac.denominator) >= total * F.lit(frac.numerator))


def weighted_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    weight: str,
    quantiles: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group_by`` group, each row counting
    ``weight`` times: for each q the smallest value whose running count, in
    ascending value order, reaches ceil(q * n) (an actual value of the group at
    the exact rank). Also returns ``n``.

    Rows are first summed per (group, value); the running counts use the skew-safe
    prefix operator, so one very large group is still spread over many tasks."""
    from stockroom.operators.prefix import running_total

    keys = list(group_by)
    counts = df.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    cum = running_total(counts, "_w", [F.col(value).asc()], partition_by=keys, out="_cum")
    totals = counts.groupBy(*keys).agg(F.sum("_w").alias("n"))
    cond = None
    for k in keys:
        c = cum[k].eqNullSafe(totals[k])
        cond = c if cond is None else cond & c
    j = cum.join(totals, cond).select(*[cum[k] for k in keys], cum[value], cum["_cum"], totals["n"])
    picks = []
    for q, name in zip(quantiles, names):
        frac = Fraction(str(q))
        rank = F.expr(f"(n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return j.groupBy(*keys).agg(F.max("n").alias("n"), *picks)
