"""Connected components of a graph given as links.

Alternates two steps until nothing changes: every node passes its least neighbour
on to its greater neighbours, then to its smaller ones. Links only ever move towards
the least node of their component, and the number of rounds grows with the logarithm
of the graph, not with the length of its chains. No node's links are gathered in one
task: least neighbours are aggregated before the shuffle, and the join that hands
them out starts from checkpoints on both sides, so that Spark can split a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import work_root


def _passed_on(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each link (x, y) as (y, least node next to x)."""
    return links.join(least, "x").select("y", "least")


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (two columns of whole numbers): id and component, the
    least node that it reaches. Repeated links, loops and links with a null are fine and
    add nothing; a node that only links to itself is left out."""
    work_root(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    # (x, y) with x > y throughout
    found = links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where("x > y").distinct().checkpoint()
    before, now = None, _digest(found)
    while now != before and now[0]:
        both = found.union(found.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least")).checkpoint()
        greater = _passed_on(both.where("y > x"), least).toDF("x", "y").distinct().checkpoint()
        least = greater.groupBy("x").agg(F.min("y").alias("least")).checkpoint()
        smaller = _passed_on(greater, least).where("y > least").union(least)
        found = smaller.toDF("x", "y").distinct().checkpoint()
        before, now = now, _digest(found)
    roots = found.select(F.col("y").alias("id"), F.col("y").alias("component")).distinct()
    return found.toDF("id", "component").union(roots)
