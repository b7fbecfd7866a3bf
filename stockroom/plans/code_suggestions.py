"""Which catalogue code was meant by a sold code that the catalogue lacks.

Codes are compared without pairing them all. A catalogue code is cut into MOST_EDITS + 1
parts; up to MOST_EDITS edits leave one of them as it was, moved by as many characters at
most. So a sold code is only compared with those that have a part in common near its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.audits import unknown_values
from stockroom.operators.duplicates import drop_exact_copies
from stockroom.sources import RetailTables

MOST_EDITS = 2
_PARTS = MOST_EDITS + 1


def _part(code: Column, length: Column, number: int, moved: int = 0) -> Column:
    """Part ``number`` of codes of ``length`` characters, read from ``code`` ``moved`` characters
    further on, with the length and number. Null if that is not within the code."""
    start, end = (F.floor(length * k / _PARTS).cast("int") for k in (number, number + 1))
    inside = (length >= 0) & (start + moved >= 0) & (end + moved <= F.length(code))
    text = F.substring(code, start + moved + 1, end - start)
    return F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"), text.alias("text")))


def nearest_codes(codes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each of ``codes`` (code, no repeats) with a code of ``catalogue`` (code) within
    MOST_EDITS inserted, deleted or replaced characters: code, suggested_code, the nearest and
    of several the first in code-point order, and distance."""
    length = F.length("code")
    own = F.array(*[_part(F.col("code"), length, i) for i in range(_PARTS)])
    index = catalogue.distinct().select(F.col("code").alias("suggested_code"), F.explode(own).alias("part"))
    reach = range(-MOST_EDITS, MOST_EDITS + 1)
    near = F.array_compact(F.array(*[_part(F.col("code"), length + d, i, m) for d in reach for i in range(_PARTS) for m in reach]))
    probes = codes.select("code", F.explode(F.array_distinct(near)).alias("part"))
    # Several parts of each catalogue code: too many to send them all to every machine.
    found = probes.join(index.hint("merge"), "part").withColumn("distance", F.levenshtein("code", "suggested_code", MOST_EDITS))
    best = found.where("distance >= 0").groupBy("code").agg(F.min(F.struct("distance", "suggested_code")).alias("_best"))
    return best.select("code", "_best.suggested_code", "_best.distance")


def orphan_code_suggestions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product code that the catalogue lacks: product_code, sale_lines (re-delivered
    copies count once), suggested_code and distance, both null if no code is near."""
    listed = products.select("product_code").where("product_code IS NOT NULL").distinct()
    orphans = drop_exact_copies(sales.join(unknown_values(sales, "product_code", listed), "product_code", "left_semi"))
    lines = orphans.groupBy("product_code").agg(F.count(F.lit(1)).alias("sale_lines"))
    near = nearest_codes(lines.select(F.col("product_code").alias("code")), listed.toDF("code")).withColumnRenamed("code", "product_code")
    return lines.join(near, "product_code", "left").select("product_code", "sale_lines", "suggested_code", "distance")


def orphan_code_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return orphan_code_suggestions(t.sales, t.products)


# -- reference SQL (DuckDB) -------------------------------------------------------

ORPHAN_CODE_SUGGESTIONS_SQL = """
WITH o AS (SELECT product_code, count(*) AS sale_lines FROM (SELECT DISTINCT * FROM dim_sales)
           WHERE product_code NOT IN (SELECT product_code FROM products) GROUP BY 1),
n AS (SELECT o.product_code, min({'d': levenshtein(o.product_code, p.product_code), 'c': p.product_code}) AS best
      FROM o JOIN products p ON levenshtein(o.product_code, p.product_code) <= 2 GROUP BY 1)
SELECT o.product_code, sale_lines, best.c AS suggested_code, CAST(best.d AS INTEGER) AS distance
FROM o LEFT JOIN n ON n.product_code = o.product_code
"""
