"""Stock on hand through every delivery and sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.changes import split_deliveries
from stockroom.operators.duplicates import drop_exact_copies
from stockroom.operators.prefix import running_total
from stockroom.sources import RetailTables


def opening_stock(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every product code of the catalogue or of an accepted delivery: opening_stock, summed
    over its catalogue rows, and listings, the rows that each delivery adds its units to (a
    new code gets one)."""
    listed = products.select("product_code", F.col("product_quantity").alias("_q"), F.lit(1).alias("_listed"))
    staged = accepted.select("product_code", F.lit(0).alias("_q"), F.lit(0).alias("_listed"))
    return listed.unionByName(staged).groupBy("product_code").agg(
        F.sum("_q").alias("opening_stock"), F.greatest(F.sum("_listed"), F.lit(1)).alias("listings")
    )


def stock_movements(opening: DataFrame, accepted: DataFrame, sales: DataFrame) -> DataFrame:
    """Units delivered and sold per product code and instant (moved_at), with the code's
    opening stock. All that happens to a code at one instant is one movement."""
    delivered = accepted.select("product_code", F.col("delivered_at").alias("moved_at"), F.col("product_quantity").alias("_staged"))
    dated = sales.where("sales_date IS NOT NULL AND quantity IS NOT NULL AND product_code IS NOT NULL")
    sold = drop_exact_copies(dated).select("product_code", F.col("sales_date").alias("moved_at"), F.col("quantity").alias("_sold"))
    moves = delivered.unionByName(sold, allowMissingColumns=True).groupBy("product_code", "moved_at").agg(
        F.coalesce(F.sum("_staged"), F.lit(0)).alias("_staged"), F.coalesce(F.sum("_sold"), F.lit(0)).alias("sold")
    )
    return moves.join(opening, "product_code").select(
        "product_code", "moved_at", (F.col("_staged") * F.col("listings")).alias("delivered"), "sold", "opening_stock"
    )


def stock_levels(movements: DataFrame) -> DataFrame:
    """``movements`` with stock, the level that each leaves. A code with very many movements
    is cut into several tasks, which pass on their sums."""
    changes = movements.withColumn("_change", F.col("delivered") - F.col("sold"))
    levels = running_total(changes, "_change", [F.col("moved_at").asc()], ["product_code"], out="_moved")
    return levels.withColumn("stock", F.col("opening_stock") + F.col("_moved")).drop("_change", "_moved")


def stockout_report(products: DataFrame, new_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product code how its stock went, and when it first ran out.

    Accepted deliveries add units and sales take them off, in time order; stock may fall
    below zero, which shows sales of units that were never booked in. Re-delivered sales lines
    count once, those without date or quantity not at all. lowest_stock is the least level
    ever held and ran_out_at the time of the first movement that left nothing."""
    accepted, _ = split_deliveries(new_products)
    opening = opening_stock(products, accepted)
    levels = stock_levels(stock_movements(opening, accepted, sales))
    moved = levels.groupBy("product_code").agg(
        F.sum("delivered").alias("_delivered"), F.sum("sold").alias("_sold"), F.min("stock").alias("_least"),
        F.min(F.when(F.col("stock") <= 0, F.col("moved_at"))).alias("ran_out_at"),
    )
    delivered, sold = (F.coalesce(c, F.lit(0)) for c in ("_delivered", "_sold"))
    return opening.join(moved, "product_code", "left").select(
        "product_code", "opening_stock", delivered.alias("delivered_units"), sold.alias("sold_units"),
        (F.col("opening_stock") + delivered - sold).alias("closing_stock"),
        F.least("opening_stock", "_least").alias("lowest_stock"), "ran_out_at",
    )


def stockout_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return stockout_report(t.products, t.new_products, t.sales)


# -- reference SQL (DuckDB) -------------------------------------------------------

STOCKOUT_REPORT_SQL = """
WITH acc AS (SELECT * FROM new_products WHERE delivery_id NOT IN
             (SELECT delivery_id FROM new_products GROUP BY delivery_id, product_code HAVING count(*) > 1)),
p AS (SELECT product_code, sum(product_quantity) AS q, count(*) AS n FROM products GROUP BY 1),
codes AS (SELECT product_code FROM p UNION SELECT product_code FROM acc),
m AS (SELECT a.product_code, delivered_at AS t, product_quantity * coalesce(n, 1) AS d, 0 AS s
      FROM acc a LEFT JOIN p ON a.product_code = p.product_code
      UNION ALL
      SELECT product_code, sales_date, 0, quantity FROM (SELECT DISTINCT * FROM dim_sales)
      WHERE sales_date IS NOT NULL AND quantity IS NOT NULL),
l AS (SELECT m.product_code, t, d, s, coalesce(q, 0) + sum(d - s) OVER (PARTITION BY m.product_code ORDER BY t) AS level
      FROM m LEFT JOIN p ON m.product_code = p.product_code),
r AS (SELECT product_code, sum(d) AS d, sum(s) AS s, min(level) AS low, min(t) FILTER (WHERE level <= 0) AS t FROM l GROUP BY 1)
SELECT c.product_code, CAST(coalesce(q, 0) AS BIGINT) AS opening_stock, CAST(coalesce(d, 0) AS BIGINT) AS delivered_units,
       CAST(coalesce(s, 0) AS BIGINT) AS sold_units, CAST(coalesce(q, 0) + coalesce(d, 0) - coalesce(s, 0) AS BIGINT) AS closing_stock,
       CAST(least(coalesce(q, 0), coalesce(low, q, 0)) AS BIGINT) AS lowest_stock, r.t AS ran_out_at
FROM codes c LEFT JOIN p ON p.product_code = c.product_code LEFT JOIN r ON r.product_code = c.product_code
"""
