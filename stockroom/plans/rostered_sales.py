"""What staff sell while they are on shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.duplicates import drop_exact_copies
from stockroom.operators.prefix import running_total
from stockroom.sources import RetailTables


def on_shift(shifts: DataFrame, events: DataFrame) -> DataFrame:
    """Shifts and ``events`` (staff_id, at and further columns) on one line of time per person.

    For an event, on_shift tells whether it lies within a shift, start included and end
    excluded. For a shift, which has no further columns, seconds is the time that no earlier
    shift of the person covers, so their sum counts overlaps once; it is null for events.

    What decides both is the latest end of the shifts that started before. It is a running
    maximum, so nothing is joined by ranges, and a person with very many rows is cut into
    several tasks. Shifts without person or times, or that end before they start, don't count."""
    valid = shifts.where("staff_id IS NOT NULL AND shift_end > shift_start").select(
        "staff_id", F.col("shift_start").alias("at"), F.col("shift_end").alias("_end")
    ).distinct()
    line = valid.unionByName(events.where("staff_id IS NOT NULL AND at IS NOT NULL"), allowMissingColumns=True)
    order = [F.col("at").asc(), F.col("_end").asc_nulls_last()]
    known = running_total(line, "_end", order, ["staff_id"], out="_covered", how="max", include_current=False)
    free = F.col("_end") - F.greatest("at", F.least(F.coalesce("_covered", "at"), "_end"))
    return known.withColumns(
        {
            "on_shift": F.when(F.col("_end").isNull(), F.coalesce(F.col("_covered") > F.col("at"), F.lit(False))),
            "seconds": free.cast("interval second").cast("decimal(18,6)"),
        }
    ).drop("_end", "_covered")


def staff_sales_per_hour_worked(staff: DataFrame, shifts: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales value per rostered hour of each member of staff who has any. Sales outside their
    shifts, and re-delivered copies of lines, don't count."""
    sold = drop_exact_copies(sales.where("staff_id IS NOT NULL AND sales_date IS NOT NULL"))
    lines = sold.select("staff_id", F.col("sales_date").alias("at"), "product_code", "quantity")
    line = on_shift(shifts, lines)
    # One row per person and code meets the catalogue, so a hot code is no large key.
    codes = line.where("on_shift IS NULL OR on_shift").groupBy("staff_id", "product_code").agg(
        F.sum("seconds").alias("_seconds"), F.sum("quantity").alias("_units")
    )
    prices = products.groupBy("product_code").agg(F.sum("product_price").alias("_price"))
    worked = codes.join(prices, "product_code", "left").groupBy("staff_id").agg(
        F.sum("_seconds").alias("_seconds"), F.sum(F.col("_units") * F.col("_price")).alias("_value")
    )
    hours = F.col("_seconds").cast("double") / 3600
    revenue = F.coalesce(F.col("_value").cast("double"), F.lit(0.0))
    return staff.join(worked.where("_seconds > 0"), "staff_id").select(
        "staff_id", "staff_name", "shop_id", hours.alias("hours"), revenue.alias("revenue"), (revenue / hours).alias("revenue_per_hour")
    )


def staff_sales_per_hour_worked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RetailTables(spark, tables_dir)
    return staff_sales_per_hour_worked(t.staff, t.staff_shifts, t.sales, t.products)


# -- reference SQL (DuckDB) -------------------------------------------------------

STAFF_SALES_PER_HOUR_WORKED_SQL = """
WITH v AS (SELECT DISTINCT staff_id, shift_start AS a, shift_end AS b FROM staff_shifts WHERE staff_id IS NOT NULL AND shift_end > shift_start),
g AS (SELECT *, max(b) OVER (PARTITION BY staff_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
n AS (SELECT *, sum(CASE WHEN before >= a THEN 0 ELSE 1 END) OVER (PARTITION BY staff_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS k FROM g),
i AS (SELECT staff_id, min(a) AS a, max(b) AS b FROM n GROUP BY staff_id, k),
h AS (SELECT staff_id, sum(epoch(b - a)) / 3600 AS hours FROM i GROUP BY 1),
r AS (SELECT s.staff_id, sum(quantity * product_price) AS value
      FROM (SELECT DISTINCT * FROM dim_sales) s JOIN i ON s.staff_id = i.staff_id AND sales_date >= a AND sales_date < b
      JOIN products p ON p.product_code = s.product_code GROUP BY 1)
SELECT st.staff_id, staff_name, shop_id, hours, coalesce(CAST(value AS DOUBLE), 0) AS revenue,
       coalesce(CAST(value AS DOUBLE), 0) / hours AS revenue_per_hour
FROM staff st JOIN h ON h.staff_id = st.staff_id LEFT JOIN r ON r.staff_id = st.staff_id
"""
