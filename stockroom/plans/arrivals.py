"""Late-arriving sales lines.

The sales feed is stored in arrival order: files in name order, rows in file
order (Parquet's ``_metadata.row_index``). A line is *late* when some line with a
later sale time had already arrived before it. Each late line is reported with the
latest sale time seen before it, how many hours behind that it is, and a band.

The latest-time-so-far is a running maximum over the whole feed, computed with the
skew-safe prefix operator, so no single task holds the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators.prefix import running_total

# Lateness bands, by hours behind the latest sale time already seen.
LATENESS_BANDS = [("under 1 hour", 1), ("1-24 hours", 24), ("1-7 days", 168)]
LONGEST_BAND = "over 7 days"


def with_arrival(sales_with_metadata: DataFrame) -> DataFrame:
    """Feed rows with ``arrival_file`` and ``arrival_row`` from the scan metadata."""
    return sales_with_metadata.select(
        *schemas.SALES.fieldNames(),
        F.col("_metadata.file_name").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def late_sales(arrived: DataFrame) -> DataFrame:
    """Late lines of a feed with arrival positions (see ``with_arrival``)."""
    seen = running_total(
        arrived.select("sales_id", "sales_date", "quantity", "arrival_file", "arrival_row"),
        "sales_date",
        [F.col("arrival_file").asc(), F.col("arrival_row").asc()],
        out="latest_seen_before",
        how="max",
        include_current=False,
    )
    late = seen.where(F.col("sales_date") < F.col("latest_seen_before"))
    # Wall-clock difference of two zone-less times; no session time zone applies.
    hours = F.timestamp_diff("MICROSECOND", F.col("sales_date"), F.col("latest_seen_before")) / 3.6e9
    band = None
    for label, limit in LATENESS_BANDS:
        band = F.when(hours < limit, label) if band is None else band.when(hours < limit, label)
    band = band.otherwise(LONGEST_BAND)
    return late.select(
        "sales_id",
        "sales_date",
        "quantity",
        "arrival_file",
        "arrival_row",
        "latest_seen_before",
        hours.alias("hours_late"),
        band.alias("lateness"),
    )


def late_sales_summary(late: DataFrame, sales: DataFrame) -> DataFrame:
    """Late lines (see ``late_sales``) per lateness band: lines, units, average and
    greatest hours late, and the band's share of all dated lines of ``sales``."""
    dated = sales.where(F.col("sales_date").isNotNull()).count()
    per_band = late.groupBy("lateness").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg("hours_late").alias("avg_hours_late"),
        F.max("hours_late").alias("max_hours_late"),
    )
    return per_band.withColumn("share_of_lines", F.col("late_lines") / F.lit(max(dated, 1)))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SALES).parquet(f"{tables_dir.rstrip('/')}/dim_sales.parquet")


def late_sales_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return late_sales_summary(late_sales(with_arrival(feed)), feed)


def late_sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales(with_arrival(_feed(spark, tables_dir)))
