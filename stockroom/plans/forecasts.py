"""Daily units per shop for the coming weeks, with a test on the latest ones.

A forecast is a shop's recent daily mean, times two factors of the whole chain: that of the
weekday, and that of the season, from how the same weeks went a year before. Everything is
fitted from sums per shop and day, so the sales are read once, however many shops there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.duplicates import drop_exact_copies
from stockroom.session import work_root
from stockroom.sources import RetailTables

HORIZON_DAYS = 28
LEVEL_DAYS = 28  # a shop's mean is taken over
WEEKDAY_DAYS = 56  # the weekdays' factors are taken over
YEAR_DAYS = 364  # whole weeks, so that weekdays meet
SEASON_DAYS = 3  # to either side of a day, over which last year's season is smoothed
# Factors rest on at least so many units that went as usual; small chains vary by chance.
USUAL_UNITS = 200.0


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per shop and day, for days with sales. Re-delivered lines count once."""
    known = drop_exact_copies(sales.where("shop_id IS NOT NULL AND sales_date IS NOT NULL"))
    return known.groupBy("shop_id", F.to_date("sales_date").alias("sale_day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _chain_factors(before: DataFrame, start: dt.date, days: int) -> dict[dt.date, float]:
    """How the chain's units on each of ``days`` days from ``start`` compare with its level in
    the weeks before, by weekday and season. ``before`` has earlier days only; the result and
    all that is collected for it have a row per calendar day of the last 14 months."""
    since = start - dt.timedelta(days=YEAR_DAYS + LEVEL_DAYS)
    first = before.agg(F.min("sale_day")).first()[0]
    rows = before.where(F.col("sale_day") >= F.lit(since)).groupBy("sale_day").agg(F.sum("units").alias("units")).collect()
    units = {r.sale_day: float(r.units) for r in rows}

    def total(of: list[dt.date]) -> float:
        return sum(units.get(d, 0.0) for d in of)

    def span(last: dt.date, n: int) -> list[dt.date]:
        return [last - dt.timedelta(days=i) for i in range(n)]

    def factor(of: list[dt.date], level: float) -> float:
        """How the days ``of`` compare with a daily ``level``."""
        return max(0.0, total(of) + USUAL_UNITS) / (level * len(of) + USUAL_UNITS) if level > 0 else 1.0

    recent = [d for d in span(start - dt.timedelta(days=1), WEEKDAY_DAYS) if first and d >= first]
    level = total(recent) / max(1, len(recent))
    weekday = [factor([d for d in recent if d.weekday() == w], level) for w in range(7)]
    year = dt.timedelta(days=YEAR_DAYS)
    last_year = total(span(start - year - dt.timedelta(days=1), LEVEL_DAYS)) / LEVEL_DAYS if first and first <= since else 0.0
    out = {}
    for day in (start + dt.timedelta(days=i) for i in range(days)):
        # Days from ``start`` on aren't known yet; a very long horizon has no season there.
        around = [d for d in span(day - year + dt.timedelta(days=SEASON_DAYS), 2 * SEASON_DAYS + 1) if d < start]
        out[day] = weekday[day.weekday()] * factor(around, last_year)
    return out


def forecast(daily: DataFrame, shops: DataFrame, start: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """shop_id, sale_day and forecast_units of ``shops`` (shop_id) for ``days`` days from
    ``start`` on, from the rows of ``daily`` before ``start`` alone."""
    before = daily.where(F.col("sale_day") < F.lit(start))
    factors = _chain_factors(before, start, days)
    calendar = F.array(*[F.struct(F.lit(d).alias("sale_day"), F.lit(f).alias("factor")) for d, f in factors.items()])
    recent = before.where(F.col("sale_day") >= F.lit(start - dt.timedelta(days=LEVEL_DAYS)))
    levels = recent.groupBy("shop_id").agg((F.sum("units") / F.lit(float(LEVEL_DAYS))).alias("level"))
    level = F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0))
    return shops.join(levels, "shop_id", "left").select("shop_id", level.alias("level"), F.explode(calendar).alias("c")).select(
        "shop_id", "c.sale_day", (F.col("level") * F.col("c.factor")).alias("forecast_units")
    )


def shop_sales_forecast(sales: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts of each shop's daily units for the ``days`` days up to the latest sale day,
    beside what was sold, and for as many days after it, where actual_units is null.

    The first half is a fair test: it is made from earlier sales only. Shops that first sold
    within it are left out. Without any dated sales the result is empty."""
    work_root(sales.sparkSession)
    daily = daily_units(sales).checkpoint()
    latest = daily.agg(F.max("sale_day")).first()[0] or dt.date(1970, 1, 1)
    tested, future = latest - dt.timedelta(days=days - 1), latest + dt.timedelta(days=1)
    shops = daily.where(F.col("sale_day") < F.lit(tested)).select("shop_id").distinct()
    actual = forecast(daily, shops, tested, days).join(daily, ["shop_id", "sale_day"], "left")
    none = F.lit(None).cast("long")
    return actual.select("shop_id", "sale_day", F.coalesce("units", F.lit(0)).alias("actual_units"), "forecast_units").unionByName(
        forecast(daily, shops, future, days).select("shop_id", "sale_day", none.alias("actual_units"), "forecast_units")
    )


def shop_sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_sales_forecast(RetailTables(spark, tables_dir).sales)
