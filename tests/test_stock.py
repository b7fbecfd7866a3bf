"""Stock levels, rostered sales and forecasts against plain evaluations of made-up rows."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans import forecasts, rostered_sales, stock

T0 = dt.datetime(2026, 3, 28, 9)  # the clocks of some time zones change in the days after


def sale(i, at, code="a", n=1, staff=None, shop="S1"):
    return (i, at, code, n, None, staff, shop)


def test_stock_by_hand(spark):
    products = [("a", "n", "d", "c", Decimal(2), "red", 5), ("a", "n", "d", "c", Decimal(3), "red", 1), ("b", "n", "d", "c", Decimal(1), "red", 0)]
    hour = [T0 + dt.timedelta(hours=i) for i in range(9)]
    staged = [(1, hour[2], "a", 4), (1, hour[2], "new", 3), (2, hour[3], "a", 9), (2, hour[3], "a", 9), (3, hour[5], "new", 1)]
    deliveries = [(i, at, code, "n", "d", "c", Decimal(1), "red", n) for i, at, code, n in staged]
    sales = [sale(1, hour[1], "a", 6), sale(1, hour[1], "a", 6), sale(2, hour[2], "a", 9), sale(3, None, "a", 50), sale(4, hour[0], "a", None)]
    sales += [sale(5, hour[4], "new", 5), sale(6, hour[6], "unknown", 5), sale(7, hour[7], None, 5)]
    got = stock.stockout_report(
        spark.createDataFrame(products, schemas.PRODUCTS), spark.createDataFrame(deliveries, schemas.NEW_PRODUCTS), spark.createDataFrame(sales, schemas.SALES)
    )
    # Delivery 2 stages a code twice and is refused; "a" is listed twice, so it gains 2 x 4.
    assert sorted(map(tuple, got.collect())) == [
        ("a", 6, 8, 15, -1, -1, hour[1]), ("b", 0, 0, 0, 0, 0, None), ("new", 0, 4, 5, -1, -2, hour[4]),
    ]


def test_a_hot_code_is_cut_into_several_tasks(spark):
    rng = random.Random(4)
    moves = [("hot", T0 + dt.timedelta(minutes=i), rng.choice([0, 0, 3]), rng.randrange(3), 20) for i in range(4000)]
    schema = "product_code string, moved_at timestamp_ntz, delivered long, sold long, opening_stock long"
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        levels = stock.stock_levels(spark.createDataFrame(moves, schema))
        assert levels.groupBy(F.spark_partition_id()).count().count() >= 4
    finally:
        spark.conf.unset(merging)
    level, want = 20, {}
    for _, at, delivered, sold, _ in moves:
        level += delivered - sold
        want[at] = level
    assert {r.moved_at: r.stock for r in levels.collect()} == want


def test_rostered_time_and_sales(spark):
    rng = random.Random(7)
    half = dt.timedelta(minutes=30)
    shifts, sales = [], []
    for i in range(300):
        start = T0 + half * rng.randrange(300)
        shifts.append((i, rng.choice([1, 2, 3, 3, 3, None]), start, rng.choice([start + half * rng.randrange(-2, 20), None] + [start + half * 9] * 3)))
    shifts += shifts[:20]  # copies, and two shifts that touch
    shifts += [(900, 4, T0, T0 + half), (901, 4, T0 + half, T0 + 2 * half), (902, 5, T0, T0), (903, 99, T0, T0 + half)]
    for i in range(600):
        sales.append(sale(i, T0 + half * rng.randrange(310), rng.choice(["a", "b", "zz", None]), rng.choice([1, 2, None]), rng.choice([1, 2, 3, None])))
    sales += [sale(700, T0, "a", 1, 4), sale(701, T0 + half, "a", 1, 4), sale(702, T0 + 2 * half, "a", 1, 4), sale(702, T0 + 2 * half, "a", 1, 4)]
    products = [(c, "n", "d", "c", Decimal(p), "red", 5) for c, p in [("a", "1.10"), ("a", "2.00"), ("b", "0.35")]]
    staff = [(i, "S1", f"name {i}", "e", "F", None, None, "t", Decimal(1), "Active") for i in (1, 2, 3, 4, 5, 6)]
    got = rostered_sales.staff_sales_per_hour_worked(
        spark.createDataFrame(staff, schemas.STAFF), spark.createDataFrame(shifts, schemas.STAFF_SHIFTS),
        spark.createDataFrame(sales, schemas.SALES), spark.createDataFrame(products, schemas.PRODUCTS),
    )

    slots = defaultdict(set)  # half hours within a shift
    for _, person, a, b in shifts:
        if person and b and b > a:
            slots[person] |= {a + half * k for k in range((b - a) // half)}
    price = {"a": 3.10, "b": 0.35}
    want = {}
    for person in (1, 2, 3, 4):
        value = sum((n or 0) * price.get(c, 0) for _, at, c, n, _, who, _ in set(sales) if who == person and at in slots[person])
        want[person] = (len(slots[person]) / 2, value, value / len(slots[person]) * 2)
    rows = {r.staff_id: (r.hours, r.revenue, r.revenue_per_hour) for r in got.collect()}
    assert set(rows) == set(want)
    assert all(math.isclose(a, b, abs_tol=1e-9) for i in want for a, b in zip(rows[i], want[i]))


def squared_errors(rows, daily, start):
    """Of the forecasts, and of each shop's mean over the 28 days before."""
    ours = plain = 0.0
    for r in rows:
        if r.actual_units is not None:
            mean = sum(daily.get((r.shop_id, start - dt.timedelta(days=i)), 0) for i in range(1, 29)) / 28
            ours += (r.forecast_units - r.actual_units) ** 2
            plain += (mean - r.actual_units) ** 2
    return ours, plain


def test_forecast_beats_the_recent_mean(spark, data_root):
    for name in ("sf0.001", "sf0.01", "sf0.1"):
        sales = spark.read.parquet(os.path.join(data_root, name, "dim_sales.parquet"))
        rows = forecasts.shop_sales_forecast(sales).collect()
        daily = {(r.shop_id, r.sale_day): r.units for r in forecasts.daily_units(sales).collect()}
        latest = max(day for _, day in daily)
        assert {r.sale_day for r in rows} == {latest + dt.timedelta(days=i) for i in range(-27, 29)}
        assert all(r.forecast_units >= 0 and (r.actual_units is None) == (r.sale_day > latest) for r in rows)
        assert all(r.actual_units == daily.get((r.shop_id, r.sale_day), 0) for r in rows if r.sale_day <= latest)
        ours, plain = squared_errors(rows, daily, latest - dt.timedelta(days=27))
        assert ours <= 1.02 * plain, name


def test_forecast_cannot_see_its_test_period(spark):
    rng = random.Random(2)
    day = dt.datetime(2024, 1, 1, 12)
    sales = [sale(i, day + dt.timedelta(days=rng.randrange(800)), "a", rng.randrange(6), None, rng.choice(["S1", "S2", "S2"])) for i in range(5000)]
    last = sale(9999, day + dt.timedelta(days=800), "a", 1)
    late = day + dt.timedelta(days=773)
    changed = [s if s[1] < late else (*s[:3], 50, *s[4:]) for s in sales if s[1] < late or s[0] % 2]

    def tested(rows):
        got = forecasts.shop_sales_forecast(spark.createDataFrame([*rows, last], schemas.SALES)).where("actual_units IS NOT NULL")
        return {(r.shop_id, r.sale_day): r.forecast_units for r in got.collect()}

    assert tested(sales) == tested(changed) and len(tested(sales)) == 56


def test_forecast_of_little(spark):
    def run(rows):
        return forecasts.shop_sales_forecast(spark.createDataFrame(rows, schemas.SALES)).collect()

    assert run([]) == [] and run([sale(1, T0)]) == [] and run([sale(1, None)]) == []
    old = run([sale(1, T0), sale(2, T0 + dt.timedelta(days=60)), sale(3, T0, shop=None)])
    assert len(old) == 56 and all(r.forecast_units >= 0 for r in old)
