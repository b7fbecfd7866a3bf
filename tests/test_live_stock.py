"""Live stock levels, cohorts and baskets over feeds made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockroom import schemas
from stockroom.plans.baskets import basket_size_by_shop_month
from stockroom.plans.cohorts import customer_cohort_retention
from stockroom.plans.loads import new_warehouse
from stockroom.plans.stock import stockout_report
from stockroom.streaming import stock as live

T0 = dt.datetime(2026, 3, 1, 9)


def sale(i, code, n, at=T0):
    return (i, at, code, n, 1, 1, "S1")


def line(delivery, code, n):
    return (delivery, T0, code, "n", "d", "c", Decimal(1), "red", n)


# What arrives before each run: sales and delivery lines. Delivery 2 stages "a" twice, which
# shows only in the second of its files; sale 1 is delivered again in the last.
ARRIVALS = [
    ([sale(1, "a", 15), sale(2, "a", None), sale(3, None, 4)], [line(2, "a", 100), line(2, "b", 100)]),
    ([sale(4, "new", 3)], [line(2, "a", 100)]),
    ([], [line(3, "a", 20), line(3, "new", 50)]),
    ([sale(1, "a", 15), sale(5, "a", 19), sale(6, "a", 1, None)], []),
]
CATALOGUE = [("a", "n", "d", "c", Decimal(1), "red", 10), ("a", "n", "d", "c", Decimal(2), "red", 10), ("b", "n", "d", "c", Decimal(1), "red", 9)]


def write(spark, folder, name, rows, schema):
    if rows:
        table = spark.createDataFrame(rows, schema).toArrow()
        times = [pa.field(f.name, pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f for f in table.schema]
        pq.write_table(table.cast(pa.schema(times)), os.path.join(folder, name))


def alerts(wh):
    return sorted(r.product_code for r in wh.table(live.ALERTS).collect())


@pytest.mark.parametrize("stops", [False, True])
def test_levels_and_alerts_survive_restarts(spark, monkeypatch, stops):
    feed, wh = tempfile.mkdtemp(prefix="feed-"), new_warehouse(spark, "live_stock_test")
    products = spark.createDataFrame(CATALOGUE, schemas.PRODUCTS)
    write(spark, feed, "dim_sales-none.parquet", [sale(0, "unknown", 1)], schemas.SALES)
    run = lambda: live.stock_stream(spark, feed, products, wh, f"{wh.location}/cp", files_per_batch=1).awaitTermination()
    seen = []
    for n, (sales, lines) in enumerate(ARRIVALS):
        write(spark, feed, f"dim_sales-{n}.parquet", sales, schemas.SALES)
        write(spark, feed, f"new_products-{n}.parquet", lines, schemas.NEW_PRODUCTS)
        if stops:  # after the totals are merged and before the batch counts as done
            raised, calls = live.raise_alerts, []

            def stopped(*args):
                calls.append(raised(*args))
                if len(calls) == 2:
                    raise RuntimeError("stopped")

            monkeypatch.setattr(live, "raise_alerts", stopped)
            with pytest.raises(Exception, match="stopped"):
                run()
            monkeypatch.setattr(live, "raise_alerts", raised)
        run()
        seen.append(alerts(wh))
    levels = {r.product_code: (r.stock_on_hand, r.low_stock) for r in live.stock_on_hand(products, wh.table(live.TOTALS)).collect()}
    # "a" is listed twice: 20 + 2 * 20 - 15 - 19. It was low before its delivery, too.
    assert levels == {"a": (26, False), "b": (9, True), "new": (47, False)}
    every = [[r for part in ARRIVALS for r in part[i]] for i in (0, 1)]
    report = stockout_report(products, spark.createDataFrame(every[1], schemas.NEW_PRODUCTS), spark.createDataFrame(every[0], schemas.SALES))
    assert {r.product_code: r.closing_stock for r in report.collect()} == {code: stock for code, (stock, _) in levels.items()}
    assert seen[1] == seen[-1] == ["a", "b"]  # one each, also after the stock came back


def test_cohorts_by_hand(spark):
    month = lambda m: dt.datetime(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 28)
    bought = [(1, 12), (1, 12), (1, 13), (1, 15), (2, 12), (3, 13), (None, 11)]
    sales = [(i, month(m), "a", 1, customer, 1, "S1") for i, (customer, m) in enumerate(bought)] + [(9, None, "a", 1, 4, 1, "S1")]
    got = customer_cohort_retention(spark.createDataFrame(sales, schemas.SALES))
    assert sorted(map(tuple, got.collect())) == [
        (2025, 12, 0, 2, 2, 1.0), (2025, 12, 1, 2, 1, 0.5), (2025, 12, 3, 2, 1, 0.5), (2026, 1, 0, 1, 1, 1.0),
    ]


def test_baskets_by_hand(spark):
    april = T0 + dt.timedelta(days=31)
    sales = [sale(1, "a", 2), sale(1, "a", 2), sale(2, "gone", 3), sale(3, "b", None), sale(4, "b", 1), sale(5, "b", 1, april), sale(6, "b", 1, None)]
    receipts = [(1, 7), (1, 7), (2, 7), (3, 8), (4, None), (5, 9), (6, 7), (99, 7)]
    got = basket_size_by_shop_month(
        spark.createDataFrame(sales, schemas.SALES), spark.createDataFrame(receipts, schemas.TILL_RECEIPTS), spark.createDataFrame(CATALOGUE, schemas.PRODUCTS)
    )
    # "a" is listed at 1 and at 2 pounds; receipt 7 holds sales 1 and 2, receipt 8 sale 3.
    assert sorted(map(tuple, got.collect())) == [("S1", 2026, 3, 2, 1.5, 2.5, 3.0), ("S1", 2026, 4, 1, 1.0, 1.0, 1.0)]
