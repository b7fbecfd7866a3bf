"""Queries without reference SQL, checked by brute force on the odd tables."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockroom.plans import arrivals, estimates
from tests.conftest import tables_dir


def _feed(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def test_late_lines_match_a_scan_in_file_order(spark, data_root):
    root = tables_dir(data_root, "odd")
    got = arrivals.late_sales_report_job(spark, root).toPandas()
    feed = _feed(root, "dim_sales")
    latest, late = None, []
    for pos, when in enumerate(feed["sales_date"]):
        if pd.notna(when) and latest is not None and when < latest:
            late.append((pos, latest, (latest - when).total_seconds() / 3600))
        if pd.notna(when) and (latest is None or when > latest):
            latest = when
    assert sorted(got["arrival_row"]) == [p for p, _, _ in late]
    hours = dict((p, h) for p, _, h in late)
    assert all(abs(hours[r.arrival_row] - r.hours_late) < 1e-6 for r in got.itertuples())
    bands = {"under 1 hour": (0, 1), "1-24 hours": (1, 24), "1-7 days": (24, 168), "over 7 days": (168, math.inf)}
    assert all(bands[r.lateness][0] <= r.hours_late < bands[r.lateness][1] for r in got.itertuples())


def test_distinct_customer_estimates_within_five_percent(spark, data_root):
    root = tables_dir(data_root, "odd")
    got = estimates.approx_distinct_customers_by_month_job(spark, root).toPandas()
    feed = _feed(root, "dim_sales").dropna(subset=["sales_date", "customer_id"])
    exact = feed.groupby([feed.sales_date.dt.year, feed.sales_date.dt.month])["customer_id"].nunique()
    assert len(got) == len(exact)
    for r in got.itertuples():
        true = exact[(r.year, r.month_of_sale)]
        assert abs(r.est_customers - true) <= 0.05 * true


def test_line_value_quantiles_are_real_values_near_the_rank(spark, data_root):
    root = tables_dir(data_root, "odd")
    got = estimates.approx_line_value_quantiles_by_shop_job(spark, root).toPandas()
    sales = _feed(root, "dim_sales").dropna(subset=["quantity", "product_code"])
    prices = _feed(root, "products")[["product_code", "product_price"]]
    lines = sales.merge(prices, on="product_code")
    lines["v"] = [float(Decimal(int(q)) * p) for q, p in zip(lines.quantity, lines.product_price)]
    for r in got.itertuples():
        values = np.sort(lines[lines.shop_id.isna()].v.values if r.shop_id is None else lines[lines.shop_id == r.shop_id].v.values)
        n = len(values)
        assert n == r.lines
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert hi >= lo, "not an actual line value"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
            assert v == values[target - 1]  # the value at the exact rank


def test_top_products_meet_the_share_bounds(spark, data_root):
    root = tables_dir(data_root, "odd")
    got = estimates.approx_top_products_job(spark, root).toPandas().set_index("product_code")["est_units"]
    sales = _feed(root, "dim_sales").dropna(subset=["product_code", "quantity"])
    units = sales.groupby("product_code")["quantity"].sum()
    total = units.sum()
    assert set(units[units >= 0.01 * total].index) <= set(got.index)
    assert all(units[c] >= 0.005 * total and abs(got[c] - units[c]) <= 0.001 * total for c in got.index)


def test_lateness_ignores_the_session_time_zone(spark):
    import datetime as dt

    from stockroom import schemas

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # made-up lines around the March clock change
        rows = [(1, dt.datetime(2026, 3, 29, 3, 30), "T0", 1, 1, 1, "S"), (2, dt.datetime(2026, 3, 29, 0, 30), "T0", 1, 1, 1, "S")]
        feed = spark.createDataFrame(rows, schemas.SALES).select(
            "*", F.lit("f").alias("arrival_file"), F.monotonically_increasing_id().alias("arrival_row")
        )
        late = arrivals.late_sales(feed).collect()
        assert [(r["sales_id"], r["hours_late"]) for r in late] == [(2, 3.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_summary_adds_up_the_late_lines(spark, data_root):
    root = tables_dir(data_root, "odd")
    lines = arrivals.late_sales_report_job(spark, root).toPandas()
    summary = arrivals.late_sales_summary_job(spark, root).toPandas().set_index("lateness")
    counts = lines.groupby("lateness").size()
    assert summary["late_lines"].to_dict() == counts.to_dict()
    assert summary["units"].sum() == lines["quantity"].sum()
    dated = _feed(root, "dim_sales")["sales_date"].notna().sum()
    assert abs(summary["share_of_lines"].sum() - len(lines) / dated) < 1e-12


def _arrived(spark, rows):
    from stockroom import schemas

    feed = spark.createDataFrame([r[1:] for r in rows], schemas.SALES)
    order = spark.createDataFrame([(r[1], r[0]) for r in rows], "sales_id long, pos long")
    return feed.join(order, "sales_id").select(*feed.columns, F.lit("f").alias("arrival_file"), F.col("pos").alias("arrival_row"))


def test_late_lines_on_built_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1, 12, 0)
    h = dt.timedelta(hours=1)
    # made-up feed: (arrival position, sales_id, sales_date, code, quantity, customer, staff, shop)
    rows = [
        (0, 1, t, "A", 1, 1, 1, "S"),
        (1, 2, None, "A", 1, 1, 1, "S"),  # no date: never late, moves nothing
        (2, 3, t + 2 * h, "A", 2, 1, 1, "S"),
        (3, 4, t + 2 * h, "A", 1, 1, 1, "S"),  # same time as the latest: not late
        (4, 5, t + h, None, None, None, None, None),  # an hour behind
        (5, 6, t - 200 * h, "A", 3, 1, 1, "S"),  # over a week behind
    ]
    late = {r["sales_id"]: (r["hours_late"], r["lateness"]) for r in arrivals.late_sales(_arrived(spark, rows)).collect()}
    assert late == {5: (1.0, "1-24 hours"), 6: (202.0, "over 7 days")}


def test_estimates_on_built_rows(spark):
    import datetime as dt

    from stockroom import schemas

    d = dt.datetime(2026, 1, 5)
    # made-up sales: a hot code, a space-padded code, NULL codes and quantities, a NULL shop
    sales = [(i, d, "HOT", 5, i % 7, 1, "S1") for i in range(60)]
    sales += [(100, d, " HOT", 1, 1, 1, "S1"), (101, d, None, 9, 1, 1, None), (102, d, "LOW", None, 2, 1, None)]
    sales += [(200 + i, d, f"C{i}", 1, 3, 1, None) for i in range(40)]
    s = spark.createDataFrame(sales, schemas.SALES)
    top = {r["product_code"]: r["est_units"] for r in estimates.approx_top_products(s).collect()}
    total = 300 + 1 + 40
    assert top["HOT"] == 300.0 and all(units >= 0.005 * total for units in top.values())
    assert " HOT" not in top
    distinct = estimates.approx_distinct_customers_by_month(s).collect()
    assert [(r["year"], r["month_of_sale"], r["est_customers"]) for r in distinct] == [(2026, 1, 7.0)]  # customers 0 to 6
    from decimal import Decimal as D

    products = spark.createDataFrame(
        [("HOT", "n", "d", "c", D("2.00"), "k", 1), ("C1", "n", "d", "c", D("3.00"), "k", 1), ("LOW", "n", "d", "c", D("1.00"), "k", 1)],
        schemas.PRODUCTS,
    )
    q = {r["shop_id"]: r for r in estimates.approx_line_value_quantiles_by_shop(s, products).collect()}
    assert (q["S1"]["lines"], q["S1"]["p50"], q["S1"]["p99"]) == (60, 10.0, 10.0)
    assert (q[None]["lines"], q[None]["p50"]) == (1, 3.0)


def test_heavy_hitter_threshold_is_exact(spark):
    from stockroom.operators.sketches import heavy_hitters

    # 300 units in total: a code with exactly 3 units is at 1% and must be kept
    rows = [("EDGE", 3), ("BELOW", 2)] + [(f"X{i}", 5) for i in range(59)]
    df = spark.createDataFrame(rows, "code string, q long")
    got = {r["code"] for r in heavy_hitters(df, "code", "q", 0.01).collect()}
    assert "EDGE" in got and "BELOW" not in got
