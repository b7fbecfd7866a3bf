"""Reports on small invented tables whose answers are worked out by hand.

All names, codes, postcodes, emails and phone numbers here are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockroom import schemas
from stockroom.plans import breakdowns, dimensions, monthly, quality, sales_view
from stockroom.plans.loads import (
    CustomerLoadRejected,
    append_sales,
    load_customers,
    new_warehouse,
)
from stockroom.plans.warehouse_load import load_warehouse

P1, P2 = Decimal("24.99"), Decimal("29.99")


def products(spark, extra=()):
    rows = [(f"T{i}", "Widget", f"Widget {i}", "Kit", P1 if i < 3 else P2, "Grey", 100) for i in range(7)]
    return spark.createDataFrame(rows + list(extra), schemas.PRODUCTS)


def customers(spark, extra=()):
    rows = [
        (1, "Ann Example", "ZZ1 1ZZ", "ann@example.test", "07000000001", "1990-01-01", "Female", "Premium", "Active"),
        (2, "Bob Example", "ZZ1 2ZZ", "bob@example.test", "07000000002", "1993-01-01", "Male", "Standard", "Active"),
        (3, "Cy Example", "ZZ1 3ZZ", "cy@example.test", "07000000003", "1993-01-01", "Male", "Standard", "Active"),
    ]
    return spark.createDataFrame(rows + list(extra), schemas.CUSTOMERS_RAW)


def sales(spark, lines):
    rows = [(i + 1, ts, code, q, cust, 1, "SHP001") for i, (ts, code, q, cust) in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.SALES)


def ts(y, m, d=5):
    return dt.datetime(y, m, d, 10, 0)


def test_monthly_sales_and_growth_by_hand(spark):
    s = sales(
        spark,
        [(ts(2026, 1), "T0", 27, 1), (ts(2026, 1), "T3", 16, 2), (ts(2026, 2), "T1", 16, 3), (ts(2026, 2), "T4", 21, 1),
         (ts(2026, 3), "T2", 1, 2)],
    )
    m = monthly.monthly_sales(s, products(spark), customers(spark))
    g = {r["month"]: r for r in monthly.monthly_growth(m).collect()}
    assert g["Jan"]["total_sales"] == 1154.57 and g["Jan"]["month_growth"] is None
    assert g["Feb"]["total_sales"] == 1029.63
    assert g["Feb"]["month_growth"] == pytest.approx(-125 / 1154.57, rel=1e-12)
    assert g["Mar"]["month_growth"] == pytest.approx(-1005 / 1029.63, rel=1e-12)
    latest = monthly.latest_month(monthly.monthly_growth(m)).collect()
    literal = monthly.latest_month_independent_max(monthly.monthly_growth(m)).collect()
    assert [r["month"] for r in latest] == ["Mar"] and [r["month"] for r in literal] == ["Mar"]


def test_latest_month_across_a_year_end(spark):
    s = sales(spark, [(ts(2025, 12), "T0", 1, 1), (ts(2026, 1), "T0", 2, 1)])
    g = monthly.monthly_growth(monthly.monthly_sales(s, products(spark), customers(spark)))
    assert [(r["year"], r["month"]) for r in monthly.latest_month(g).collect()] == [(2026, "Jan")]
    assert monthly.latest_month_independent_max(g).count() == 0


def test_growth_rounds_the_difference_only(spark):
    p = products(spark, [("H", "Hundred", "h", "Kit", Decimal("100.00"), "Grey", 1), ("Q", "Forty", "q", "Kit", Decimal("100.40"), "Grey", 1)])
    s = sales(spark, [(ts(2026, 1), "H", 1, 1), (ts(2026, 2), "Q", 1, 1)])
    m = monthly.monthly_sales(s, p, customers(spark))
    rounded = {r["month"]: r["month_growth"] for r in monthly.monthly_growth(m).collect()}
    unrounded = {r["month"]: r["month_growth"] for r in monthly.monthly_growth(m, delta_places=None).collect()}
    assert rounded["Feb"] == 0.0
    assert unrounded["Feb"] == pytest.approx(0.004, rel=1e-12)


def test_gaps_null_dates_and_zero_months(spark):
    p = products(spark, [("Z", "Free", "z", "Kit", Decimal("0.00"), "Grey", 1)])
    s = sales(
        spark,
        [(ts(2026, 1), "T0", 1, 1), (ts(2026, 3), "T0", 2, 1), (None, "T0", 1, 1), (ts(2026, 4), "Z", 5, 1),
         (ts(2026, 5), "T0", 1, 1), (ts(2026, 6), "T0", None, 1)],
    )
    rows = monthly.monthly_growth(monthly.monthly_sales(s, p, customers(spark))).collect()
    order = [(r["year"], r["month_of_sale"]) for r in sorted(rows, key=lambda r: (r["year"] is not None, r["year"] or 0, r["month_of_sale"] or 0))]
    assert order[0] == (None, None)
    by = {r["month_of_sale"]: r for r in rows}
    assert by[3]["previous_month_sales"] == 24.99  # March compares with January
    assert by[4]["total_sales"] == 0.0 and by[5]["month_growth"] is None  # previous total is zero
    assert by[6]["total_sales"] is None and by[6]["month_growth"] is None


def test_unknown_or_null_customers_and_sellers(spark):
    s = spark.createDataFrame(
        [(1, ts(2026, 1), "T0", 1, None, 1, "SHP001"), (2, ts(2026, 1), "T0", 1, 99, 1, "SHP001"),
         (3, ts(2026, 1), "T0", 1, 1, 77, "SHP001"), (4, ts(2026, 1), "T0", 1, 1, 1, "SHP001")],
        schemas.SALES,
    )
    staff = spark.createDataFrame(
        [(1, "SHP001", "Sam Example", "sam@example.test", "Male", dt.date(1990, 1, 1), dt.date(2020, 1, 1), "Sales Assistant", Decimal("24000.00"), "Active")],
        schemas.STAFF,
    )
    shops = spark.createDataFrame([("SHP001", "High St", "1 Road", "Town", "County", "UK", "ZZ9 9ZZ", "01000 000000")], schemas.SHOPS)
    monthly_total = monthly.monthly_sales(s, products(spark), customers(spark)).first()["total_sales"]
    assert monthly_total == pytest.approx(2 * 24.99)  # unknown seller still counts; customer 99 and NULL do not
    view_ids = sorted(r["sales_id"] for r in sales_view.sales_view(s, products(spark), customers(spark), staff, shops).collect())
    assert view_ids == [4]
    reasons = dict(
        (r["sales_id"], r["reason"])
        for r in sales_view.sales_view_exclusions(s, products(spark), customers(spark), staff, shops).collect()
    )
    assert reasons == {1: "customer_id null", 2: "customer_id unknown", 3: "staff_id unknown"}


def test_stock_valuation_uses_exact_price_times_stock(spark):
    p = spark.createDataFrame([("X", "n", "d", "c", Decimal("19.99"), "k", 50)], schemas.PRODUCTS)
    r = dimensions.stock_valuation(p).first()
    assert (r["price"], r["revenue"]) == (20.0, 1000.0)


def test_staff_per_shop_groups_by_name(spark):
    shops = spark.createDataFrame(
        [("S1", "Twin", "a", "b", "c", "d", "e", "f"), ("S2", "Twin", "a", "b", "c", "d", "e", "f"),
         ("S3", "Lonely", "a", "b", "c", "d", "e", "f"), ("S4", "Twin ", "a", "b", "c", "d", "e", "f")],
        schemas.SHOPS,
    )
    d = dt.date(1990, 1, 1)
    staff = spark.createDataFrame(
        [(i, sid, f"P{i}", "p@example.test", "Male", d, d, "Sales Assistant", Decimal("24000.00"), "Inactive")
         for i, sid in enumerate(["S1", "S2", "S4", "S9"])],
        schemas.STAFF,
    )
    got = dict((r[0], r[1]) for r in dimensions.staff_per_shop(staff, shops).collect())
    assert got == {"Twin": 2, "Twin ": 1}
    assert [r[0] for r in dimensions.shops_without_staff(shops, staff).collect()] == ["S3"]
    orphans = quality.orphan_row_audit(
        {"staff": staff, "shops": shops, "dim_sales": spark.createDataFrame([], schemas.SALES),
         "products": products(spark), "customers": customers(spark)}
    ).collect()
    assert [(r["relation"], r["child_key"], r["value"]) for r in orphans] == [("staff.shop_id", "3", "S9")]


def test_customer_ages_on_a_fixed_date(spark):
    extra = [(4, "Leap Example", "ZZ1 4ZZ", "l@example.test", "07000000004", "2000-02-29", "F", "Standard", "Active"),
             (5, "Bad Example", "ZZ1 5ZZ", "b@example.test", "07000000005", "29/02/2000", "F", "Standard", "Active")]
    got = {r["customer_id"]: r["age"] for r in dimensions.customer_ages(customers(spark, extra)).collect()}
    assert got == {1: 36, 2: 33, 3: 33, 4: 26, 5: None}
    rev = {r["age_band"] for r in breakdowns.revenue_by_age_band(
        sales(spark, [(ts(2026, 1), "T0", 1, 5)]), products(spark), customers(spark, extra)).collect()}
    assert rev == {"unknown"}


def test_customer_load_quarantines_and_strict_mode_writes_nothing(spark):
    # made-up rows: one bad phone, one over-long postcode, one NULL name
    bad = [
        (7, "Phone Example", "ZZ1 7ZZ", "p@example.test", "x", "1990-01-01", "M", "Standard", "Active"),
        (8, "Post Example", "ZZ1 8ZZ ABCDEFGHIJ", "q@example.test", "007", "1990-01-01", "M", "Standard", "Active"),
        (9, None, "ZZ1 9ZZ", "r@example.test", "007", "unknown", "M", "Standard", "Active"),
    ]
    raw = customers(spark, bad)
    wh = new_warehouse(spark, "customer_test")
    with pytest.raises(CustomerLoadRejected):
        load_customers(wh, raw, strict=True)
    assert wh.table("customers").count() == 0
    load_customers(wh, raw)
    assert sorted(r[0] for r in wh.table("customers").select("customer_id").collect()) == [1, 2, 3]
    rejects = sorted((r[0], r[1]) for r in wh.table("customer_rejects").collect())
    assert rejects == [(7, "customer_phone"), (8, "customer_postal"), (9, "birth_date"), (9, "customer_name")]
    phones = {r["customer_id"]: r["customer_phone"] for r in wh.table("customers").collect()}
    assert phones[1] == 7000000001


def test_fact_batches_continue_keys_and_refuse_null_ids(spark):
    wh = new_warehouse(spark, "fact_test")
    first = sales(spark, [(ts(2026, 1, d), "T0", 1, 1) for d in (3, 1, 2)])
    append_sales(wh, first, batch=1)
    append_sales(wh, first, batch=2)  # the same rows again: kept, keys continue
    keys = sorted((r["sales_key"], r["load_batch"]) for r in wh.table("dim_sales").collect())
    assert keys == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2)]
    dates = {r["sales_key"]: r["sales_date"].day for r in wh.table("dim_sales").collect()}
    assert [dates[k] for k in (1, 2, 3)] == [1, 2, 3]
    null_id = spark.createDataFrame([(None, ts(2026, 1), "T0", 1, 1, 1, "SHP001")], schemas.SALES)
    with pytest.raises(Exception):
        append_sales(wh, null_id, batch=3)
    assert wh.table("dim_sales").count() == 6


def test_warehouse_load_twice_and_view_sees_current_tables(spark, data_root):
    from stockroom.sources import RetailTables

    feeds = RetailTables(spark, f"{data_root}/sf0.001")
    wh = new_warehouse(spark, "warehouse_test")
    first = sorted(tuple(r) for r in load_warehouse(wh, feeds).collect())
    second = sorted(tuple(r) for r in load_warehouse(wh, feeds).collect())
    assert first == second
    view = spark.table(f"{wh.database}.sales_view")
    before = view.count()
    assert before == sales_view.sales_view(feeds.sales, feeds.products, wh.table("customers"), feeds.staff, feeds.shops).count()
    wh.replace("products", wh.table("products").limit(0))
    assert spark.table(f"{wh.database}.sales_view").count() == 0
    audits = {r[0] for r in wh.table("key_audit").select("table_name").distinct().collect()}
    assert "dim_sales" in audits


def test_sales_view_job_registers_a_view_that_rereads_files(spark, tmp_path, data_root):
    import shutil

    from stockroom.plans.sales_view import register_sales_view

    for t in ["dim_sales", "products", "customers", "staff", "shops"]:
        shutil.copy(f"{data_root}/sf0.001/{t}.parquet", tmp_path / f"{t}.parquet")
    view = register_sales_view(spark, "sales_view_test", str(tmp_path))
    before = view.count()
    assert before > 0
    # Replace the catalogue file (copied above by this test) with an empty catalogue.
    spark.read.parquet(str(tmp_path / "products.parquet")).limit(0).write.parquet(str(tmp_path / "empty"))
    (tmp_path / "products.parquet").unlink()
    shutil.copytree(tmp_path / "empty", tmp_path / "products.parquet")
    assert spark.table("sales_view_test").count() == 0


def test_signup_batches_continue_from_the_new_maximum(spark):
    from stockroom.plans.loads import create_customer_tables, register_signups

    wh = new_warehouse(spark, "signup_test")
    create_customer_tables(wh)
    wh.append("customer_master", customers(spark))
    signup = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 9), "New Example", "ZZ2 1ZZ", "n@example.test", "007", "2000-01-01", "F", "Standard", "Active")] * 2,
        schemas.CUSTOMER_SIGNUPS,
    )
    first = sorted(r["customer_id"] for r in register_signups(wh, signup).collect())
    second = sorted(r["customer_id"] for r in register_signups(wh, signup).collect())
    assert first == [4, 5] and second == [6, 7]


def test_warehouse_scratch_tables_are_never_overwritten_silently(spark):
    wh = new_warehouse(spark, "scratch_test")
    wh.create_table("t", schemas.SHOPS)
    rows = [("S1", "n", "a", "b", "c", "d", "e", "f")]
    wh.append("t", spark.createDataFrame(rows, schemas.SHOPS))
    wh.write_scratch("t", wh.table("t").limit(0))
    with pytest.raises(RuntimeError):
        wh.write_scratch("t", wh.table("t"))
    wh.discard_replace("t")
    assert wh.table("t").count() == 1 and not wh.has_pending_replace("t")
    wh.replace("t", wh.table("t").unionByName(wh.table("t")))
    assert wh.table("t").count() == 2
