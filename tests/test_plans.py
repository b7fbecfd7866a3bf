"""Physical plans of the reports: no Python in the data path, no cartesian or
nested-loop joins, and only the needed columns read from the fact."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import tables_dir

REPORT_MODULES = [
    "stockroom.plans.monthly",
    "stockroom.plans.breakdowns",
    "stockroom.plans.dimensions",
    "stockroom.plans.quality",
    "stockroom.plans.sales_view",
    "stockroom.plans.estimates",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _jobs():
    out = []
    for mod in REPORT_MODULES:
        m = importlib.import_module(mod)
        for name in sorted(dir(m)):
            if name.endswith("_job") and not name.startswith("_") and getattr(m, name).__module__ == mod:
                out.append((mod, name))
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", _jobs(), ids=[j for _, j in _jobs()])
def test_report_plan_stays_in_the_jvm(spark, data_root, module, job):
    df = getattr(importlib.import_module(module), job)(spark, tables_dir(data_root, "sf0.001"))
    text = plan_text(df)
    for bad in FORBIDDEN:
        assert bad not in text, f"{job}: {bad}"


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_monthly_sales_reads_only_needed_fact_columns(spark, data_root):
    from stockroom.plans import monthly

    df = monthly.monthly_sales_job(spark, tables_dir(data_root, "sf0.001"))
    text = formatted_plan(df)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    fact = [line for line in schemas if "sales_date" in line]
    assert fact == ["ReadSchema: struct<sales_date:timestamp_ntz,product_code:string,quantity:int,customer_id:bigint>"]
    assert "PushedFilters: [IsNotNull(product_code), IsNotNull(customer_id)]" in text
    assert "ReadSchema: struct<customer_id:bigint>" in schemas


def test_fact_is_aggregated_before_it_meets_the_catalogue(spark, data_root):
    from stockroom.plans import breakdowns

    df = breakdowns.revenue_by_shop_month_job(spark, tables_dir(data_root, "sf0.001"))
    text = formatted_plan(df)
    assert "partial_sum(quantity" in text


def test_hot_keys_are_split(spark, data_root, tmp_path):
    """With broadcasts off and low limits, the joins of the hot product code and the
    guest account are executed as skewed joins."""
    from stockroom.operators.audits import orphans
    from stockroom.plans import breakdowns, monthly, sales_view
    from stockroom.sources import RetailTables

    t = RetailTables(spark, tables_dir(data_root, "sf0.01"))
    t.sales.repartition(8).write.parquet(str(tmp_path / "sales"))  # several map tasks, so that partitions can be split
    sales = spark.read.parquet(str(tmp_path / "sales"))
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "40",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        reports = {
            "monthly_sales": monthly.monthly_sales(sales, t.products, t.customers),
            "customer_lifetime_value": breakdowns.customer_lifetime_value(sales, t.products),
            "sales_revenue_total": sales_view.sales_revenue_total(sales, t.products, t.customers, t.staff, t.shops),
            "orphans": orphans(sales, "s", "product_code", "sales_id", t.products, "product_code"),
        }
        for name, df in reports.items():
            df.collect()
            assert "skew=true" in plan_text(df), name
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_unknown_values_are_distinct_and_known_by_size(spark):
    from stockroom import schemas
    from stockroom.operators.audits import unknown_values
    from stockroom.plans.sales_view import sales_view_exclusions

    child = spark.createDataFrame([("a",), (" a",), ("b",), ("b",), (None,)], "code string")
    parent = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "code string")
    assert sorted(r.code for r in unknown_values(child, "code", parent).collect()) == [" a", "b"]
    tables = (schemas.SALES, schemas.PRODUCTS, schemas.CUSTOMERS, schemas.STAFF, schemas.SHOPS)
    excluded = sales_view_exclusions(*[spark.createDataFrame([], schema) for schema in tables])
    plan = excluded._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan  # sales are neither shuffled nor sorted by columns with hot values
