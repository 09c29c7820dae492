"""Plan checks: filters reach the scans, joins are keyed, and core jobs stay in the JVM."""

import pytest

from tributary.plans import order_reports, shop_marts, warehouse
from tributary.tables import Tables


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_year_filter_reaches_the_orders_scan(spark, sf001):
    plan = _plan(order_reports.annual_revenue(spark, sf001))
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01" in plan and "LessThan(o_orderdate,1998-01-01" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(order_reports.monthly_revenue_ytd(spark, sf001))
    assert "l_shipdate" not in plan and "o_orderpriority" not in plan


@pytest.mark.parametrize("build", ["fact", "monthly"])
def test_joins_are_keyed(spark, sf001, tmp_path, build):
    if build == "fact":
        from tributary.sources.store import TableStore

        d = warehouse.build_dimensions(spark, sf001, warehouse.DEFAULT_AS_OF, TableStore(spark, str(tmp_path)))
        df = warehouse.sales_fact(d["items"], d["orders"], d["dates"], d["products"], d["history"],
                                  warehouse.DEFAULT_AS_OF)
    else:
        df = order_reports.monthly_revenue_ytd(spark, sf001)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [shop_marts.revenue_by_dimension, shop_marts.price_competitiveness,
                                 shop_marts.temporal_sales_mart, order_reports.monthly_revenue_ytd])
def test_core_jobs_stay_in_the_jvm(spark, sf001, tmp_path, job):
    df = job(spark, sf001, out_dir=str(tmp_path)) if job in (shop_marts.price_competitiveness,
                                                            shop_marts.temporal_sales_mart) else job(spark, sf001)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_silver_staging_stays_in_the_jvm(spark, sf001):
    t = Tables(spark, sf001)
    for df in (warehouse.stage_orders(t.raw_orders, warehouse.DEFAULT_AS_OF),
               warehouse.stage_order_items(t.raw_order_items, warehouse.DEFAULT_AS_OF),
               warehouse.stage_products(t.raw_products)):
        assert "EvalPython" not in _plan(df)
