import pytest

from tributary.plans import order_reports as r

from .compare import assert_same

CASES = [
    (r.monthly_revenue_ytd, r.MONTHLY_REVENUE_YTD_SQL),
    (r.annual_revenue, r.ANNUAL_REVENUE_SQL),
    (r.customer_revenue_quintiles, r.CUSTOMER_REVENUE_QUINTILES_SQL),
    (r.top_products_by_revenue, r.TOP_PRODUCTS_BY_REVENUE_SQL),
    (r.country_big_payers, r.COUNTRY_BIG_PAYERS_SQL),
    (r.supplier_customer_nations, r.SUPPLIER_CUSTOMER_NATIONS_SQL),
    (r.refund_amounts, r.REFUND_AMOUNTS_SQL),
    (r.customer_order_neighbours, r.CUSTOMER_ORDER_NEIGHBOURS_SQL),
    (r.order_cascade_delete, r.ORDER_CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_flagship_has_eighty_months(spark, sf001):
    assert r.monthly_revenue_ytd(spark, sf001).count() == 80
