import pytest

from tributary.plans import catalogue as c

from .compare import assert_same

CASES = [
    (c.part_catalogue_search, c.PART_CATALOGUE_SEARCH_SQL),
    (c.customer_revenue, c.CUSTOMER_REVENUE_SQL),
    (c.orders_above_average, c.ORDERS_ABOVE_AVERAGE_SQL),
    (c.order_customer_stats, c.ORDER_CUSTOMER_STATS_SQL),
    (c.customer_page, c.CUSTOMER_PAGE_SQL),
    (c.brand_top_name_words, c.BRAND_TOP_NAME_WORDS_SQL),
    (c.order_priority_summary, c.ORDER_PRIORITY_SUMMARY_SQL),
    (c.customer_balance_band, c.CUSTOMER_BALANCE_BAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
