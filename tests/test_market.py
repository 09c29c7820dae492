import pytest
from pyspark.sql import functions as F

from tributary.plans import market as mk

from .compare import assert_same

CASES = [
    (mk.sale_validity_flags, mk.SALE_VALIDITY_FLAGS_SQL), (mk.character_count, mk.CHARACTER_COUNT_SQL),
    (mk.multi_column_filter, mk.MULTI_COLUMN_FILTER_SQL), (mk.unregistered_sales, mk.UNREGISTERED_SALES_SQL),
    (mk.competitor_price_threat, mk.COMPETITOR_PRICE_THREAT_SQL), (mk.overpriced_best_sellers, mk.OVERPRICED_BEST_SELLERS_SQL),
    (mk.account_conditional_update, mk.ACCOUNT_CONDITIONAL_UPDATE_SQL), (mk.buyer_cohort_retention, mk.BUYER_COHORT_RETENTION_SQL),
    (mk.products_bought_together, mk.PRODUCTS_BOUGHT_TOGETHER_SQL), (mk.product_clean_names, mk.PRODUCT_CLEAN_NAMES_SQL), (mk.market_price_at_sale, mk.MARKET_PRICE_AT_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_product_violations(spark):
    columns = "product_id string, product_name string, cost_price double, list_price double, last_update string"
    rows = [("a", "x", 1.0, 2.0, "t"), ("a", "x", 1.0, 2.0, "t"), ("a", "x", -1.0, -2.0, None), ("b", None, None, 1.0, "t"), (None, "x", 1.0, 1.0, "t"),
            (None, "x", 1.0, 1.0, "t")]
    products = spark.createDataFrame(rows, columns)
    assert tuple(mk.product_violations(products).first()) == ("products_clean", 1, 4, 1, 6, True)
    assert tuple(mk.product_violations(products.limit(0)).first()) == ("products_clean", 0, 0, 0, 0, False)


def test_filters_and_updates(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    assert mk.equal_rows(df, [], []).count() == 2
    with pytest.raises(ValueError):
        mk.equal_rows(df, ["id"], [])
    changed = mk.update_where(df, F.col("name") == "a", {"id": F.col("id") + 5, "name": F.col("id").cast("string")})
    assert [tuple(r) for r in changed.orderBy("id").collect()] == [(2, None), (6, "1")]
