import pytest

from tributary.plans import columns as c

from .compare import assert_same

CASES = [(c.part_name_parts, c.PART_NAME_PARTS_SQL), (c.order_date_formats, c.ORDER_DATE_FORMATS_SQL),
         (c.line_arithmetic, c.LINE_ARITHMETIC_SQL), (c.complete_customers, c.COMPLETE_CUSTOMERS_SQL),
         (c.customers_per_state_map, c.CUSTOMERS_PER_STATE_MAP_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_floor_division_follows_python(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(-7.5,), (7.5,)], "q double")
    got = [(r[0], r[1]) for r in df.select(F.floor(F.col("q") / 7).cast("long"), F.pmod("q", F.lit(7.0))).collect()]
    assert got == [(-7.5 // 7, -7.5 % 7), (7.5 // 7, 7.5 % 7)]
