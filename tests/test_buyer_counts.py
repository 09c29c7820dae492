from pyspark.sql import functions as F

from tributary.plans.buyer_counts import EXACT_BUYERS_BY_PERIOD_SQL, add_new_days, buyers_by_period, distinct_buyers_by_period
from tributary.sources.store import TableStore

from .compare import duck


def test_close_to_exact_counts(spark, sf001):
    got = {(r.periodo, r.inicio): r for r in distinct_buyers_by_period(spark, sf001).collect()}
    exact = duck(sf001, EXACT_BUYERS_BY_PERIOD_SQL)[1]
    assert len(got) == len(exact)
    for kind, first, lines, buyers in exact:
        row = got[kind, first]
        assert row.linhas == lines and abs(row.compradores - buyers) <= 0.02 * buyers


def test_new_days_join_the_stored_ones(spark, tmp_path):
    """Buyers 0 to 59,999 in January, every third of them again in February, and a last batch that repeats old days."""
    month = lambda n, step, day: spark.range(0, n, step).select(F.col("id").cast("string").alias("id_cliente"), F.lit(day).cast("timestamp").alias("data_venda"))
    january, february = month(60_000, 1, "2024-01-05 10:00:00"), month(60_000, 3, "2024-02-01 00:00:00")
    store = TableStore(spark, str(tmp_path))
    assert buyers_by_period(add_new_days(store, january.limit(0))).count() == 0
    for batch in (january, february, january.unionByName(february)):
        days = add_new_days(store, batch)
    rows = {(r.periodo, str(r.inicio)): (r.linhas, r.compradores) for r in buyers_by_period(days).collect()}
    assert {k: v[0] for k, v in rows.items()} == {("dia", "2024-01-05"): 60_000, ("dia", "2024-02-01"): 20_000, ("mes", "2024-01-01"): 60_000,
                                                  ("mes", "2024-02-01"): 20_000, ("total", "2024-01-05"): 80_000}
    assert abs(rows["total", "2024-01-05"][1] - 60_000) < 1200
