import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.ranking import global_positions, newest_per_key, top_k_with_ties, with_ntile


@pytest.fixture(scope="module")
def tied(spark):
    # Made-up rows: few distinct values, so tie groups span buckets.
    return spark.range(3000).select((F.col("id") % 7).alias("q"), F.col("id").alias("k"),
                                    (F.col("id") % 3).alias("g"))


@pytest.mark.parametrize("buckets", [1, 4, 9])
def test_positions_and_ranks_match_single_window(spark, tied, buckets):
    a = global_positions(tied, [("q", True), ("k", False)], rank_on=["q"], buckets=buckets, rank_col="rk")
    b = tied.select("*", F.row_number().over(Window.orderBy(F.col("q").desc(), "k")).alias("row_number"),
                    F.rank().over(Window.orderBy(F.col("q").desc())).alias("rk"))
    assert a.exceptAll(b.select(*a.columns)).count() == 0
    assert a.count() == b.count()


@pytest.mark.parametrize("buckets", [1, 4])
def test_ntile_matches_sql(spark, tied, buckets):
    a = with_ntile(tied, [("k", False)], 5, "t", pieces=buckets)
    b = tied.select("*", F.ntile(5).over(Window.orderBy("k")).alias("t"))
    assert a.exceptAll(b).count() == 0


def test_top_k_with_ties(spark, tied):
    got = top_k_with_ties(tied, "q", 10, "pos")
    assert got.count() == tied.where("q = 6").count()
    assert {r.pos for r in got.select("pos").distinct().collect()} == {1}


def test_newest_per_key_prefers_non_null_then_descending(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("a", None, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", None, "w")],
                               "id string, t int, s string")
    got = sorted(tuple(r) for r in newest_per_key(df, ["id"], ["t", "s"]).collect())
    assert got == [("a", 2, "z"), ("b", None, "w")]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from tributary.operators.stats import exact_quantiles

    # Made-up skewed values: one value holds a third of the rows.
    values = [5.0] * 700 + [float(i % 97) for i in range(1400)] + [1e6]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    for buckets in (1, 7):
        got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0], pieces=buckets)
        want = np.quantile(np.array(values), [0.0, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose([got[q] for q in (0.0, 0.25, 0.5, 0.9, 1.0)], want)
