import pytest

from tributary.operators.relational import drop_incomplete, filter_by


def test_filter_by_applies_every_condition(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (2, "a", "x")], "n long, s string, t string")
    assert [tuple(r) for r in filter_by(df, ["n", "s"], [1, "a"]).collect()] == [(1, "a", "x")]
    with pytest.raises(ValueError):
        filter_by(df, ["n", "s"], [1])


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "  "), (None, "b")], "n long, s string")
    assert [r.n for r in drop_incomplete(df).collect()] == [1]
    assert sorted(r.n for r in drop_incomplete(df, ["s"], blank_is_missing=False).collect() if r.n) == [1, 3]
