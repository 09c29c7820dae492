import re

import pytest
from pyspark.sql import functions as F

from tributary.operators import text as tx


def test_date_pattern_rejects_longer_digit_runs(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("on 01/02/2024, not 101/02/2024 or 01/02/20245; end 31/12/1999",)], "text string")
    got = df.select(tx.extract_all(F.col("text"), tx.DATE_PATTERN).alias("d")).collect()[0]["d"]
    assert got == ["01/02/2024", "31/12/1999"]


def test_recursive_spans_overlap_and_fallback():
    # Made-up text for the test.
    text = ("a" * 1500) + "\n\n" + " ".join(["word"] * 400)
    spans = tx.recursive_spans(text, 1000, 200)
    assert all(e - s <= 1000 for s, e in spans)
    assert spans[0] == (0, 1000)
    assert any(spans[i + 1][0] < spans[i][1] for i in range(len(spans) - 1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def made_up_vectors(spark):
    """Made-up vectors; every twentieth is a copy of the first."""
    rows = [(i, [1.0, 0.5, 0.25] if i % 20 == 0 else [float(i % 7) - 3, float(i % 11) - 5, float(i % 13) + 1]) for i in range(400)]
    return spark.createDataFrame(rows, "id long, vec array<float>")


def test_chunks_leave_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(tx, "BATCH_CHARS", 500)
    # Made-up texts for the test.
    docs = spark.createDataFrame([(i, "word " * 400) for i in range(20)] + [(20, None), (21, "")], "doc_id long, text string").coalesce(1)
    spans = tx.recursive_spans("word " * 400)
    got = sorted((r.doc_id, r.chunk_index, r.start, r.n_chars) for r in tx.recursive_chunks(docs).collect())
    assert got == [(i, n, s, e - s) for i in range(20) for n, (s, e) in enumerate(spans)]
