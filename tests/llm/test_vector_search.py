import numpy as np
from pyspark.sql import functions as F

from tributary.llm.vector_search import top_products


def slow(rows, k):
    usable = [(i, np.floor(256 * np.array(v, dtype=float)).astype(int)) for i, v in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, v in usable:
        if q % 5 == 0:
            scored = sorted((-int(v @ w), i) for i, w in usable if i != q and len(w) == len(v))[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)}
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 19).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(30)]
    rows += [(400, None), (405, []), (410, [1.0, None]), (415, [float("nan")] * 19), (420, [float("inf")] * 19), (None, rows[0][1]), (425, [0.5, 0.5]), (430, [1.0, -1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, rank int, v int")
    for block_bytes in (10 ** 7, 3000):
        got = {tuple(r) for r in top_products(table.repartition(4), F.col("vec_id") % 5 == 0, k=3, block_bytes=block_bytes).collect()}
        assert got == slow(rows, 3)
    assert top_products(table.limit(0), F.lit(True)).collect() == []


def test_very_large_components_are_scored_exactly(spark):
    rows = [(0, [2.0 ** 41, 1.0]), (5, [3.0, 1.0]), (6, [0.5, 2.0 ** 41]), (7, [-(2.0 ** 20), 0.0])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=2).collect()
    assert [(r.vec_id, r.score) for r in sorted(got)] == [(5, 768 * 2 ** 49 + 2 ** 16), (6, 128 * 2 ** 49 + 2 ** 57)]
