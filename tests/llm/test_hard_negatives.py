import numpy as np
from pyspark.sql import functions as F

from tributary.llm.hard_negatives import hard_negatives


def slow(rows, positives=5, negatives=3):
    usable = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, v, label in usable:
        if a % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a and len(w) == len(v))
            for p, i, _ in [s for s in scored if s[2] == label][:positives]:
                inside = [(-s, j) for s, j, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
                out |= {(a, i, r, j, -p, s) for r, (s, j) in enumerate(inside, 1)}
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, 0.2, 33).tolist(), int(rng.integers(3))) for i in range(250)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(20)] + [(400 + i, rows[10][1], 1) for i in range(3)]
    rows += [(500, None, 1), (505, [], 1), (510, [None] * 33, 1), (515, [float("nan")] * 33, 1), (520, rows[1][1], None), (None, rows[2][1], 1)]
    rows += [(600 + i, [0.0, 0.0], i % 2) for i in range(6)] + [(700, [1.0, 0.0, 0.0], 0), (705, [-1.0, 0.0, 0.0], 0), (710, [-0.7, 0.0, 0.0], 1)]
    rows += [(800 + i, [2.0 ** 22, float(-i), 1.0, 0.5], i // 8) for i in range(16)]  # sums beyond 2^53
    table = spark.createDataFrame([(i, v, label, 1, 2) for i, v, label in rows], "vec_id long, embedding array<double>, label int, rank int, score int")
    for block_bytes in (10 ** 7, 4000):
        got = {tuple(r) for r in hard_negatives(table.repartition(4), F.col("vec_id") % 5 == 0, block_bytes=block_bytes).collect()}
        assert got == slow(rows)
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []
