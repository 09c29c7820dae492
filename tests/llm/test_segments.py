import numpy as np

from tributary.llm.segments import Comparison, Segmented
from tributary.llm.vector_search import Searcher


def test_bounds_hold_every_pair_in_the_window():
    rng = np.random.default_rng(1)
    a, b = (Segmented(np.arange(n), np.cumsum(rng.integers(-20, 21, (n, 50)), axis=1)) for n in (70, 300))
    truth = a.whole @ b.whole.T
    least, most = np.quantile(truth, 0.6, axis=1), np.quantile(truth, 0.7, axis=1)
    found = np.zeros(truth.shape, dtype=bool)
    for tile, columns, scores, live in Comparison(a).pairs(b, least, most):
        assert (scores == truth[np.ix_(tile, columns)]).all()
        found[np.ix_(tile, columns)] = live
    assert found[(truth >= least[:, None]) & (truth <= most[:, None])].all()


def test_clustered_vectors_need_few_full_comparisons():
    """Smooth vectors around 40 centres: most candidates are ruled out by segment statistics alone."""
    rng = np.random.default_rng(6)
    centres = np.repeat(rng.normal(0, 40, (40, 16)), 4, axis=1)
    vectors = np.floor(centres[np.arange(8000) % 40] + rng.normal(0, 2, (8000, 64))).astype(np.int64)
    asked = np.arange(0, 8000, 50)
    searcher = Searcher(Segmented(asked, vectors[asked]), 5)
    for start in range(0, 8000, 1000):
        searcher.add(Segmented(np.arange(start, start + 1000), vectors[start:start + 1000]))
    assert searcher.comparison.scored < 0.4 * len(asked) * len(vectors)
    query, score, ids = searcher.best
    scores = (vectors[asked] @ vectors.T).astype(float)
    scores[np.arange(len(asked)), asked] = -np.inf
    assert (score.reshape(-1, 5) == -np.sort(-scores, axis=1)[:, :5]).all()
