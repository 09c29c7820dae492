import numpy as np
import pytest

from tributary.llm.whitening import leading_components, whiten


def slow(vectors, k):
    """Whole numbers, deviations, eigenvalue shares and whitened values, computed in one place."""
    x = np.floor(256 * np.array(vectors, dtype=float))
    fit = np.unique(x, axis=0)
    mean, n = fit.mean(axis=0), len(fit)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    far = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return n, far, (x - mean) @ axes[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum()


def table(spark, rows):
    return spark.createDataFrame([(i, v, 5, "x", 0.5) for i, v in rows], "vec_id long, embedding array<double>, component int, x string, n double")


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.3, (400, 30)) * np.linspace(2, 1, 30) + 0.7)]
    rows += [(1000 + i, rows[3][1]) for i in range(150)] + [(5, rows[5][1])]
    odd = [(2000, None), (2001, []), (2002, [None] * 30), (2003, [float("nan")] * 30), (2004, [float("-inf")] + [0.0] * 29), (2005, [1.0, 2.0])]
    n, far, whitened, explained = slow([v for _, v in rows], 4)
    got = whiten(table(spark, rows + odd).repartition(5)).toPandas()
    assert len(got) == 4 * len(rows) and set(got.n) == {n} == {400}
    assert got.identity_error.max() < 1e-10 and got.identity_error.nunique() == 1
    assert np.allclose(got.groupby("component").explained.first(), explained, rtol=1e-10)
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in rows]].to_numpy()
    assert np.allclose(wide * np.sign(wide[0]), whitened * np.sign(whitened[0]), atol=1e-9)
    by_id = got.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert [int(by_id[i]) for i, _ in rows] == far


def test_tables_with_little_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, None), (2, [])])).collect() == []
    same = whiten(table(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 4
    line = {(r.vec_id, r.component): r for r in whiten(table(spark, [(i, [float(i), float(i)]) for i in range(3)] + [(9, [2.0 ** 70, 0.0, 1.0])])).collect()}
    assert line[0, 2].whitened is None and abs(abs(line[0, 1].whitened) - 1.5 ** 0.5) < 1e-12 and line[0, 1].identity_error < 1e-12


def test_very_large_entries_stay_exact(spark):
    got = whiten(table(spark, [(1, [2.0 ** 40, 0.0]), (2, [0.0, 0.0])])).collect()
    assert {int(r.deviation) for r in got} == {2 ** 96}


@pytest.mark.parametrize("values", [np.logspace(0, -8, 80), np.append([3, 3, 3, 3, 3], np.linspace(1, 0.9, 75)),
                                    np.append(np.linspace(2, 1.9, 60), np.zeros(20)), np.append([1.0], np.zeros(79))])
def test_components_of_many_spectra(values):
    axes = np.linalg.qr(np.random.default_rng(5).normal(size=(80, 80)))[0]
    matrix = axes * values @ axes.T
    found, vectors = leading_components(lambda q: matrix @ q, 80, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12 * values.max())
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * values.max()
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
