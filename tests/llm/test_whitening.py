"""Whitening against a direct eigendecomposition."""

from fractions import Fraction

import numpy as np

from qualitygate.llm import whitening
from qualitygate.llm.integer_vectors import integer_vectors
from qualitygate.llm.whitening import Spectrum, whiten


def test_rank_one_updates_match_a_direct_decomposition():
    rng = np.random.default_rng(3)
    rows = np.vstack([rng.integers(-50, 50, (200, 12)) * np.arange(1, 13) // 4 + 1_000_000, np.full((3, 12), 1_000_000)])
    rows[:, 5] = rows[:, 4]
    whole, halves = Spectrum.empty(12), [Spectrum.empty(12), Spectrum.empty(12)]
    for i, row in enumerate(rows):
        whole.add(row)
        halves[i % 2].add(row)
    halves[0].combine(halves[1])
    scatter = np.cov(rows.T, bias=True) * len(rows)
    for found in (whole, halves[0]):
        assert found.n == len(rows) and (found.total == rows.sum(axis=0)).all()
        assert np.allclose(found.basis.T @ found.basis, np.eye(12), atol=1e-10)
        assert np.allclose((found.basis * found.values) @ found.basis.T, scatter, atol=1e-8 * scatter.max())


def test_components_match_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_ROWS", 50)
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((900, 8)) * np.linspace(0.2, 3, 8)).astype(np.float32)
    vectors[700:] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")
    points, length, rows = integer_vectors(df, 64, 1_000_000)
    found = whiten(points.withColumnRenamed("embedding", "x"), length, rows, components=5).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 900 * 5 and (found["n"] == len(fit)).all() and (found["identity_error"] < 1e-9).all()
    total = fit.sum(axis=0)
    deviation = ((len(fit) * x - total) ** 2).sum(axis=1)
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        assert (own["deviation"].to_numpy() == deviation).all()
        assert np.allclose(own["explained"], values[component - 1] / values.sum(), rtol=1e-12)
        expected = (x - total / len(fit)) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ own["whitened"].to_numpy())
        assert np.allclose(own["whitened"], sign * expected, atol=1e-9)


def test_deviations_beyond_a_long():
    x, n = np.array([[3, 10**9], [0, 1]]), 10**7
    total = np.array([10**7 + 1, 5])
    exact = [sum((n * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]
    assert whitening._deviations(x, n, total) == [None, exact[1]]
    centred = whitening.centred(x, n, total)
    assert np.allclose(centred[1], [float(Fraction(-(10**7) - 1, n)), float(1 - Fraction(5, n))], rtol=1e-15)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 0.0]), (3, None), (4, []), (5, [1.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [1e30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")

    def run(df):
        points, length, rows = integer_vectors(df, 64)
        return whiten(points.withColumnRenamed("embedding", "x"), length, rows).collect()

    found = run(df.where("vec_id IS NULL OR vec_id < 9"))
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, abs(r.whitened)) for r in found) == [(0, 1, 2, 4096, 1), (1, 1, 2, 4096, 1), (1, 1, 2, 4096, 1)]
    assert {r.vec_id for r in run(df)} == {1, 9, None}
    assert run(df.limit(0)) == [] and run(df.where("vec_id = 5")) == []
