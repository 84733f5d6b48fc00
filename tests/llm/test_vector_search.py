"""Recall against all distances, and vectors that take no part."""

import numpy as np

from qualitygate.llm.vector_search import nearest_neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((20, 16))
    vectors = (centers[rng.integers(0, 20, 3000)] + 0.4 * rng.standard_normal((3000, 16))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_neighbours(df, df.where("vec_id % 100 = 0"), block_rows=700).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    exact, hits = vectors.astype(np.float64), 0
    for query, answer in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        assert all(np.isclose(distance[i], score) for i, score in answer.values())
        distance[query] = np.inf
        hits += len({i for i, _ in answer.values()} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [1.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 0.0]), (10, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, df.where("vec_id IN (0, 4, 5)")).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(found)] == [(0, 1, 2, 1.0), (0, 2, 3, 1.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
