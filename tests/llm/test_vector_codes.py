"""Vector codes against a plain version of the same steps."""

import hashlib

import numpy as np

from qualitygate.llm import vector_codes
from qualitygate.llm.integer_vectors import integer_vectors


def _plain(ids, x, labels, parts, entries, rounds):
    x, width = x[np.argsort(ids, kind="stable")], x.shape[1] // parts
    books, codes, errors = [], [], np.zeros(len(x), np.int64)
    for p in range(parts):
        part = x[:, p * width : (p + 1) * width]
        book = part[:entries].copy()
        for round_ in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if round_ < rounds:
                for e in set(code.tolist()):
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        books.append(book)
        codes.append(code)
        errors += distance.min(axis=1)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors, digest


def test_codes_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SMALL_NODE", 20)
    rng = np.random.default_rng(6)
    vectors = np.round(rng.standard_normal((600, 8)), 1).astype(np.float32)
    vectors[400:] = vectors[3]
    labels = [None if i % 5 == 0 else i % 3 for i in range(600)]
    df = spark.createDataFrame([(i, v.tolist(), l, "x") for i, (v, l) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<float>, label int, code string")
    points, length, _ = integer_vectors(df, 256)
    points = points.withColumnRenamed("embedding", "x").repartition(5)
    found = vector_codes.vector_codes(points, length, parts=4, entries=20).toPandas().sort_values("vec_id")
    codes, errors, digest = _plain(np.arange(600), np.floor(256 * vectors.astype(float)).astype(np.int64), labels, 4, 20, 2)
    assert found["code"].tolist() == codes and found["error"].tolist() == errors.tolist()
    assert set(found["codebooks_sha256"]) == {digest}
    sums = {label: sum(e for e, l in zip(errors.tolist(), labels) if l == label) for label in set(labels)}
    assert found["label_error"].tolist() == [sums[l] for l in labels]


def test_odd_rows(spark):
    rows = [(2, [1.0, 0.0, 3.0], 1), (2, [1.0, 0.0, 2.0], None), (None, [0.5, 0.0, 3.0], None), (3, None, 1), (4, [1.0], 1), (5, [float("nan"), 1.0, 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")

    def run(df):
        points, length, _ = integer_vectors(df, 256)
        return vector_codes.vector_codes(points.withColumnRenamed("embedding", "x"), length).collect()

    found = run(df)
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [(0, 0, 0), (2, 0, 0), (2, 0, 0)]
    assert all(len(r.code) == 32 for r in found) and len({r.code for r in found}) == 3
    assert run(df.limit(0)) == []
