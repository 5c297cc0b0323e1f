"""Whitening against exact sums in plain Python; all vectors are invented."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lodlens.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, x string, component int"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    r = random.Random(3)
    rows = []
    for i in range(300):
        a, b = r.gauss(0, 1), r.gauss(0, 0.2)
        rows.append((i, [float(np.float32(v)) for v in (a, a + b, -b, r.gauss(0.5, 0.3), 7.25)]))
    return rows + rows[:9]


def test_equals_exact_covariance(spark, vectors):
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, []), (905, [1.0])]
    got = whiten_embeddings(_frame(spark, vectors + odd), components=3).collect()
    x = [[int(np.floor(c * 1024)) + 100_000 for c in v] for _, v in vectors]
    n, size = len(x), 5
    total = [sum(row[j] for row in x) for j in range(size)]
    apart = [[n * row[j] - total[j] for j in range(size)] for row in x]
    matrix = np.array([[sum(a[i] * a[j] for a in apart) / n**3 for j in range(size)] for i in range(size)])
    values = np.linalg.eigvalsh(matrix)[::-1]

    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i, _ in vectors for c in (1, 2, 3))
    deviation = defaultdict(set)
    for (i, _), a in zip(vectors, apart):
        deviation[i].add(sum(d * d for d in a))
    assert all({int(r.deviation)} == deviation[r.vec_id] and r.n == n for r in got)
    for c in (1, 2, 3):
        own = [r for r in got if r.component == c]
        assert own[0].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
        white = {r.vec_id: r.whitened for r in own}
        along = np.array([white[i] for i, _ in vectors])
        # White values times the eigenvalue's root must give back the covariance with every dimension.
        direction = np.array(apart, dtype=float).T @ along / n**2 / np.sqrt(values[c - 1])
        assert np.linalg.norm(direction) == pytest.approx(1, rel=1e-9)
        assert matrix @ direction == pytest.approx(values[c - 1] * direction, abs=1e-6 * values[0])
        assert along.var() == pytest.approx(1, rel=1e-9)
    assert 0 <= got[0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [(i, [float(2**40 * i), 1.0]) for i in range(3)]
    got = {r.vec_id: int(r.deviation) for r in whiten_embeddings(_frame(spark, vectors), components=1).collect()}
    assert got == {0: (3 * 2**50) ** 2, 1: 0, 2: (3 * 2**50) ** 2}


def test_few_vectors(spark):
    assert whiten_embeddings(_frame(spark, [])).count() == 0
    assert whiten_embeddings(_frame(spark, [(1, None)])).count() == 0
    alone = whiten_embeddings(_frame(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0])])).collect()
    assert [(r.vec_id, r.whitened, r.explained, int(r.deviation)) for r in alone] == [(1, 0.0, 0.0, 0)] * 4
