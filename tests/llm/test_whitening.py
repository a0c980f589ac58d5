import math
from fractions import Fraction

import numpy as np
import pytest

from isobar.llm.whitening import eigenvectors, fixed_point_vectors, whitened_components, whitened_embeddings
from isobar.sources.tables import read_table


def whole(rows, factor=64, offset=1_000_000):
    """Integer vectors of the rows that count."""
    found = {}
    for i, v in rows:
        if i is not None and v and all(c is not None and math.isfinite(c) for c in v):
            x = [math.floor(factor * float(c)) + offset for c in v]
            found[i] = min(found.get(i, x), x)
    return found


def check(result, vectors, components=32):
    """Compare a result with the definition, computed from exact fractions."""
    n, ids = len(vectors), sorted(vectors)
    x = np.array([vectors[i] for i in ids], object)
    sums = x.sum(0)
    centred = n * x - sums
    v = np.array([[float(Fraction(int(c), n**3)) for c in row] for row in centred.T @ centred])
    rows = result.collect()
    values = np.sort(np.linalg.eigvalsh(v))[::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(rows) == n * count and {r.n for r in rows} == {n}
    place = {i: k for k, i in enumerate(ids)}
    white = np.zeros((n, count))
    for r in rows:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == sum(int(c) ** 2 for c in centred[place[r.vec_id]])
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(v), rel=1e-9)
    centre = white - white.mean(0)
    error = np.abs(centre.T @ centre / n - np.eye(count)).max()
    (stated,) = {r.identity_error for r in rows}
    assert error < 1e-9 and stated < 1e-9
    # Each component is the projection on an eigenvector: the direction that gives its values solves V p = e p.
    exact = np.array([[float(Fraction(int(c), n)) for c in row] for row in centred])
    p = exact.T @ white / n
    assert np.abs(v @ p - p * values[:count]).max() < 1e-9 * values[0] ** 1.5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, tables, "embeddings").collect()]
    check(whitened_embeddings(spark, tables), whole(rows))


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(c)) for c in rng.normal(size=5) * (1, 40, 40, 0, 900)]) for i in range(300)]
    rows += [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0, 0.0]), (403, [float("nan")] * 5), (404, [float("-inf")] * 5),
             (None, [9.0] * 5), (7, rows[7][1]), (8, [-50.0, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as x", "2 as n")
    check(whitened_components(fixed_point_vectors(table), 3), whole(rows), 3)


def test_no_or_equal_vectors_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert whitened_components(fixed_point_vectors(table)).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="between 1 and 2 components"):
        whitened_components(fixed_point_vectors(table))


@pytest.mark.parametrize("values", [
    [3.0, 2.0, 1.0, 0.5, 0.1, 0.01],
    [1 + 1e-6, 1.0, 1 - 1e-7, 0.5, 0.5, 0.1],  # clusters that float32 can't tell apart
    [1 + 2e-12, 1 + 1e-12, 1.0, 0.3, 0.2, 0.0],
    [1.0] * 6,
])
def test_eigenvectors_of_clustered_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0].astype(np.longdouble)
    q = q + q @ (np.eye(6) - q.T @ q) / 2  # orthogonal to extended precision
    a = (q * np.array(values, np.longdouble)) @ q.T
    found, x = eigenvectors((a + a.T) / 2)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs(found - np.array(values)).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15
