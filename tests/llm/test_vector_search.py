import math

import numpy as np
import pytest

from isobar.llm.vector_search import integer_vectors, nearest_vectors, top_products
from isobar.sources.tables import read_table


def best_products(rows, is_query, k=10):
    """The best matches of every query, by scoring every pair."""
    vectors = {}
    for i, v in rows:
        if i is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        v = [math.floor(1024 * float(x)) for x in v]
        vectors[i] = min(vectors.get(i, v), v)
    found = set()
    for q in filter(is_query, vectors):
        same = [i for i in vectors if i != q and len(vectors[i]) == len(vectors[q])]
        scores = np.array([vectors[i] for i in same], object).reshape(len(same), -1) @ np.array(vectors[q], object)
        for rank, (lost, i) in enumerate(sorted(zip(-scores, same))[:k], 1):
            found.add((q, rank, i, int(-lost)))
    return found


def as_set(result):
    return {(r.query_id, r.rank, r.vec_id, r.score) for r in result.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, tables, "embeddings").collect()]
    assert as_set(nearest_vectors(spark, tables)) == best_products(rows, lambda i: i % 100 == 0)


def test_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(700)]
    rows += [(i, [0.5, -0.5, 0.25, 0.0]) for i in range(700, 730)]  # ties
    rows += [(800, None), (801, []), (802, [1.0, None, 0.0, 0.0]), (803, [float("nan")] * 4), (804, [float("inf")] * 4),
             (None, [9.0] * 4), (700, [0.5, -0.5, 0.25, 0.0]), (900, [1.0, 2.0]), (901, [3.0, 4.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as v"))
    rounded = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = top_products(vectors, vectors.where("vec_id % 50 = 0"), 7)
    assert as_set(found) == best_products(rounded, lambda i: i % 50 == 0, 7)


def test_empty_table(spark):
    vectors = integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_products(vectors, vectors).count() == 0
