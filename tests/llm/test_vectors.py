"""Vector searches against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.exact_search import best_matches, quantized
from blotter.llm.neighbours import nearest_by_permutation
from blotter.llm.vector_search import usable

ROWS = "id long, vector array<float>, score string, vec_id int"


def brute_force(rows, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-float(np.dot(np.array(v, float), np.array(w, float))), i) for i, w in rows if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    made = [[float(x) for x in np.float32(v)] for v in rng.normal(size=(700, 12))]
    made[100:400] = [made[0]] * 300
    return list(enumerate(made))


ODD = [(1000, None), (1020, [0.0] * 12), (1040, [None] + [1.0] * 11), (1060, [float("nan")] * 12), (1080, [float("inf")] * 12),
       (None, [1.0] * 12), (1100, []), (1200, [1.0, 2.0])]


def test_exact_search_equals_brute_force_with_ties_and_odd_rows(spark, vectors):
    table = spark.createDataFrame([(i, v, "s", 1) for i, v in vectors + ODD + vectors[:3]], ROWS)
    rows = table.where(usable(F.col("vector"))).withColumn("vector", quantized(F.col("vector")))
    found = best_matches(rows, rows.where("id % 50 = 0"), 5).collect()
    whole = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in vectors + [(1020, [0.0] * 12)]]
    expected = brute_force(whole, [(i, v) for i, v in whole if i % 50 == 0], 5)
    assert sorted(tuple(r) for r in found) == expected
    assert best_matches(rows.limit(0), rows.limit(0), 5).count() == 0


def test_permutation_search_is_exact_on_few_vectors(spark, vectors):
    table = spark.createDataFrame([(i, v, "s", 1) for i, v in vectors[:380] + ODD], ROWS)
    found = nearest_by_permutation(table, table.where("id % 20 = 0"), 20).collect()
    expected = brute_force(vectors[:380], [(i, v) for i, v in vectors[:380] if i % 20 == 0], 20)
    assert [tuple(r)[:3] for r in sorted(found)] == [e[:3] for e in expected]
    assert np.allclose([r.score for r in sorted(found)], [e[3] for e in expected], atol=1e-12)
    assert nearest_by_permutation(table.limit(0), table.limit(0), 20).count() == 0


def test_permutation_search_recalls_nine_in_ten(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    table = spark.read.parquet(source).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = {(r.query_id, r.vec_id) for r in nearest_by_permutation(table, table.where("id % 20 = 0"), 20).collect()}
    rows = [(r.id, r.vector) for r in table.collect()]
    data, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    hits = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = data @ data[q]
        scores[q] = -np.inf
        best = ids[np.argsort(-scores)[:20]]
        hits, total = hits + sum((ids[q], b) in found for b in best), total + 20
    assert len(found) == total and hits / total >= 0.9


def test_a_longer_vector_does_not_spoil_the_search_among_the_others(spark):
    data = np.random.default_rng(5).normal(size=(2000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000 + i, [1.0 + i] * 17) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_by_permutation(table, table.where("id < 100"), 10).collect()}
    best = np.argsort(-(data[:100] @ data.T - np.where(np.eye(100, 2000), np.inf, 0)), axis=1)[:, :10]
    assert sum((q, int(b)) in found for q in range(100) for b in best[q]) >= 900
