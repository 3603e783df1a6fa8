"""Vector search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.neighbour_search import nearest


def test_recall_and_exact_order(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:260] = vectors[200]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(got.query_id) == set(range(0, 1500, 20)) and (got.groupby("query_id").size() == 20).all()
    exact = vectors.astype(float)
    hits = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        assert np.allclose(own.score, scores[own.vec_id], rtol=1e-12, atol=1e-12)
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id)) and query not in set(own.vec_id)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(own.vec_id))
    assert hits / len(got) >= 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    got = nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_and_keys_with_several_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(100, 8))
    rows = [(i % 90, [float(x) for x in v]) for i, v in enumerate(vectors)]  # keys 0 to 9 have two vectors
    table = spark.createDataFrame([*rows, *rows, *rows[:1] * 30], "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    scores = vectors @ vectors.T
    keys = np.arange(100) % 90
    right = []
    for query in range(0, 90, 20):
        best = {key: scores[np.ix_(keys == query, keys == key)].max() for key in range(90) if key != query}
        right += [(query, rank, key) for rank, key in enumerate(sorted(best, key=lambda key: (-best[key], key))[:20], 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == right
