"""Vector searches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sorteio.llm.ann_search import nearest_by_cosine
from sorteio.llm.exact_search import largest_inner_products

ODD = [(900, None), (901, []), (902, [1.0, None, 2.0, 0.0]), (903, [float("nan"), 1.0, 1.0, 1.0]), (904, [float("inf")] * 4), (None, [1.0] * 4)]


def _frame(spark, vectors, odd=True):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in (ODD if odd else [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(4)


def _expected(scores, k):
    np.fill_diagonal(scores, -np.inf)
    return {i: sorted(((-s, j) for j, s in enumerate(row) if s > -np.inf))[:k] for i, row in enumerate(scores) if i % 10 == 0}


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_largest_inner_products_are_exact(spark):
    rng = np.random.default_rng(1)
    v = np.concatenate([rng.integers(-9, 9, (250, 4)), np.repeat([[3, 1, 0, 2]], 60, axis=0), np.zeros((2, 4), int)]).astype(float)
    df = _frame(spark, v)
    assert _found(largest_inner_products(df, F.col("vec_id") % 10 == 0, 5)) == _expected(v @ v.T, 5)
    few = largest_inner_products(_frame(spark, v[:3]), F.col("vec_id") % 10 == 0, 5)
    assert len(few.collect()) == 2 and dict(few.dtypes)["score"] == "bigint"
    assert largest_inner_products(df.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_nearest_by_cosine_finds_nearly_all(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(700, 32))
    v[650:] = v[3]
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = _expected(u @ u.T, 5)
    got = _found(nearest_by_cosine(_frame(spark, v, odd=False), F.col("vec_id") % 10 == 0, 5))
    assert [j for _, j in got[650]] == [3, 651, 652, 653, 654]  # copies tie and go by id
    hits = [len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in want if i < 650]
    assert np.mean(hits) >= 0.9 * 5
    assert all(abs(-s - u[i] @ u[j]) < 1e-12 for i in got for s, j in got[i])
    assert nearest_by_cosine(_frame(spark, np.zeros((2, 4))), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_isolated_vectors_get_neighbours_too(spark):
    rng = np.random.default_rng(7)
    v = np.concatenate([np.eye(16)[:12] * -50, rng.normal(size=(1100, 16)) * 0.01 + 1])
    got = nearest_by_cosine(_frame(spark, v, odd=False), F.col("vec_id") < 12, 5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == dict.fromkeys(range(12), 5)
