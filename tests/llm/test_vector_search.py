"""Exact search against a sort of all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from pricecast.llm import vector_search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)  # many blocks from few rows
    monkeypatch.setattr(vector_search, "PIVOTS", 7)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 8))
    vectors = {i: (centres[i % 5] + 0.2 * draw.normal(size=8)).astype(np.float32).tolist() for i in range(600)}
    vectors.update({i: vectors[0] for i in range(600, 760)})  # a crowd of equal vectors
    odd = {800: None, 801: [], 802: [1.0, None] * 4, 803: [math.nan] * 8, 804: [math.inf] * 8, 810: [1.0, 2.0], 820: [2.0, 1.0]}
    rows = [(i, v) for i, v in {**vectors, **odd}.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.array(v, dtype=float) * 1024).astype(int) for i, v in {**vectors, 810: odd[810], 820: odd[820]}.items()}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        want[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_any_number_of_vector_lengths(spark):
    rows = [(2 * n + i, [0.5 + i] * n) for n in range(1, 1102) for i in (0, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.query_id: r.vec_id for r in vector_search.top_k(table, F.col("vec_id") % 2 == 0).collect()}
    assert found == {2 * n: 2 * n + 1 for n in range(1, 1102)}
