"""Clusters from the pivot table against plain loops over all vectors and centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from pricecast.llm.vector_clusters import cluster_vectors, nearest_centres, spread_pivots, _away

SCHEMA = "vec_id long, embedding array<double>, cluster string, v int"


def by_loops(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for number, members in groups.items():
            centres[number] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: nearest(v) for i, v in kept}
    total = sum(d for d, _ in found.values())
    per = {c: sum(d for d, n in found.values() if n == c) for c in range(len(centres))}
    return {
        (i, c, d, per[c], total, hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, (d, c) in found.items()
    }


def clusters(spark, rows, **settings):
    frame = spark.createDataFrame([(i, v, "taken", 1) for i, v in rows], SCHEMA)
    return {tuple(r) for r in cluster_vectors(frame, **settings).collect()}


def test_equals_plain_loops_with_ties_repeats_and_unusable_vectors(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.0, -0.3, 0.0, 0.25, 0.9]) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0]), (2003, [float("nan")] * 4), (2004, [float("inf")] * 4), (2005, [1.0] * 5)]
    assert clusters(spark, rows, k=12, rounds=3, dims=4) == by_loops(rows, 12, 3, 4)


def test_values_beyond_64_bit_squares_stay_exact(spark):
    rows = [(1, [3e12, 0.0]), (2, [3e12, 1.0]), (3, [-5.0, 2.0]), (4, [-5.5, 2.0]), (5, [7.0, 7.0])]
    small = [r for r in by_loops(rows, 3, 2, 2) if r[2] < 2**63]
    assert {r[:3] for r in small} <= {r[:3] for r in clusters(spark, rows, k=3, rounds=2, dims=2)}


@pytest.mark.parametrize(
    "rows, clustered", [([], 0), ([(1, None)], 0), ([(None, [1.0, 2.0]), (None, [0.5, 2.0])], 2), ([(9, [0.0, 0.0])], 1)]
)
def test_few_or_no_vectors(spark, rows, clustered):
    assert len(clusters(spark, rows, k=5, rounds=2, dims=2)) == clustered


def test_bounds_never_change_the_nearest_centroid():
    draw = np.random.default_rng(3)
    vectors, centres = draw.integers(-300, 300, (2000, 8)), draw.integers(-300, 300, (30, 8))
    centres[5] = centres[20]
    pivots = spread_pivots(centres)
    number, best = nearest_centres(vectors, _away(vectors, pivots), centres, pivots)
    every = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
