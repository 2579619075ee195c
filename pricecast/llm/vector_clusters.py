"""Clusters of vectors around moving centroids, with exact whole-number distances.

Every vector's distance to a few fixed pivots is computed once and stored with
it. In each round the centroids' distances to the same pivots are known too, and
by the triangle inequality the difference of the two is a lower bound of the
distance between vector and centroid. Only centroids whose bound is below the
best distance found so far get an exact distance, in whole numbers; so the
pivots decide how much is skipped and never what comes out.

A round reads the stored table once and returns one sum per centroid and
component, whatever the number of vectors. Centroids live with the driver: their
number and length are parameters.

Defined results: components become ``floor(scale * x)``. Vectors of another
length, null ones, and those that hold null or non-finite components take no part.
Rows that repeat an id are clustered one by one; rows without an id are, too, but
never serve as a first centroid. With fewer vectors than centroids, each starts
one; an empty table gives an empty result. Results beyond 64 bits are held at the
largest 64-bit number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.tables import stored
from pricecast.llm.vector_search import whole_vectors

PIVOTS = 8
_LARGEST = (1 << 63) - 1
#: Squared distances of components up to this size fit 64 bits for up to 1,024 components.
_PLAIN = 1 << 25
_SLACK = 1e-9


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The vectors as rows of 64-bit numbers, or of unbounded ones where squares could pass 64 bits."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return rows if not rows.size or -_PLAIN < rows.min() and rows.max() < _PLAIN else rows.astype(object)


def _squares(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    if vectors.dtype == object or centres.dtype == object:
        vectors, centres = vectors.astype(object), centres.astype(object)
    return ((vectors - centres) ** 2).sum(axis=-1)


def _away(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each vector to each pivot."""
    return np.stack([np.sqrt(_squares(vectors, p).astype(float)) for p in pivots], axis=1)


def spread_pivots(centres: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` of the first centroids, each chosen as far as possible from those before it."""
    chosen = [0]
    nearest = _squares(centres, centres[0]).astype(float)
    while len(chosen) < min(most, len(centres)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(centres, centres[chosen[-1]]).astype(float))
    return centres[chosen]


def nearest_centres(vectors: np.ndarray, away: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; the smaller number wins ties."""
    bound = np.zeros((len(vectors), len(centres)))
    for p, centre in enumerate(_away(centres, pivots).T):
        own = away[:, p, None]
        np.maximum(bound, np.abs(own - centre) - _SLACK * (own + centre + 1), out=bound)
    number = bound.argmin(axis=1)
    best = _squares(vectors, centres[number])
    for c in range(len(centres)):
        rows = np.flatnonzero(bound[:, c] <= np.sqrt(best.astype(float)))
        distance = _squares(vectors[rows], centres[c])
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
        number[rows[closer]], best[rows[closer]] = c, distance[closer]
    return number, best


def _pivot_table(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(id, v, away): every vector with its distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _away(_matrix(batch.column(1), pivots.shape[1]), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(away), pa.list_(pa.float64()))], names=["id", "v", "away"]
            )

    return whole.mapInArrow(measure, "id long, v array<long>, away array<double>")


def _next_centres(table: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of the mean of its vectors; those without vectors stay."""
    k, dims = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, dims), dtype=object), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(1), dims)
            number, _ = nearest_centres(vectors, batch.column(2).flatten().to_numpy().reshape(-1, len(pivots)), centres, pivots)
            for c in np.unique(number):
                totals[c] += vectors[number == c].sum(axis=0)
            counts += np.bincount(number, minlength=k)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(filled, dims).astype(np.int32)),
                pa.array(np.tile(np.arange(dims, dtype=np.int32), len(filled))),
                pa.array([Decimal(int(t)) for t in totals[filled].ravel()], pa.decimal128(38, 0)),
                pa.array(np.repeat(counts[filled], dims)),
            ],
            names=["c", "at", "total", "n"],
        )

    sums = table.mapInArrow(add_up, "c int, at int, total decimal(38,0), n long").groupBy("c", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centres.astype(object)
    for row in sums.collect():  # one row per centroid and component
        moved[row["c"], row["at"]] = int(row["total"]) // row["n"]
    return moved if moved.size and max(abs(moved.min()), abs(moved.max())) >= _PLAIN else moved.astype(np.int64)


def _assigned(table: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = batch.column(2).flatten().to_numpy().reshape(-1, len(pivots))
            number, squares = nearest_centres(_matrix(batch.column(1), centres.shape[1]), away, centres, pivots)
            distances = np.minimum(squares, _LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distances)], names=["id", "cluster", "distance"])

    return table.mapInArrow(assign, "id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Per vector ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    The first centroids are the ``k`` vectors whose id has the smallest SHA-256
    together with ``seed``. Inertias are sums of squared distances, over a cluster
    and over all; the digest is of the final centroid's components.
    """
    whole = whole_vectors(vectors, scale, id_col, vector_col, keep_unnamed=True).where(F.size("v") == dims)
    whole = stored(whole, "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = whole.where("id is not null").orderBy(order, "v").limit(k).select("v").collect()
    if not starts:  # none, or none with an id
        starts = whole.orderBy("v").limit(k).select("v").collect()
    centres = np.array([r["v"] for r in starts] or [[0] * dims], dtype=np.int64)
    centres = centres if np.abs(centres.astype(float)).max() < _PLAIN else centres.astype(object)
    pivots = spread_pivots(centres)
    table = stored(_pivot_table(whole, pivots), "pivot-table")
    for _ in range(rounds):
        centres = _next_centres(table, centres, pivots)
    assigned = stored(_assigned(table, centres, pivots), "clusters")

    wide = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertias = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(wide.alias("total")).collect()}
    total = min(sum(inertias.values()), _LARGEST)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    facts = vectors.sparkSession.createDataFrame(
        [(c, min(inertias.get(c, 0), _LARGEST), total, digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(  # k rows
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
