"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it. Around every
pivot, vectors of similar distance form annuli, cut into blocks of bounded size.
For a query q and a vector x at distance d(x, p) from pivot p, the triangle
inequality gives |q - x| >= |d(q, p) - d(x, p)|, and since
2<q, x> = |q|² + |x|² - |q - x|², a block's distances and largest norm bound the
scores in it from above.

A query first scans the blocks nearest to it until they hold ``k`` vectors; the
k-th best score found there is a floor. It then goes on through the annuli in
order of their bounds and stops at the first bound below the floor. The result
is exact, whatever the pivots; they only decide how much can be skipped.

Components are turned into whole numbers, ``floor(scale * x)``. Vectors that are
null, empty, or hold null or non-finite components take no part, and vectors of
different lengths never meet. Equal scores go to the smaller id. Rows that repeat
an id are candidates each; a query is never compared with a row of its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.tables import stored

PIVOTS = 64
#: Vectors per block at most: what one task holds at a time.
BLOCK_ROWS = 2_000
_SLACK = 1e-6


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, keep_unnamed: bool = False) -> DataFrame:
    """(id, v): usable vectors with whole components; those without an id only on demand."""
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) > 0) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    named = F.lit(keep_unnamed) | F.col(id_col).isNotNull()
    return vectors.where(named & F.col(vector_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(float), pivots.astype(float)
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def build_index(whole: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """(dim, pivot, distance, norm, id, v): each vector with its nearest pivot."""

    def assign(frames):
        for frame in frames:
            for dim, rows in frame.groupby(frame["v"].map(len)):
                matrix = _matrix(rows["v"])
                distances = _distances(matrix, pivots[dim])
                nearest = distances.argmin(axis=1)
                yield pd.DataFrame({
                    "dim": dim, "pivot": nearest, "distance": distances[np.arange(len(rows)), nearest],
                    "norm": np.sqrt((matrix.astype(float) ** 2).sum(axis=1)), "id": rows["id"].to_numpy(), "v": list(matrix),
                })

    return whole.mapInPandas(assign, "dim int, pivot int, distance double, norm double, id long, v array<long>")


def choose_pivots(whole: DataFrame) -> dict[int, np.ndarray]:
    """At most ``PIVOTS`` vectors per vector length, chosen by a hash of their ids."""
    keys = whole.select(F.size("v").alias("dim"), "id", F.xxhash64("id").alias("order")).distinct()
    # The first of each part, then of all, so that no task sorts a whole table of equal lengths.
    for part in (["dim", F.pmod("order", F.lit(256))], ["dim"]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy("order", "id"))
        keys = keys.withColumn("place", place).where(F.col("place") <= PIVOTS).drop("place")
    chosen = whole.withColumn("dim", F.size("v")).join(F.broadcast(keys), ["dim", "id"]).groupBy("dim", "id").agg(F.min("v").alias("v"))
    picked: dict[int, list] = {}
    for row in chosen.collect():
        picked.setdefault(row["dim"], []).append(row["v"])
    return {dim: np.unique(np.array(rows, dtype=np.int64), axis=0) for dim, rows in picked.items()}


def _blocks(index: DataFrame) -> DataFrame:
    """The index with a block number: annuli of each pivot, cut further where many distances are equal."""
    sizes = index.groupBy("dim", "pivot").agg(F.count("*").alias("rows"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    rings = F.ceil(F.col("rows") / BLOCK_ROWS)
    ring = F.least(F.floor((F.col("distance") - F.col("low")) / (F.col("high") - F.col("low") + 1) * rings), rings - 1)
    placed = index.join(F.broadcast(sizes), ["dim", "pivot"]).withColumn("ring", ring.cast("int"))
    crowds = placed.groupBy("dim", "pivot", "ring").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("cuts"))
    cut = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    return placed.join(crowds, ["dim", "pivot", "ring"]).select(
        F.xxhash64("dim", "pivot", "ring", cut).alias("block"), "dim", "pivot", "distance", "norm", "id", "v"
    )


def _bounds(queries: DataFrame, shapes: DataFrame, pivots: dict[int, np.ndarray], k: int) -> DataFrame:
    """Per query and block an upper bound of its scores, and whether the block is among the first that hold more than ``k`` rows."""

    def measure(frames):
        for frame in frames:
            for dim, rows in frame.groupby(frame["q"].map(len)):
                matrix = _matrix(rows["q"])
                distances = _distances(matrix, pivots[dim])
                norms = np.sqrt((matrix.astype(float) ** 2).sum(axis=1))
                for p in range(distances.shape[1]):
                    yield pd.DataFrame({"query": rows["query"], "dim": dim, "pivot": p, "away": distances[:, p], "length": norms})

    reach = queries.mapInPandas(measure, "query long, dim int, pivot int, away double, length double")
    gap = F.greatest(F.col("low") - F.col("away"), F.col("away") - F.col("high"), F.lit(0.0)) * (1 - _SLACK)
    by_angle = F.col("length") * F.col("norm")
    by_distance = (F.col("length") ** 2 + F.col("norm") ** 2 - gap**2) / 2
    bound = F.least(by_angle, by_distance) * (1 + _SLACK) + 1
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "block").rowsBetween(Window.unboundedPreceding, -1)
    met = reach.join(shapes, ["dim", "pivot"]).select("query", "block", "rows", bound.alias("bound"))
    return met.select("query", "block", "bound", (F.coalesce(F.sum("rows").over(order), F.lit(0)) <= k).alias("first"))


def _scan(visits: DataFrame, queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every visited block for every query that visits it."""
    visits = stored(visits.select("query", "block"), "block-visits")
    loads = visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    loads = stored(loads, "block-loads")
    asked = visits.join(loads, "block").join(queries, "query")
    asked = asked.select("block", F.pmod(F.xxhash64("query"), F.col("parts")).cast("int").alias("part"), "query", "q")
    copies = blocks.join(loads, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "v")

    def score(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": [], "id": [], "score": []}, dtype="int64")]
        rows = rows.sort_values("id", kind="stable")
        ids = rows["id"].to_numpy()
        for start in range(0, len(asked) if len(rows) else 0, 256):
            part = asked.iloc[start:start + 256]
            for query, scores in zip(part["query"], _matrix(part["q"]) @ _matrix(rows["v"]).T):
                best = np.argsort(-scores, kind="stable")[:k + int((ids == query).sum())]
                best = best[ids[best] != query][:k]
                out.append(pd.DataFrame({"query": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(out)

    key = ["block", "part"]
    return asked.groupBy(key).cogroup(copies.groupBy(key)).applyInPandas(score, "query long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, as an array in order."""
    entry = F.struct((-F.col("score")).alias("minus"), "id")
    return found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query row.

    Queries are the rows where ``is_query`` holds; candidates are all rows with
    another id. With fewer candidates than ``k``, all are returned.
    """
    whole = stored(whole_vectors(vectors, scale, id_col, vector_col), "whole-vectors")
    pivots = choose_pivots(whole)
    blocks = stored(_blocks(stored(build_index(whole, pivots), "pivot-index")), "index-blocks")
    # One row per block of up to BLOCK_ROWS vectors.
    shapes = stored(
        blocks.groupBy("dim", "pivot", "block").agg(
            F.count("*").alias("rows"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("norm").alias("norm")
        ),
        "block-shapes",
    )
    chosen = whole.select(F.col("id").alias(id_col), "v").where(is_query).select(F.col(id_col).alias("query"), F.col("v").alias("q"))
    queries = stored(chosen.groupBy("query").agg(F.min("q").alias("q")), "queries")
    bounds = stored(_bounds(queries, shapes, pivots, k), "score-bounds")
    floor = _best(_scan(bounds.where("first"), queries, blocks, k), k)
    floor = stored(floor.select("query", "best", F.when(F.size("best") >= k, -F.get("best", F.lit(k - 1))["minus"]).alias("floor")), "score-floors")
    rest = bounds.where("not first").join(floor, "query", "left").where("floor is null or bound >= floor")
    more = _scan(rest, queries, blocks, k)
    first = floor.select("query", F.explode("best").alias("b")).select("query", "b.id", (-F.col("b.minus")).alias("score"))
    ranked = _best(first.union(more), k).select("query", F.posexplode("best").alias("at", "b"))
    return ranked.select(
        F.col("query").alias("query_id"), (F.col("at") + 1).cast("int").alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.minus")).alias("score")
    )
