"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a worth, linear in dense statistics
of its whole text, such that the better document of a pair wins with the
logistic probability of the difference. It is learnt from all pairs of a
labelled good document and a labelled poor one, by logistic loss on the
differences of their features. The threshold is the quantile of the labelled
documents' worth at the share of poor ones among them.

Scores lie between 0 and 1; the threshold sits at ``ACCEPT``. Null and empty
texts are scored like any other. Without labels of both kinds nothing can be
learnt and every document is accepted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.labelled import held_out, training_labels
from pricecast.llm.tables import stored
from pricecast.llm.text_stats import character_rates, word_rates

ACCEPT = 0.7
#: Bins of worth in which labelled documents are counted, and their width; the outermost hold all beyond.
BINS = 400
BIN_WIDTH = 0.1
#: Ranges counted at a time in the search for the threshold.
RANGES = 10_000
_RIDGE = 1e-3


def text_features(text: str | None) -> dict[str, float]:
    """Dense statistics of one text, each between 0 and about 1."""
    text = text or ""
    rates = character_rates(text) | word_rates(text.split())
    rates["words"] /= 10
    rates["word_length"] = min(rates["word_length"], 40.0) / 10
    rates["short"] = 1.0 if rates["words"] < 0.25 else 0.0
    # A few odd marks or repeats already tell a poor text; roots bring out small rates.
    return rates | {f"root_{k}": max(0.0, rates[k]) ** 0.5 for k in ("odd_marks", "capitals", "repeated_pairs", "stutter")}


FEATURES = tuple(text_features("a b"))


def with_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, one column per feature) for every row."""

    def measure(batches):
        for batch in batches:
            values = np.array([list(text_features(t.as_py()).values()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T.copy())], names=[id_col, *FEATURES])

    columns = ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {columns}")


def worth_of(weights: dict[str, float]) -> Column:
    return sum((F.col(f) * w for f, w in weights.items()), F.lit(0.0))


class Worth(NamedTuple):
    """A fitted model: the weight of each feature and the worth at which documents are accepted."""

    weights: dict[str, float]
    threshold: float

    def score(self) -> Column:
        odds = ACCEPT / (1 - ACCEPT) * (1 + 1e-9)
        return 1 / (1 + F.exp(F.lit(self.threshold) - worth_of(self.weights)) / odds)


def _binned(rows: DataFrame, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Per label and bin of worth: the number of documents, the sum of their features and of the features' products."""
    d = len(weights)

    def add_up(batches):
        sums = np.zeros((2, BINS, 1 + d + d * d))
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            label, x = values[:, 0].astype(int), values[:, 1:] / scale
            place = np.clip(np.floor(x @ weights / BIN_WIDTH) + BINS // 2, 0, BINS - 1).astype(int)
            moments = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
            np.add.at(sums, (label, place), moments)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    parts = rows.mapInArrow(add_up, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    return parts.treeReduce(np.add).reshape(2, BINS, -1)


def _midpoint_after(values: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th smallest ``worth`` and the next one, found by counting ever narrower ranges."""
    found = []
    for wanted in (rank, rank + 1):
        part, left = values, wanted
        while True:
            low, high = part.agg(F.min("worth"), F.max("worth")).first()
            if low == high:
                break
            place = F.floor((F.col("worth") - low) / (high - low) * RANGES)
            for r in part.groupBy(place.alias("place")).count().orderBy("place").collect():  # at most one row per range
                if left <= r["count"]:
                    part = part.where(place == r["place"])
                    break
                left -= r["count"]
        found.append(low)
    return sum(found) / 2


def fit_worth(rows: DataFrame) -> Worth:
    """Bradley-Terry weights by Newton steps over all pairs of a good and a poor document.

    ``rows`` has a label of 1 or 0 and the features. The documents are counted by bins
    of their worth, so a step reads each document once and meets every pair; the
    documents of a bin count with their mean worth.
    """
    spread = rows.agg(F.sum("label"), F.sum(1 - F.col("label")), *[F.stddev_pop(f) for f in FEATURES]).first()
    if not spread[0] or not spread[1]:
        return Worth({}, 0.0)
    good, poor = int(spread[0]), int(spread[1])
    scale = np.array(spread[2:]) + 1e-6
    d = len(scale)
    weights = np.zeros(d)
    for _ in range(25):
        (n_poor, x_poor, xx_poor), (n_good, x_good, xx_good) = (
            (s[:, 0], s[:, 1:1 + d], s[:, 1 + d:].reshape(-1, d, d)) for s in _binned(rows, weights, scale)
        )
        worth_good, worth_poor = (x @ weights / np.maximum(n, 1) for x, n in ((x_good, n_good), (x_poor, n_poor)))
        lose = 1 / (1 + np.exp(np.clip(worth_good[:, None] - worth_poor, -30, 30)))
        open_pairs = lose * (1 - lose)
        slope = ((lose @ n_poor) @ x_good - (n_good @ lose) @ x_poor) / (good * poor) - _RIDGE * weights
        crossed = x_good.T @ open_pairs @ x_poor
        bend = np.tensordot(open_pairs @ n_poor, xx_good, 1) + np.tensordot(n_good @ open_pairs, xx_poor, 1) - crossed - crossed.T
        step = np.linalg.solve(bend / (good * poor) + _RIDGE * np.eye(d), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    weights = dict(zip(FEATURES, (weights / scale).tolist()))
    return Worth(weights, _midpoint_after(rows.select(worth_of(weights).alias("worth")), poor))


def score_quality(
    docs: DataFrame, labels: DataFrame, test_parts: int = 4, test_part: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted``.

    ``labels`` has a ``quality`` of 1 (good) or 0 (poor) for some documents; the
    held-out part of them is never learnt from.
    """
    measured = stored(with_features(docs, id_col, text_col), "quality-features")
    test = held_out(id_col, test_parts, test_part)
    known = training_labels(labels, "quality", test, id_col=id_col)
    model = fit_worth(stored(measured.join(known, id_col).select("label", *FEATURES), "quality-labelled"))
    scored = measured.select(id_col, test.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted; rows without an id stay."""
    poor = score_quality(docs, labels, id_col=id_col, text_col=text_col).where("predicted = 0").select(id_col).distinct()
    return docs.join(poor, id_col, "left_anti").select(docs.columns)
