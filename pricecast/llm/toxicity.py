"""Toxicity scores from boosted trees over dense text features.

A lexicon of insulting words and word beginnings is learnt from labelled texts:
terms that many toxic texts share and other texts hardly use. Each text is then
described by the density of lexicon words, how often they stand near a word
that addresses the reader, its capitals and punctuation, and how many words
hide letters behind digits or signs. Gradient-boosted trees turn this into a
margin and isotonic regression into a probability. Lexicon, trees and
calibration learn from five, three and two tenths of the labelled sample, so
none of them sees the others' optimism.

Null and empty texts are scored like any other. Without labels of both kinds in
each share nothing can be learnt and every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.labelled import held_out, training_labels
from pricecast.llm.tables import stored
from pricecast.llm.text_stats import character_rates

TOXIC = 0.7
#: Labelled documents to learn from at most, and lexicon terms kept of them.
SAMPLE_ROWS = 20_000
LEXICON_TERMS = 2_000
#: Lengths of word beginnings that may be terms of their own, for languages that compound and inflect.
#: More lengths find more toxic texts in small samples, but accuse clean ones too.
STEMS = (5,)
#: Distinct tokens whose weight a task remembers; after that it starts anew.
MEMO_ENTRIES = 300_000
NEAR = 4

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch sie ihnen tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
#: Digits and signs that stand for letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, "-": None, "_": None, ".": None})
_EDGES = ".,;:!?*&%$#|\"'()[]<>-"
FEATURES = ("density", "odds", "strongest", "hits", "distinct_hits", "near_reader", "obfuscated", "capitals", "odd_marks", "shouts", "words")


def _terms(words: F.Column) -> F.Column:
    """Words and, marked by a hyphen, the beginnings of longer words."""
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-"))) for n in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Terms of toxic texts with their log odds, from rows of ``text`` and ``label``.

    A term counts once per text. It must be twenty times as frequent in toxic texts
    as elsewhere, and occur in at least three of them and one in fifty, or so often
    that chance doesn't explain it even for one of all terms. So the few toxic texts
    of a rare language bring in its terms, too.
    """
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    bad, fine = totals.get(1.0, 0), totals.get(0.0, 0)
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2)
    counted = texts.select("label", F.explode(_terms(words)).alias("term")).groupBy("term").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("fine")
    )
    counted = stored(counted, "toxicity-terms")
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("fine") + 0.5) / (fine + 1))
    texts_with, usual = F.col("bad") + F.col("fine"), bad / max(1, bad + fine)
    share = F.col("bad") / texts_with
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / max(1e-9, 1 - usual))).otherwise(0.0)
    # The Chernoff bound on so many toxic texts among those that hold the term.
    surprise = texts_with * (share * F.log(share / max(1e-9, usual)) + other)
    sure = surprise > F.lit(np.log(100.0)) + F.log(F.lit(float(max(1, counted.count()))))
    strong = counted.where(((F.col("bad") >= max(3, bad / 50)) | ((F.col("bad") > 0) & sure)) & (odds > np.log(20.0)))
    return {r["term"]: r["odds"] for r in strong.select("term", odds.alias("odds")).orderBy(F.desc("odds"), "term").limit(LEXICON_TERMS).collect()}


class Lexicon(dict):
    """Weight of every token that was looked up, and whether it hides letters behind other signs."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, token: str) -> tuple[float, bool]:
        word, terms, hidden = token.strip(_EDGES), self.terms, False
        if not word.isalpha() and any(map(str.isalpha, word)):
            word, hidden = word.translate(LOOKALIKES), True
        weight = terms.get(word, 0.0) or max((terms.get(word[:n] + "-", 0.0) for n in STEMS if len(word) > n), default=0.0)
        if len(self) > MEMO_ENTRIES:
            self.clear()
        self[token] = found = (weight, hidden and weight > 0)
        return found


def toxicity_features(text: str | None, lexicon: Lexicon) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``."""
    text = text or ""
    tokens = text.lower().split()
    weighed = [(i, *found) for i, found in enumerate(map(lexicon.__getitem__, tokens)) if found[0]]
    odds = [w for _, w, _ in weighed]
    near = sum(any(t.strip(_EDGES) in SECOND_PERSON for t in tokens[max(0, i - NEAR):i + NEAR + 1]) for i, _, _ in weighed)
    rates, n = character_rates(text), max(1, len(tokens))
    return (
        sum(odds) / n, sum(odds), max(odds, default=0.0), float(len(odds)), float(len({tokens[i] for i, _, _ in weighed})), near / n,
        sum(hidden for _, _, hidden in weighed) / n, rates["capitals"], rates["odd_marks"], rates["shouts"], float(np.log1p(len(tokens))),
    )


def with_features(docs: DataFrame, lexicon: dict[str, float], id_col: str, text_col: str) -> DataFrame:
    """(id, one column per feature) for every row."""

    def measure(batches):
        known = Lexicon(lexicon)
        for batch in batches:
            values = np.array([toxicity_features(t.as_py(), known) for t in batch.column(1)], dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T.copy())], names=[id_col, *FEATURES])

    columns = ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {columns}")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, test_parts: int = 3, test_part: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted``.

    ``labels`` has a ``toxic`` of 1 or 0 for some documents; the held-out part of
    them is never learnt from.
    """
    test = held_out(id_col, test_parts, test_part)
    tenth = F.pmod(F.xxhash64(id_col, F.lit("share")), F.lit(10))
    share = F.when(tenth < 5, "lexicon").when(tenth < 8, "trees").otherwise("calibration")
    known = stored(training_labels(labels, "toxic", test, SAMPLE_ROWS, id_col).withColumn("share", share), "toxicity-labels")
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(known.where("share = 'lexicon'")), id_col)
    measured = stored(with_features(docs, learn_lexicon(stored(texts.select("text", "label"), "toxicity-texts")), id_col, text_col), "toxicity-features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # A bounded sample: few partitions keep the many small steps of the fit short.
    sample = vectors.transform(stored(measured.join(F.broadcast(known), id_col).coalesce(4), "toxicity-sample"))
    kinds = {(r["share"], r["label"]) for r in sample.select("share", "label").distinct().collect()}
    result = measured.select(id_col, test.alias("held_out"), F.lit(0.0).alias("score"))
    if {(part, label) for part in ("trees", "calibration") for label in (0.0, 1.0)} <= kinds:
        trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=11).fit(sample.where("share = 'trees'"))

        def chance(df: DataFrame) -> DataFrame:
            return trees.transform(df).withColumn("chance", vector_to_array("probability")[1])

        calibrated = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(
            chance(sample.where("share = 'calibration'")).select("chance", "label")
        )
        scored = calibrated.transform(chance(vectors.transform(measured)).select(id_col, "chance"))
        result = scored.select(id_col, test.alias("held_out"), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
