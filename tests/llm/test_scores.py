"""Quality and toxicity scores on held-out documents of the test tables, and on odd rows."""

import os

from pyspark.sql import functions as F

from pricecast.llm.jobs import read_table
from pricecast.llm.quality import FEATURES, fit_worth, keep_good, score_quality, worth_of
from pricecast.llm.toxicity import learn_lexicon, score_toxicity


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    assert accuracy(score_quality(docs, labels), labels, "quality") > 0.97


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, labels)
    assert accuracy(scored, labels, "toxic") > 0.97
    assert scored.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_rows_and_no_labels(spark, documents):
    docs = documents(None, "", "some text", (None, "no id"), "x" * 200_000, "some text")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {(r.held_out is not None, r.predicted) for r in score_quality(docs, none).collect()} == {(True, 1)}
    assert {r.predicted for r in score_toxicity(docs, none).collect()} == {0}
    assert keep_good(docs, none).count() == 6
    assert score_quality(docs.limit(0), none).count() == 0


def test_every_labelled_document_counts(spark):
    # Made-up features: only the first one tells good from poor. The threshold lies between the two kinds only if all documents are ranked.
    rows = spark.range(30_000).select(
        (F.col("id") % 3 > 0).cast("double").alias("label"), *[(F.rand(i) if i else F.col("id") % 3 + F.rand(0) / 2).alias(f) for i, f in enumerate(FEATURES)]
    )
    model = fit_worth(rows)
    worth = rows.select("label", worth_of(model.weights).alias("worth")).orderBy("worth").toPandas()
    assert model.threshold == (worth["worth"][9_999] + worth["worth"][10_000]) / 2
    assert worth["label"][:10_000].max() == 0


def test_terms_of_a_rare_language_enter_the_lexicon(spark):
    # Made-up words: "grobmuk" stands for an insult in a language with few toxic texts.
    rows = [(f"common insult blargh{i % 7} and more", 1.0) for i in range(980)] + [(f"du grobmuk nummer{i}", 1.0) for i in range(12)]
    rows += [(f"all is well number{i}", 0.0) for i in range(9000)]
    terms = learn_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert "grobmuk" in terms and "insult" in terms
    assert not any(t.startswith("nummer1") or t.startswith("number") for t in terms)
