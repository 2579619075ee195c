"""The model of all regions, and the jobs that use it."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from pricecast.models.common import fit_common_model, load_common_model
from pricecast.plans import common_model, panel, serving

SMALL = {"n_estimators": 3, "max_depth": 3}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_missing_values_are_told_apart_and_survive_saving(spark, scratch):
    rows = [(float(i % 5), None if i % 2 else 3.0, 10.0 if i % 2 else 1.0) for i in range(40)] + [(1.0, float("nan"), None)]
    table = spark.createDataFrame(rows, "a double, `b c` double, y double")
    model = fit_common_model(table, ["a", "b c"], "y", SMALL)
    model.save(scratch)
    loaded = load_common_model(spark, scratch)
    assert loaded.inputs == model.inputs == [("a", -1.0), ("b c", -1.0)]
    got = loaded.predict(table).collect()
    assert [r.prediction for r in got] == [r.prediction for r in model.predict(table).collect()]
    assert all(r.prediction == pytest.approx(1.0 if r["b c"] == 3.0 else 10.0) for r in got)


def test_no_known_price_gives_no_model(spark):
    assert fit_common_model(spark.createDataFrame([(1.0, None)], "a double, y double"), ["a"], "y") is None


def test_regions_without_a_model_are_answered_too(spark, folder, scratch):
    got = common_model.answer_every_region(spark, folder, scratch, SMALL).collect()
    assert len({(r.request_id, r.pos) for r in got}) == len(got)
    usual = {(r.request_id, r.pos): r for r in serving.score_requests(spark, folder).collect()}
    own = {(r.request_id, r.pos): r for r in got if not r.fallback}
    assert set(own) == set(usual)
    assert all(own[k].prediction == pytest.approx(usual[k].prediction) and own[k].model_name == usual[k].model_name for k in own)
    known = {r.Region for r in panel.load_panel(spark, folder).select("Region").distinct().collect()}
    served = {r.Region for r in serving.latest_usable_models(spark, folder).collect()}
    fallback = [r for r in got if r.fallback]
    assert {r.region for r in fallback} <= known - served
    assert all(math.isfinite(r.prediction) and r.model_name is None and r.model_version is None for r in fallback)


def test_spelling_and_order_of_fields_do_not_matter(spark, folder, scratch):
    """Requests made up for the test, for a region that has a panel but no model."""
    from pricecast.operators.features import feature_columns_by_region
    from pricecast.schema import MODEL_REGISTRY_SCHEMA, SCORE_REQUESTS_SCHEMA

    reports = spark.read.parquet(f"{folder}/weekly_reports.parquet")
    reports.write.parquet(f"{scratch}/weekly_reports.parquet")
    spark.createDataFrame([], MODEL_REGISTRY_SCHEMA).write.parquet(f"{scratch}/model_registry.parquet")
    columns = feature_columns_by_region(panel.load_panel(spark, folder)).where("Region = 'National'").collect()
    record = {c.name: True if c.type == "boolean" else 2 for c in columns}
    texts = {k: v if v is True else "2.0" for k, v in reversed(record.items())} | {"extra": 1}
    short = dict(list(record.items())[1:])
    bodies = [("National", [record, texts]), ("National", [short]), ("Nowhere", [record])]
    rows = [
        {"request_id": i, "region": region, "body": json.dumps(body)} for i, (region, body) in enumerate(bodies)
    ]
    made = [tuple(r.get(name) for name in SCORE_REQUESTS_SCHEMA.names) for r in [*rows, rows[0]]]
    spark.createDataFrame(made, SCORE_REQUESTS_SCHEMA).write.parquet(f"{scratch}/score_requests.parquet")
    got = common_model.answer_every_region(spark, scratch, f"{scratch}/out", SMALL).orderBy("pos").collect()
    assert [(r.request_id, r.pos, r.fallback) for r in got] == [(0, 0, True), (0, 1, True)]
    assert got[0].prediction == got[1].prediction


def test_both_kinds_are_judged_on_the_latest_fifth_of_all_dates(spark, folder, scratch):
    got = {r.Region: r for r in common_model.pooled_versus_regional_models(spark, folder, scratch, SMALL).collect()}
    priced = panel.load_panel(spark, folder).where("AveragePrice is not null")
    dates = sorted(r.Date for r in priced.select("Date").distinct().collect())
    latest = dates[-math.ceil(len(dates) / 5):]
    expected = {r.Region: r["count"] for r in priced.where(F.col("Date") >= latest[0]).groupBy("Region").count().collect()}
    assert {k: r.test_rows for k, r in got.items()} == expected
    for r in got.values():
        assert r.pooled_mse >= 0 and (r.regional_mse is None or r.pooled_better == (r.pooled_mse < r.regional_mse))
