"""The weekly production run, and forecasts scored with the model of their time."""

import datetime as dt
import math
import os
import random

import pytest

from pricecast.operators import registry as reg
from pricecast.plans import cycle, panel, serving
from pricecast.schema import MODEL_REGISTRY_SCHEMA

START = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_only_regions_in_need_are_retrained(spark, folder, scratch):
    got = cycle.weekly_forecast_run(spark, folder, scratch, "week 1").collect()
    usual = {(r.Date, r.Region, r.Type): r for r in serving.forecast_four_weeks_ahead(spark, folder).collect()}
    drifting = {r.Region for r in serving.model_drift_report(spark, folder).where("needs_retraining").collect()}
    silent = {r.Region for r in usual.values() if r.prediction is None or not math.isfinite(r.prediction)}
    regions = {r.Region for r in panel.load_panel(spark, folder).select("Region").distinct().collect()}
    served = {r.Region for r in serving.latest_usable_models(spark, folder).collect()}
    due = (regions - served) | drifting | silent
    assert {r.Region for r in got if r.retrained} <= due
    assert {r.Region for r in got if not r.retrained} == regions - due
    for r in got:
        assert math.isfinite(r.prediction)
        if not r.retrained:
            old = usual[r.Date, r.Region, r.Type]
            assert (r.model_name, r.model_version) == (old.model_name, old.model_version)
            assert r.prediction == pytest.approx(old.prediction)

    registry = spark.read.parquet(f"{scratch}/registry").count()
    again = cycle.weekly_forecast_run(spark, folder, scratch, "week 1").collect()
    assert spark.read.parquet(f"{scratch}/registry").count() == registry
    assert {tuple(r)[:6] for r in again} == {tuple(r)[:6] for r in got}


def test_service_at_a_moment_is_that_of_the_registry_then(spark):
    """A random registry, made up for the test, against resolving its rows up to each moment."""
    draw, rows = random.Random(7), []
    for name in "abcd":
        numbers = list(range(1, 7))
        draw.shuffle(numbers)  # numbers may have been registered out of order
        for version in numbers:
            usable = draw.random() < 0.7
            row = {
                "model_name": name, "version": version, "region": draw.choice(["East", "West"]), "run_id": f"{name}{version}",
                "registered_at": START + dt.timedelta(days=draw.randint(0, 12)), "backend": "linear",
                "signature": [("x", "double")], "intercept": 1.0 if usable else None, "coefficients": [("x", 1.0)],
            }
            rows.append(tuple(row.get(c) for c in MODEL_REGISTRY_SCHEMA.names))
    registry = spark.createDataFrame(rows, MODEL_REGISTRY_SCHEMA).persist()
    days = [START + dt.timedelta(days=d) for d in range(-1, 14)]
    moments = spark.createDataFrame([(region, day) for region in ("East", "West") for day in days], "Region string, due timestamp")
    got = {(r.Region, r.due, r.run_id) for r in reg.models_in_service(registry, moments).collect()}
    expected = set()
    for day in days:
        then = reg.latest_usable_models(registry.where(registry.registered_at <= day))
        expected |= {(r.Region, day, r.run_id) for r in then.collect()}
    assert got == expected and len(got) > 10
