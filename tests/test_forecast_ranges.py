"""Forecasts with the trend origin of the serving model and ranges from its errors."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from pricecast.operators import evaluate
from pricecast.plans import serving
from pricecast.plans.features import feature_rows, trend_index
from pricecast.sources import read_model_registry, read_weekly_reports


def test_late_first_weeks_leave_the_trend_index_alone(spark, sf001, scratch):
    reports, registry = read_weekly_reports(spark, sf001), read_model_registry(spark, sf001)
    early = reports.where("region = 'National' and report_id is not null").limit(1).withColumns(
        {"week_date": F.lit("2017-01-01"), "type": F.lit("organic"), "report_id": F.lit(10**9), "loaded_at": F.lit("2030-01-01").cast("timestamp")}
    )
    reports.unionByName(early).write.parquet(f"{scratch}/weekly_reports.parquet")
    registry.write.parquet(f"{scratch}/model_registry.parquet")
    key = lambda r: (r.Date, r.Region, r.Type)
    before = {key(r): r.TimeIndex for r in serving.forecast_with_ranges(spark, sf001).collect()}
    after = {key(r): r.TimeIndex for r in serving.forecast_with_ranges(spark, scratch).collect()}
    assert before and before == after


def test_ranges_are_quantiles_of_the_models_errors(spark, sf001):
    rows = serving.forecast_with_ranges(spark, sf001).collect()
    plain = {(r.Date, r.Region, r.Type): r.prediction for r in serving.forecast_four_weeks_ahead(spark, sf001).collect()}
    models = {r.Region: r for r in serving.serving_models(spark, sf001).collect()}
    origins = {r.Region: r.origin_date for r in trend_index(spark, sf001).collect()}
    errors = {}
    for r in evaluate.with_holdout(feature_rows(spark, sf001)).where("split = 'test'").collect():
        model = models.get(r.Region)
        if model is None or r.AveragePrice is None:
            continue
        state = json.loads(model.feature_state or "{}")
        values = r.asDict() | {"TimeIndex": (r.Date - dt.date.fromisoformat(state.get("time_origin") or str(origins[r.Region]))).days // 7}
        terms = [None if values.get(c.name) is None else c.weight * float(values[c.name]) for c in model.coefficients]
        if None not in terms:
            errors.setdefault(r.Region, []).append(r.AveragePrice - model.intercept - sum(terms))
    assert {(r.Date, r.Region, r.Type) for r in rows} == set(plain) and errors
    for r in rows:
        if r.prediction is None or r.Region not in errors:
            assert (r.lower, r.upper) == (None, None)
        else:
            low, high = np.quantile(errors[r.Region], [0.1, 0.9])
            assert abs(r.lower - r.prediction - low) < 1e-6 and abs(r.upper - r.prediction - high) < 1e-6
