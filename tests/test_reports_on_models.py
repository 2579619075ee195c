"""Reports on requests, revisions and serving models, and the values of logs and forecasts."""

import datetime as dt
import math

from pyspark.sql import functions as F

from report_rows import report, reports_frame
from pricecast.operators import ingest, requests as req
from pricecast.plans import features, serving
from pricecast.schema import SCORE_REQUESTS_SCHEMA


def at(text):
    return dt.datetime.fromisoformat(text)


def test_latency_counts_first_arrivals_and_ranks_exactly(spark):
    day = "2021-03-01 "
    rows = [(i, "A", "[]", at(day + "10:00:00"), at(day + f"10:00:{i:02d}")) for i in range(1, 21)]
    rows.append(rows[0])  # an exact copy counts once
    rows.append((1, "A", "[]", at(day + "10:00:00"), at("2021-03-02 10:00:00")))  # a retry on the next day
    rows.append((30, None, "[]", None, at(day + "23:59:59.500000")))
    frame = spark.createDataFrame([dict(zip(("request_id", "region", "body", "sent_at", "received_at"), r)) for r in rows], SCORE_REQUESTS_SCHEMA)
    got = {r.region: r for r in req.request_latency_summary(frame).collect()}
    assert len(got) == 2
    a = got["A"]
    assert (a.day, a.requests, a.retries, a.timed_requests) == (dt.date(2021, 3, 1), 20, 1, 20)
    assert (a.mean_delay, a.p95_delay, a.max_delay) == (10.5, 19.0, 20.0)
    assert (got[None].requests, got[None].timed_requests, got[None].mean_delay, got[None].p95_delay) == (1, 0, None, None)


def test_changes_of_a_panel_since_a_time(spark):
    late = at("2020-06-01 00:00:00")
    rows = [
        report(1, "2020-01-05", "A", "organic"),
        report(2, "2020-01-05", "A", "organic", loaded=late),  # repeats all values: no correction
        report(3, "2020-01-19", "A", "organic"),
        report(4, "2020-01-19", "A", "organic", price=2.0, loaded=late),
        report(5, "2020-01-12", "A", "organic", loaded=late),
        report(6, "2020-01-26", "A", "organic", loaded=late),
        report(7, "2020-01-05", "B", "organic", loaded=late),
    ]
    since = spark.createDataFrame([("A", at("2020-03-01 00:00:00")), ("B", at("2020-03-01 00:00:00"))], "Region string, registered_at timestamp")
    got = {r.Region: tuple(r)[1:] for r in ingest.revisions_since(reports_frame(spark, rows), since).collect()}
    assert got == {"A": (2, 1, 1, 1, late), "B": (0, 0, 0, 1, late)}


def test_drift_counts_no_row_twice(spark, sf001):
    scored = {(r.Region, r.Date, r.Type): r for r in serving.score_feature_rows(spark, sf001).collect()}
    split = {(r.Region, r.Date, r.Type): r.split for r in spark_split(spark, sf001)}
    report_rows = serving.model_drift_report(spark, sf001).collect()
    assert report_rows
    for r in report_rows:
        own = [(k, s) for k, s in scored.items() if k[0] == r.Region]
        recent_dates = sorted({k[1] for k, _ in own})[-4:]
        usable = [(k, s.actual - s.prediction) for k, s in own if s.actual is not None and s.prediction is not None]
        recent = [e for k, e in usable if k[1] in recent_dates]
        earlier = [e for k, e in usable if k[1] not in recent_dates and split[k] == "test"]
        assert (r.recent_rows, r.holdout_rows) == (len(recent), len(earlier))
        if recent:
            assert math.isclose(r.recent_mse, sum(e * e for e in recent) / len(recent), rel_tol=1e-9)


def spark_split(spark, data_dir):
    from pricecast.plans.evaluation import holdout_split

    return holdout_split(spark, data_dir).collect()


def test_forecasts_are_the_models_line_over_future_rows(spark, sf001):
    models = {r.Region: r for r in serving.serving_models(spark, sf001).collect()}
    rows = {(r.Region, r.Date, r.Type): r for r in features.future_feature_rows(spark, sf001).collect()}
    got = serving.forecast_four_weeks_ahead(spark, sf001).collect()
    assert len(got) == sum(k[0] in models for k in rows) > 0
    for r in got:
        values = [(c.weight, rows[(r.Region, r.Date, r.Type)][c.name]) for c in models[r.Region].coefficients]
        if any(v is None for _, v in values):
            assert r.prediction is None
        else:
            assert math.isclose(r.prediction, models[r.Region].intercept + sum(w * v for w, v in values), rel_tol=1e-9, abs_tol=1e-9)


def test_added_report_column_is_listed(spark, sf001, scratch):
    from pricecast.plans.panel import report_column_names
    from pricecast.sources import read_weekly_reports

    read_weekly_reports(spark, sf001).limit(5).withColumn("note", F.lit("x")).write.parquet(f"{scratch}/weekly_reports.parquet")
    names = {r.raw_name: r.clean_name for r in report_column_names(spark, scratch).collect()}
    assert names["note"] == "note" and names["year"] is None and names["plu_4046"] == "4046"
