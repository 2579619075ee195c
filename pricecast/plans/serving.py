"""Serving jobs: resolve the registry, validate and score requests and feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.calendar import weeks_between
from pricecast.functions.parsing import strict_iso_date
from pricecast.operators import evaluate, ingest, registry as reg, requests as req
from pricecast.operators.features import build_features, feature_names, future_feature_rows as future_rows, future_panel_rows
from pricecast.plans.features import feature_rows
from pricecast.plans.panel import load_panel
from pricecast.schema import DATE, MEASURES, PANEL_KEYS, REGION, TARGET, TYPE
from pricecast.session import new_run_dir
from pricecast.sources import read_model_registry, read_score_requests, read_weekly_reports, versions
from pricecast.streaming import scoring


def serving_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.serving_models(read_model_registry(spark, data_dir))


def registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name: versions, latest version and the next version number."""
    return reg.registry_versions(read_model_registry(spark, data_dir))


def latest_usable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one model serving each region."""
    return reg.latest_usable_models(read_model_registry(spark, data_dir))


def unusable_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model names whose latest version cannot serve, with the first reason."""
    return reg.unusable_models(read_model_registry(spark, data_dir))


def model_input_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, required input fields of each serving model."""
    return reg.model_input_schema(read_model_registry(spark, data_dir))


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.checked_requests(read_score_requests(spark, data_dir), serving_models(spark, data_dir))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each parseable request."""
    return req.request_records(read_score_requests(spark, data_dir))


def request_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record field with its text and lenient numeric reading."""
    return req.record_fields(request_records(spark, data_dir))


def validate_request_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Accepted or rejected, with the first failing reason, per request; rejected ones are written with their errors."""
    out = out or new_run_dir(spark, "validate_request_records")
    # Stored, so that both results come from one check of the requests.
    checked = versions.written(req.validation_summary(checked_requests(spark, data_dir), "problems"), f"{out}/checked")
    versions.publish(req.rejected_requests(checked), f"{out}/rejected", whole=True)
    return checked.drop("problems")


def rejected_record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing field of every checkable request, with why it fails."""
    return req.rejected_details(checked_requests(spark, data_dir))


def reject_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for regions that no usable model serves."""
    return req.unknown_region_requests(read_score_requests(spark, data_dir), serving_models(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every record of accepted requests scored by its region's serving model.

    Predictions, responses and rejected requests are written below ``out``.
    """
    out = out or new_run_dir(spark, "score_requests")
    scoring.score_batch(read_score_requests(spark, data_dir), 0, serving_models(spark, data_dir), out)
    return scoring.read_predictions(spark, out)


def prediction_responses(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One response per accepted request: its predictions in record order, written with its JSON text."""
    responses = req.accepted_predictions(checked_requests(spark, data_dir))
    text = F.to_json(F.struct("region", "prediction")).alias("response")
    responses = versions.written(
        responses.select("request_id", "region", "prediction", text), f"{out or new_run_dir(spark, 'prediction_responses')}/responses"
    )
    return responses.drop("response")


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical feature rows scored by their region's serving model."""
    scored = req.score_feature_table(
        feature_rows(spark, data_dir), serving_models(spark, data_dir), feature_names()
    )
    return scored.select(
        DATE, REGION, TYPE, F.col(TARGET).alias("actual"), "model_name", F.col("model_version").cast("int"), "prediction"
    )


def forecast_four_weeks_ahead(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecasts for the four weeks after each series' last observed week, written below ``out``."""
    future = future_rows(load_panel(spark, data_dir))
    scored = req.score_feature_table(future, serving_models(spark, data_dir), feature_names())
    forecasts = scored.select(DATE, REGION, TYPE, "step", "model_name", F.col("model_version").cast("int"), "prediction")
    return versions.written(forecasts, f"{out or new_run_dir(spark, 'forecast_four_weeks_ahead')}/forecasts")


def forecast_with_ranges(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.9, out: str | None = None) -> DataFrame:
    """Four-week forecasts, each with the range that its region's hold-out errors support, written below ``out``.

    The trend index counts from the origin that the serving model was trained with,
    so that reports delivered later for earlier weeks don't move it; only models
    that came without one use the panel's.
    """
    panel = load_panel(spark, data_dir)
    observed = panel.select(*PANEL_KEYS, *[F.col(f"`{m}`") for m in MEASURES], F.lit(None).cast("int").alias("step"))
    features = build_features(observed.unionByName(future_panel_rows(panel)), carry=("step",), with_origin=True)
    models = serving_models(spark, data_dir)
    stored = strict_iso_date(F.get_json_object("feature_state", "$.time_origin"))
    trained = features.join(models.select(REGION, stored.alias("trained_from")), REGION)
    trained = trained.withColumn("TimeIndex", weeks_between(F.col(DATE), F.coalesce("trained_from", "origin_date")))
    past = req.score_feature_table(evaluate.with_holdout(trained.where("step IS NULL")), models, feature_names())
    errors = past.where("split = 'test'").select(REGION, (F.col(TARGET) - F.col("prediction")).alias("error")).where("error IS NOT NULL")
    spread = errors.groupBy(REGION).agg(F.percentile("error", F.array(F.lit(low), F.lit(high))).alias("q"))
    scored = req.score_feature_table(trained.where("step IS NOT NULL"), models, feature_names()).join(spread, REGION, "left")
    forecasts = scored.select(
        DATE, REGION, TYPE, "model_name", F.col("model_version").cast("int"), "TimeIndex", "prediction",
        (F.col("prediction") + F.col("q")[0]).alias("lower"), (F.col("prediction") + F.col("q")[1]).alias("upper"),
    )
    return versions.written(forecasts, f"{out or new_run_dir(spark, 'forecast_with_ranges')}/forecasts")


def compare_models_to_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving model versus naive forecast on the same hold-out rows, per region."""
    features = evaluate.with_holdout(feature_rows(spark, data_dir))
    scored = req.score_feature_table(features, serving_models(spark, data_dir), feature_names())
    test = scored.where(F.col("split") == "test").withColumn("naive", evaluate.naive_forecast())
    usable = F.col(TARGET).isNotNull() & F.col("prediction").isNotNull() & F.col("naive").isNotNull()
    a = F.when(usable, F.col(TARGET))
    out = test.groupBy(REGION).agg(
        F.count(F.when(usable, F.lit(1))).alias("scored_rows"),
        *[c for c in evaluate.error_summary(a, F.when(usable, F.col("prediction")), "model_")[1:]],
        *[c for c in evaluate.error_summary(a, F.when(usable, F.col("naive")), "naive_")[1:]],
    )
    better = F.when(F.col("model_mse").isNotNull() & F.col("naive_mse").isNotNull(), F.col("model_mse") < F.col("naive_mse"))
    return out.select(REGION, "scored_rows", "model_mse", "naive_mse", "model_mape", "naive_mape", better.alias("model_better"))


def request_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, retries and delivery delays per region and day."""
    return req.request_latency_summary(read_score_requests(spark, data_dir))


def model_drift_report(spark: SparkSession, data_dir: str, recent_weeks: int = 4, factor: float = 2.0) -> DataFrame:
    """Each serving model's error on its region's latest weeks beside its earlier hold-out error.

    A model needs retraining when the recent mean squared error exceeds
    ``factor`` times the hold-out's. The recent weeks don't count as hold-out.
    """
    features = evaluate.with_holdout(feature_rows(spark, data_dir))
    scored = req.score_feature_table(features, serving_models(spark, data_dir), feature_names())
    return evaluate.drift_report(scored, recent_weeks, factor)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and model input, the values clients send beside those of the training features."""
    values = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"`{n}`").cast("double").alias("value")) for n in feature_names()])
    trained = feature_rows(spark, data_dir).select(REGION, F.explode(values).alias("v")).select(REGION, "v.*")
    return req.value_shift(req.served_values(checked_requests(spark, data_dir)), trained)


def revisions_since_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per serving model, the panel rows corrected, late or new since its registration."""
    models = serving_models(spark, data_dir).select(REGION, "model_name", F.col("version").alias("model_version"), "registered_at")
    reports = read_weekly_reports(spark, data_dir)
    return ingest.revisions_since(reports, models.select(REGION, "registered_at")).join(models, REGION, "right").select(
        REGION,
        "model_name",
        "model_version",
        "registered_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_then", "corrected_rows", "late_rows", "new_rows")],
        "last_change",
    )
