"""The weekly production cycle: ingest, retrain what has become worse, publish, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.models import grouped
from pricecast.models.saved import saved_trees
from pricecast.operators import evaluate, registry as reg, requests as req
from pricecast.operators.features import build_features, feature_names, future_feature_rows
from pricecast.plans.panel import ingest_reports
from pricecast.plans.training import new_run_tag, publish_models
from pricecast.schema import DATE, MODEL_REGISTRY_SCHEMA, PANEL_KEYS, REGION, TYPE
from pricecast.session import new_run_dir
from pricecast.sources import read_model_registry, read_weekly_reports, versions


def score_rows(features: DataFrame, models: DataFrame) -> DataFrame:
    """Feature rows scored by their region's serving model, whether linear or stored as trees."""
    scored = req.score_feature_table(features, models, feature_names())
    trees = saved_trees(models)
    if trees is None:
        return scored
    by_trees = grouped.score_with_trees(features, trees, feature_names()).select(*PANEL_KEYS, F.col("prediction").alias("by_trees"))
    joined = scored.join(by_trees, list(PANEL_KEYS), "left")
    return joined.withColumn("prediction", F.coalesce("prediction", "by_trees")).drop("by_trees")


def regions_to_retrain(panel: DataFrame, future: DataFrame, models: DataFrame) -> DataFrame:
    """Panel regions without a serving model, with one that has become worse, or with one that can't forecast."""
    missing = panel.select(REGION).distinct().join(models, REGION, "left_anti")
    drift = evaluate.drift_report(score_rows(evaluate.with_holdout(build_features(panel)), models))
    finite = F.abs("prediction") < F.lit(float("inf"))  # NaN counts as greater than every number
    silent = score_rows(future, models).where(~F.coalesce(finite, F.lit(False)))
    return missing.union(drift.where("needs_retraining").select(REGION)).union(silent.select(REGION)).distinct()


def weekly_forecast_run(spark: SparkSession, data_dir: str, out: str | None = None, run_tag: str | None = None) -> DataFrame:
    """Ingest the reports, retrain only the regions that need it, publish their models, and forecast four weeks everywhere.

    Panel, quarantine, run logs, models, the extended registry and the forecasts are
    written below ``out``. Which regions need training depends on the folder's own
    registry, which stays as it is, so a run repeated with the same ``out`` and
    ``run_tag`` makes the same choice and registers no model twice. A region that
    needs a model but has no price to learn from gets no forecast.
    """
    out = out or new_run_dir(spark, "weekly_forecast_run")
    panel = ingest_reports(read_weekly_reports(spark, data_dir), out)
    future = versions.written(future_feature_rows(panel), f"{out}/future_rows")
    models = reg.serving_models(read_model_registry(spark, data_dir))
    due = versions.written(regions_to_retrain(panel, future, models), f"{out}/regions_to_retrain")
    retrained = due.limit(0)
    if not due.isEmpty():
        retrained = publish_models(spark, data_dir, out, run_tag or new_run_tag(), targets=due).select(REGION)
        models = reg.serving_models(spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(f"{out}/registry"))
    untrained = due.join(retrained, REGION, "left_anti")
    scored = score_rows(future.join(untrained, REGION, "left_anti"), models)
    forecasts = scored.join(retrained.withColumn("retrained", F.lit(True)), REGION, "left").select(
        DATE, REGION, TYPE, F.coalesce("retrained", F.lit(False)).alias("retrained"),
        "model_name", F.col("model_version").cast("int").alias("model_version"), "prediction",
    )
    return versions.written(forecasts, f"{out}/forecasts")
