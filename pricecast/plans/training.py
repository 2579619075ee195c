"""Training jobs: one boosted-tree price model per region, evaluated on the
hold-out, refitted on all rows, logged and registered.

The feature table is built once for all regions, joined to each region's
resolved parameters, and fitted with one ``applyInPandas`` task per region.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.functions.metrics import array_mape, array_mse
from pricecast.models import grouped
from pricecast.operators import evaluate, params as param_ops, registry as reg
from pricecast.operators.features import aux_specs, build_features, feature_names
from pricecast.operators.joins import group_partitions
from pricecast.operators.params import PARAM_ORDER
from pricecast.plans.jobs import write_run
from pricecast.plans.panel import load_panel
from pricecast.schema import DATE, LEVELS, MODEL_REGISTRY_SCHEMA, REGION, TYPE
from pricecast.session import new_run_dir
from pricecast.sources import read_model_registry, read_param_entries, read_score_requests

DEFAULT_EXPERIMENT = "price_forecast"
MODEL_NAME_SUFFIX = "_PRICE_FORECAST"
# Parameters the boosted-tree backend applies; every resolved one is used.
APPLIED_PARAMS = PARAM_ORDER


def model_name(region) -> F.Column:
    return F.concat(region, F.lit(MODEL_NAME_SUFFIX))


def run_id(experiment: str, run_tag: str, region) -> F.Column:
    """A run id per (experiment, run tag, region): 32 hex digits, stable on rerun."""
    return F.md5(F.concat_ws("/", F.lit(experiment), F.lit(run_tag), region))


def new_run_tag() -> str:
    """A tag for one job run; pass it again to repeat that run."""
    return uuid.uuid4().hex


def fitted_names(config: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    """The model inputs in signature order."""
    return sorted(feature_names(config))


def resolved_params(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    regions = panel.select(REGION).distinct()
    typed = param_ops.typed_params(param_ops.latest_param_entries(read_param_entries(spark, data_dir)))
    return param_ops.resolve_params(regions, typed)


def training_rows(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    targets: tuple[str, ...] | DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Feature rows with hold-out split and their region's parameters, partitioned on Region for fitting.

    ``targets`` are the regions wanted, by name or as a frame with a Region column. ``entries`` is the parameter file to use, by default the folder's own.
    """
    panel = load_panel(spark, data_dir)
    if isinstance(targets, DataFrame):
        wanted = panel.join(targets, REGION, "left_semi")
    else:
        wanted = panel if targets is None else panel.where(F.col(REGION).isin(*targets))
    features = build_features(wanted, config, with_origin=True, lending=panel, partitions=group_partitions(spark))
    rows = evaluate.with_holdout(features)
    entries = read_param_entries(spark, data_dir) if entries is None else entries
    typed = param_ops.typed_params(param_ops.latest_param_entries(entries))
    # Both sides are keyed by Region and the rows are already partitioned on it,
    # so this join moves only the small parameter side.
    joined = rows.join(param_ops.params_by_region(typed), REGION, "left")
    return joined.select(*rows.columns, *param_ops.resolved_columns())


def exclusions(config: FeatureConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Lent column -> the lending region, which leaves it out of its own model."""
    return {name: lender for name, lender, _, _ in aux_specs(config)}


def fit_results(spark: SparkSession, data_dir: str, *fits: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The named fits of every region, by default both; see :func:`grouped.fit_evaluate_refit`."""
    rows = training_rows(spark, data_dir, config)
    return grouped.fit_regions(rows, fitted_names(config), exclusions(config), fits=fits or (grouped.HOLDOUT, grouped.REFIT), by_region=True)


def gbt_holdout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of every hold-out row, fitted on train rows."""
    results = fit_results(spark, data_dir, grouped.HOLDOUT).where(F.col("n_train") > 0)
    return grouped.test_predictions(results)


def gbt_refit(spark: SparkSession, data_dir: str, out: str | None = None, run_tag: str | None = None) -> DataFrame:
    """Boosted-tree model refitted on all rows of each region.

    Each model is saved below ``out`` with its feature order and, in
    ``feature_state``, its type levels, trend origin and way with missing values.
    """
    origins = load_panel(spark, data_dir).groupBy(REGION).agg(F.min(DATE).alias("origin_date"))
    results = fit_results(spark, data_dir, grouped.REFIT).where(F.col("n_fit") > 0).join(origins, REGION)
    saved = results.select(
        REGION, "n_fit", "n_features", "in_sample_mse", "feature_names", "model", grouped.feature_state(F.col("origin_date"), LEVELS).alias("feature_state")
    )
    results = write_run(saved, f"{out or new_run_dir(spark, 'gbt_refit')}/models", run_tag or new_run_tag())
    return results.select(REGION, "n_fit", "n_features", "in_sample_mse")


def training_summary(results: DataFrame, experiment: str, run_tag: str) -> DataFrame:
    """One row per trained region: run id, sizes, hold-out metrics and model name."""
    return results.where(F.col("n_train") > 0).select(
        REGION,
        run_id(experiment, run_tag, F.col(REGION)).alias("run_id"),
        "n_train",
        "n_test",
        array_mse(F.col("test_actual"), F.col("test_pred")).alias("test_mse"),
        array_mape(F.col("test_actual"), F.col("test_pred")).alias("test_mape"),
        model_name(F.col(REGION)).alias("model_name"),
    )


def publish_models(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_tag: str | None = None,
    targets: tuple[str, ...] | DataFrame | None = None,
    entries: DataFrame | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the training job below ``root``: run tables in ``tables``, the extended registry in ``registry``.

    The folder's own registry stays as it is; a copy of it is extended.
    ``entries`` is the parameter file to use, by default the folder's own.
    """
    from pricecast.plans import jobs

    entries = read_param_entries(spark, data_dir) if entries is None else entries
    registry = f"{root}/registry"
    read_model_registry(spark, data_dir).write.mode("ignore").parquet(registry)
    return jobs.run_training(
        spark,
        training_rows(spark, data_dir, config, targets, entries),
        registry,
        f"{root}/tables",
        DEFAULT_EXPERIMENT,
        run_tag or new_run_tag(),
        config,
        param_entries=param_ops.latest_param_entries(entries),
    )


def train_region_models(spark: SparkSession, data_dir: str, targets: tuple[str, ...] | None = None) -> DataFrame:
    """Fit, evaluate, refit, save and register one model per region; returns the runs."""
    summary = publish_models(spark, data_dir, new_run_dir(spark, "train_region_models"), targets=targets)
    return summary.select(REGION, "run_id", "n_train", "n_test", "test_mse", "test_mape", "model_name", "model_version")


def run_params_log(
    spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, run_tag: str | None = None, out: str | None = None
) -> DataFrame:
    """Every parameter handed to each region's model, and whether it applied; added to the run table below ``out``."""
    run_tag = run_tag or new_run_tag()
    panel = load_panel(spark, data_dir)
    resolved = resolved_params(spark, data_dir, panel)
    raw = param_ops.latest_param_entries(read_param_entries(spark, data_dir))
    runs = resolved.select(REGION, run_id(experiment, run_tag, F.col(REGION)).alias("run_id"))
    rows = param_ops.param_log_rows(resolved, raw, runs, experiment, APPLIED_PARAMS)
    return write_run(rows, f"{out or new_run_dir(spark, 'run_params_log')}/run_params", run_tag)


def metric_rows(summary: DataFrame) -> DataFrame:
    """Two metric rows per run from a training summary."""
    return summary.select(
        "run_id",
        REGION,
        F.explode(
            F.array(
                F.struct(F.lit("test_mse").alias("metric"), F.col("test_mse").alias("value")),
                F.struct(F.lit("test_mape").alias("metric"), F.col("test_mape").alias("value")),
            )
        ).alias("m"),
    ).select("run_id", REGION, "m.metric", "m.value")


def run_metrics_log(spark: SparkSession, data_dir: str, run_tag: str | None = None, out: str | None = None) -> DataFrame:
    """Each run's hold-out test_mse and test_mape as metric rows, added to the run table below ``out``."""
    tag = run_tag or new_run_tag()
    results = fit_results(spark, data_dir, grouped.HOLDOUT)
    rows = metric_rows(training_summary(results, DEFAULT_EXPERIMENT, tag))
    return write_run(rows, f"{out or new_run_dir(spark, 'run_metrics_log')}/run_metrics", tag)


def grouped_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-supplied estimator fitted once per region in parallel.

    Here the estimator is a one-feature ridge line on the lagged combined
    price; any object with ``fit`` and ``predict`` can take its place.
    """
    config = DEFAULT_CONFIG
    names = feature_names(config)
    column = names.index(f"AveragePrice_combined_lag_{min(config.lags)}")
    rows = evaluate.with_holdout(build_features(load_panel(spark, data_dir), config))
    ridge = lambda params, seed: grouped.RidgeLine(1.0, column)
    results = grouped.fit_regions(rows, names, {}, ridge, fits=(grouped.HOLDOUT,), by_region=True)
    return grouped.test_predictions(results.where(F.col("n_train") > 0))


def tree_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register one tree model per region, then score every feature row with it.

    Runs the whole training job (run logs, trace, saved models, registry rows)
    into a fresh folder under the shared checkpoint folder, and returns the
    backfilled predictions with the model name and version that made them.
    """
    from pricecast.plans import jobs

    root = new_run_dir(spark, "tree_model_backfill")
    jobs.run_training(spark, training_rows(spark, data_dir), f"{root}/registry", f"{root}/tables", DEFAULT_EXPERIMENT, new_run_tag())
    features = spark.read.parquet(f"{root}/tables/training_rows")
    scored = jobs.score_feature_rows_with_trees(spark, features, f"{root}/registry")
    return scored.select(DATE, REGION, TYPE, "actual", "model_name", F.col("model_version").cast("int"), "prediction")


def train_and_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model per region, then answer all requests with the extended registry.

    Writes predictions, responses and rejected requests beside the training
    tables and returns the predictions read back.
    """
    from pricecast.streaming import scoring

    root = new_run_dir(spark, "train_and_serve_requests")
    publish_models(spark, data_dir, root)
    registry = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(f"{root}/registry")
    scoring.score_batch(read_score_requests(spark, data_dir), 0, reg.serving_models(registry), f"{root}/answers")
    return scoring.read_predictions(spark, f"{root}/answers")
