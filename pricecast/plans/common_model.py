"""Jobs around one price model for all regions: answer for regions without a model of
their own, and find out whether separate models pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.config import DEFAULT_CONFIG
from pricecast.models import grouped
from pricecast.models.common import CommonModel, fit_common_model, load_common_model
from pricecast.operators import requests as req
from pricecast.operators.features import build_features, feature_columns_by_region
from pricecast.operators.params import DEFAULT_PARAMS, PARAM_ORDER
from pricecast.plans.panel import load_panel
from pricecast.plans.serving import serving_models
from pricecast.plans.training import exclusions, fitted_names, training_rows
from pricecast.schema import DATE, MODEL_REGISTRY_SCHEMA, PANEL_KEYS, REGION, TARGET
from pricecast.session import new_run_dir
from pricecast.sources import read_score_requests, versions
from pricecast.streaming import scoring


def without_own_loans(features: DataFrame) -> DataFrame:
    """Feature rows in which a region that lends a column to others doesn't have it itself."""
    lent = {name: F.when(F.col(REGION) != lender, F.col(f"`{name}`")) for name, lender in exclusions(DEFAULT_CONFIG).items()}
    return features.withColumns(lent)


def train_common_model(spark: SparkSession, data_dir: str, path: str, params: dict | None = None) -> CommonModel | None:
    """Fit one model on the feature rows of all regions, save it at ``path`` and read it back; None without any price."""
    features = versions.written(without_own_loans(build_features(load_panel(spark, data_dir))), f"{path}/training_rows")
    model = fit_common_model(features, fitted_names(), TARGET, params)
    if model is None:
        return None
    model.save(path)
    return load_common_model(spark, path)


def answer_every_region(spark: SparkSession, data_dir: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Every record of accepted requests scored, by the common model where a region has no usable model of its own.

    Such a region must be in the panel; its records are checked against the feature
    columns of a model it would get. All other requests are answered or rejected as
    usual. Predictions and rejected requests are written below ``out``. If no region
    has a price to learn from, there is no common model and nothing falls back to it.
    """
    out = out or new_run_dir(spark, "answer_every_region")
    requests, models = read_score_requests(spark, data_dir), serving_models(spark, data_dir)
    common = train_common_model(spark, data_dir, f"{out}/common_model", params)
    signature = F.array_sort(F.collect_list(F.struct("position", "name", "type")))
    signatures = feature_columns_by_region(load_panel(spark, data_dir)).groupBy(REGION).agg(signature.alias("s"))
    stand_ins = signatures.join(models, REGION, "left_anti").select(
        REGION,
        F.lit("common").alias("model_name"),
        F.lit(None).cast("int").alias("version"),
        F.transform("s", lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"))).alias("signature"),
        F.lit(None).cast("double").alias("intercept"),
        F.lit(None).cast(MODEL_REGISTRY_SCHEMA["coefficients"].dataType).alias("coefficients"),
    )
    stand_ins = versions.written(stand_ins if common else stand_ins.limit(0), f"{out}/stand_ins")
    uncovered = stand_ins.select(F.col(REGION).alias("region"))

    own = requests.join(uncovered, "region", "left_anti")
    checked = req.checked_requests(own, models)
    answers = req.prediction_rows(scoring.answered(checked, own, models)).withColumn("fallback", F.lit(False))
    rejected = req.rejected_requests(checked)
    if common:
        checked = req.checked_requests(requests.join(uncovered, "region", "left_semi"), stand_ins)
        rejected = rejected.unionByName(req.rejected_requests(checked))
        scored = common.predict(req.accepted_fields(checked, [name for name, _ in common.inputs]))
        nameless = {"model_name": F.lit(None).cast("string"), "model_version": F.lit(None).cast("int"), "fallback": F.lit(True)}
        answers = answers.unionByName(scored.withColumns(nameless).select(answers.columns))
    versions.publish(rejected, f"{out}/rejected", whole=True)
    columns = ["request_id", "pos", "region", "fallback", "model_name", "model_version", "prediction"]
    return versions.written(answers.select(columns), f"{out}/predictions")


def pooled_versus_regional_models(spark: SparkSession, data_dir: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Errors of one model of all regions and of each region's own model on the same latest weeks.

    The last fifth of all dates is the test part for both. The pooled model has the
    default parameters, or ``params``; a region's own model has the region's. Both
    kinds' parameters and errors are written below ``out``.
    """
    out = out or new_run_dir(spark, "pooled_versus_regional_models")
    rows = without_own_loans(training_rows(spark, data_dir)).where(F.col(TARGET).isNotNull())
    rows = versions.written(rows, f"{out}/rows")
    dates = sorted(r[0] for r in rows.select(DATE).distinct().collect())  # bounded by the calendar
    first_test = dates[len(dates) - -(-len(dates) // 5)] if dates else None
    rows = rows.withColumn("split", F.when(F.col(DATE) >= F.lit(first_test).cast("date"), "test").otherwise("train"))
    test = rows.where("split = 'test'")

    fits = grouped.fit_regions(rows, fitted_names(), exclusions(), fits=(grouped.HOLDOUT,))
    regional = grouped.test_predictions(fits).select(*PANEL_KEYS, F.col("prediction").alias("regional"))
    pooled = fit_common_model(rows.where("split = 'train'"), fitted_names(), TARGET, params)
    scored = pooled.predict(test, "pooled") if pooled else test.withColumn("pooled", F.lit(None).cast("double"))
    errors = scored.select(*PANEL_KEYS, TARGET, "pooled").join(regional, list(PANEL_KEYS), "left").groupBy(REGION).agg(
        F.count(F.lit(1)).alias("test_rows"),
        *[F.avg((F.col(kind) - F.col(TARGET)) ** 2).alias(f"{kind}_mse") for kind in ("pooled", "regional")],
    )
    used = {**DEFAULT_PARAMS, **(params or {})}
    of_all = spark.range(1).select(F.lit(None).cast("string").alias(REGION), *[F.lit(used[k]).cast(rows.schema[k].dataType).alias(k) for k in PARAM_ORDER])
    of_regions = rows.select(REGION, *PARAM_ORDER).dropDuplicates([REGION])
    versions.publish(of_all.union(of_regions), f"{out}/params", whole=True)
    return versions.written(errors.withColumn("pooled_better", F.col("pooled_mse") < F.col("regional_mse")), f"{out}/errors")
