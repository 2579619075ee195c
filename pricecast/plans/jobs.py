"""Jobs that persist tables: the clean panel and quarantine, the feature table
with its level list and trend origins, incremental feature refresh, and the
training job with its run logs, traces, saved models and registry rows.

The panel and the feature table grow by versions: a refresh adds only the rows that
changed, and a stop at any point leaves the last complete version. Run tables have
a folder per run, so a rerun never doubles rows. Intermediate results are written
and read back rather than cached, which also cuts lineage: a lost executor
recomputes from the written table, not from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.models import grouped
from pricecast.models.saved import saved_trees
from pricecast.operators import evaluate, ingest, reach
from pricecast.operators.features import aux_specs, build_features, feature_names, feature_type
from pricecast.operators.registry import TREE_BACKEND, serving_models
from pricecast.plans import registration
from pricecast.schema import DATE, LEVELS, MEASURES, MODEL_REGISTRY_SCHEMA, PANEL_KEYS, REGION, TARGET, TYPE
from pricecast.sources import versions

# ---------------------------------------------------------------- ingest

PANEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(REGION, T.StringType()),
        T.StructField(TYPE, T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("report_id", T.LongType()),
    ]
)
QUARANTINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        *[T.StructField(name, T.StringType()) for name in ("reason", "date_text", "region", "type")],
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def run_ingest(reports: DataFrame, out: str) -> None:
    """Write the clean panel and the quarantine of bad rows as new whole versions."""
    panel = ingest.resolve_panel(ingest.good_reports(reports), keep_report_id=True)
    versions.publish(ingest.quarantine(reports), f"{out}/quarantine", whole=True)
    versions.publish(panel.select(*PANEL_TABLE_SCHEMA.names), f"{out}/panel", whole=True)


def read_panel(spark: SparkSession, out: str, until: int | None = None) -> DataFrame:
    return versions.read_version(spark, f"{out}/panel", PANEL_TABLE_SCHEMA, PANEL_KEYS, until)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return versions.read_version(spark, f"{out}/quarantine", QUARANTINE_TABLE_SCHEMA, ("report_id",))


def merge_late_reports(spark: SparkSession, late: DataFrame, out: str) -> None:
    """Add the panel rows that raw rows change, and nothing else, as a new version.

    Merging the same rows again finds nothing to add.
    """
    stored_panel = read_panel(spark, out)
    good = ingest.candidate_rows(ingest.good_reports(late))
    current = stored_panel.join(good.select(*PANEL_KEYS).distinct(), list(PANEL_KEYS), "left_semi")
    merged = ingest.resolve_candidates(current.unionByName(good), keep_report_id=True)
    known = current.select(*PANEL_KEYS, "loaded_at", "report_id")
    won = merged.join(known, [*PANEL_KEYS, "loaded_at", "report_id"], "left_anti")
    versions.upsert(won.select(*PANEL_TABLE_SCHEMA.names), f"{out}/panel", PANEL_TABLE_SCHEMA, PANEL_KEYS)


# ---------------------------------------------------------------- features


def feature_table_schema(config: FeatureConfig = DEFAULT_CONFIG) -> T.StructType:
    types = {"integer": T.IntegerType(), "long": T.LongType(), "boolean": T.BooleanType(), "double": T.DoubleType()}
    keys = [T.StructField(DATE, T.DateType()), T.StructField(REGION, T.StringType()), T.StructField(TYPE, T.StringType())]
    return T.StructType([*keys, T.StructField(TARGET, T.DoubleType()), *[T.StructField(n, types[feature_type(n)]) for n in feature_names(config)]])


def write_feature_table(spark: SparkSession, out: str, config: FeatureConfig = DEFAULT_CONFIG) -> None:
    """Build the feature table of the stored panel anew, with the level list and the trend origins beside it."""
    covered = versions.commits(spark, f"{out}/panel")[-1].number
    panel = read_panel(spark, out, covered)
    write_panel_facts(panel, out)
    versions.publish(build_features(panel, config), f"{out}/features", whole=True, covers=covered)


def write_panel_facts(panel: DataFrame, out: str) -> None:
    """The trend origin of each region and the list of product types, which belong to a feature table."""
    versions.publish(panel.groupBy(REGION).agg(F.min(DATE).alias("origin_date")), f"{out}/trend_origins", whole=True)
    versions.publish(ingest.panel_type_levels(panel), f"{out}/type_levels", whole=True)


def read_feature_table(spark: SparkSession, out: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    return versions.read_version(spark, f"{out}/features", feature_table_schema(config), PANEL_KEYS)


def update_feature_table(spark: SparkSession, out: str, config: FeatureConfig = DEFAULT_CONFIG) -> None:
    """Bring the feature table up to the stored panel, writing only rows that the panel's changes reach.

    The table remembers which version of the panel it covers, so an update that
    was stopped, or left out after a merge, is made good by the next one.
    """
    covered = versions.commits(spark, f"{out}/features")[-1].covers
    latest = versions.commits(spark, f"{out}/panel")[-1].number
    if covered == latest:
        return
    changed = versions.changed_rows(spark, f"{out}/panel", PANEL_TABLE_SCHEMA, PANEL_KEYS, covered)
    if changed is None:
        write_feature_table(spark, out, config)
        return
    panel, before = read_panel(spark, out, latest), read_panel(spark, out, covered)
    known = before.select(*PANEL_KEYS, F.lit(False).alias("added"))
    changed = changed.select(*PANEL_KEYS).join(known, list(PANEL_KEYS), "left").select(*PANEL_KEYS, F.coalesce("added", F.lit(True)).alias("added"))
    rows = reach.with_context(reach.reached_rows(panel, changed, config), config)
    needed = panel.join(rows, list(PANEL_KEYS))
    features = build_features(needed, config, carry=("reached", "first_date"), lending=panel, first_date="first_date").where("reached")
    write_panel_facts(panel, out)
    schema = feature_table_schema(config)
    columns = [F.col(f"`{name}`") for name in schema.names]
    versions.upsert(features.select(*columns), f"{out}/features", schema, PANEL_KEYS, covers=latest)


def refresh_features(
    spark: SparkSession, reports: DataFrame, out: str, cutoff, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build features as of ``cutoff``, merge later rows, and update the rows that they reach.

    The stored table then equals a full rebuild on all rows.
    """
    ts = F.lit(cutoff).cast("timestamp")
    run_ingest(reports.where(F.col("loaded_at") <= ts), out)
    write_feature_table(spark, out, config)
    merge_late_reports(spark, reports.where(F.col("loaded_at") > ts), out)
    update_feature_table(spark, out, config)
    return read_feature_table(spark, out, config)


# ---------------------------------------------------------------- training

REGISTRY_COLUMNS = MODEL_REGISTRY_SCHEMA.names


def signature_column(names_col: str = "feature_names", config: FeatureConfig = DEFAULT_CONFIG, levels=LEVELS):
    """A model's input signature (name, type) built from its feature names."""
    types = F.create_map(*[x for n in feature_names(config, levels) for x in (F.lit(n), F.lit(feature_type(n, levels)))])
    return F.transform(F.col(names_col), lambda n: F.struct(n.alias("name"), types[n].alias("type")))


def write_run(df: DataFrame, table: str, run_tag: str) -> DataFrame:
    """Write a run's rows of a table and return them read back; repeating the run replaces them."""
    path = f"{table}/run_tag={run_tag}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_training(
    spark: SparkSession,
    rows: DataFrame,
    registry_path: str,
    out: str,
    experiment: str,
    run_tag: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    registered_at=None,
    param_entries: DataFrame | None = None,
) -> DataFrame:
    """Fit, evaluate, refit, log and register one model per region.

    ``rows`` are feature rows with split and parameters; they are written once
    and every step reads them back. ``param_entries`` (region, key, value_text)
    gives the text of parameters that the models don't know. All tables have one
    folder per job run, which a rerun overwrites. Models are saved before
    their registry rows are appended; their versions are their own even if other
    jobs register at the same time. A run that is registered already keeps its
    version and gets no second row. Returns the summary of the runs.
    """
    from pricecast.operators import params as param_ops
    from pricecast.plans.training import fitted_names, metric_rows, run_id, training_summary

    def stored(df: DataFrame, table: str) -> DataFrame:
        return write_run(df, f"{out}/{table}", run_tag)

    names = fitted_names(config)
    excluded = {name: lender for name, lender, _, _ in aux_specs(config)}
    rows = stored(rows, "training_rows")
    results = stored(grouped.fit_regions(rows, names, excluded), "fit_results")

    registry = registration.read_registry(spark, registry_path)
    summary = stored(training_summary(results, experiment, run_tag), "trained")
    claimed = registration.claim_versions(spark, registry_path, summary).withColumnRenamed("version", "model_version")
    summary = stored(summary.join(claimed, ["model_name", "run_id"]).select(*summary.columns, "model_version"), "runs")

    run_ids = summary.select(REGION, "run_id")
    resolved = rows.select(REGION, *param_ops.PARAM_ORDER, "ignored_keys").dropDuplicates([REGION])
    raw = param_entries if param_entries is not None else spark.createDataFrame([], "region string, key string, value_text string")
    stored(param_ops.param_log_rows(resolved, raw, run_ids, experiment, param_ops.PARAM_ORDER), "run_params")
    stored(metric_rows(summary), "run_metrics")

    predicted = grouped.test_predictions(results).select(DATE, REGION, TYPE, "prediction")
    traced = rows.select(DATE, REGION, TYPE, "split", TARGET).join(predicted, [DATE, REGION, TYPE], "left")
    stored(evaluate.forecast_trace(traced, F.col("prediction")).join(run_ids, REGION), "forecast_trace")

    first = rows.groupBy(REGION).agg(
        F.min("origin_date").alias("origin"),
        F.min(F.struct(DATE, TYPE, F.struct(*[F.col(f"`{n}`") for n in names]).alias("fields"))).alias("first"),
    )
    models = results.where(F.col("model").isNotNull()).join(summary.select(REGION, "run_id", "model_name", "model_version"), REGION)
    if registered_at is None:
        # Later than every row there, even if another machine's clock ran ahead.
        last = registry.agg(F.max("registered_at").alias("last")).first()["last"]
        stamp = F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 SECOND"))
    else:
        stamp = F.lit(registered_at).cast("timestamp")
    saved = models.join(first, REGION).select(
        "model_name",
        F.col("model_version").alias("version"),
        F.col(REGION).alias("region"),
        "run_id",
        stamp.alias("registered_at"),
        F.lit(TREE_BACKEND).alias("backend"),
        F.lit(f"{out}/models/run_tag={run_tag}").alias("uri"),
        signature_column(config=config).alias("signature"),
        F.to_json("first.fields", {"ignoreNullFields": "false"}).alias("input_example"),
        grouped.feature_state(F.col("origin"), LEVELS).alias("feature_state"),
        F.lit(None).cast("double").alias("intercept"),
        F.lit(None).cast(MODEL_REGISTRY_SCHEMA["coefficients"].dataType).alias("coefficients"),
        F.col("model").alias("payload"),
        "feature_names",
    )
    new_rows = stored(saved, "models").select(*REGISTRY_COLUMNS).join(registry.select("run_id"), "run_id", "left_anti")
    new_rows.select(*REGISTRY_COLUMNS).write.mode("append").parquet(registry_path)
    return summary


def score_feature_rows_with_trees(
    spark: SparkSession, features: DataFrame, registry_path: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Feature rows scored by the tree models this library trained and registered."""
    registry = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(registry_path)
    models = saved_trees(serving_models(registry))
    if models is None:
        raise ValueError(f"no tree model serves in {registry_path}")
    scored = grouped.score_with_trees(features, models, feature_names(config))
    return scored.join(models.select(REGION, "model_name", F.col("version").alias("model_version")), REGION)
