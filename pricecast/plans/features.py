"""Feature jobs: the full model table and each of its feature blocks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.operators import features as feat
from pricecast.operators.calendar_lags import build_calendar_features
from pricecast.operators.stage1 import stage1
from pricecast.plans.jobs import write_panel_facts
from pricecast.plans.panel import load_panel
from pricecast.schema import PANEL_KEYS, REGION
from pricecast.session import new_run_dir
from pricecast.sources import read_param_entries, versions


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage1(load_panel(spark, data_dir).repartition(REGION))


def feature_rows(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys, price target and every feature, for all regions at once."""
    return feat.build_features(load_panel(spark, data_dir), config)


def build_feature_table(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG, out: str | None = None
) -> DataFrame:
    """The feature rows, written below ``out`` with the level list and each region's trend origin beside them."""
    out = out or new_run_dir(spark, "build_feature_table")
    write_panel_facts(load_panel(spark, data_dir), out)
    return versions.written(feature_rows(spark, data_dir, config), f"{out}/features")


def calendar_feature_table(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG, out: str | None = None
) -> DataFrame:
    """The same table with lags and rolling statistics counted in calendar weeks, so that missing weeks don't shift them."""
    rows = build_calendar_features(load_panel(spark, data_dir), config)
    return versions.written(rows, f"{out or new_run_dir(spark, 'calendar_feature_table')}/features")


def lag_matrix(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every non-target stage-one measure lagged by rows within its series."""
    return feat.lag_matrix(_stage(spark, data_dir), config)


def aux_lags(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Columns lent by the auxiliary regions, matched by (Date, Type)."""
    panel = load_panel(spark, data_dir)
    stage = stage1(panel.repartition(REGION))
    lender = feat.aux_lender(stage1(panel.repartition(REGION)), config)
    names = [name for name, _, _, _ in feat.aux_specs(config)]
    return feat.attach_aux(stage.select(*PANEL_KEYS), lender, config).select(*PANEL_KEYS, *names)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar terms of every distinct panel date."""
    return feat.calendar_table(load_panel(spark, data_dir))


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks since each region's first observed date."""
    return feat.trend_index(load_panel(spark, data_dir).repartition(REGION))


def _rolling(spark: SparkSession, data_dir: str, config: FeatureConfig) -> DataFrame:
    lagged = feat.lag_matrix(_stage(spark, data_dir), replace(config, lags=(min(config.lags),)))
    cols = feat.rolling_sql(config.rolling_column, config)
    return lagged.selectExpr(*PANEL_KEYS, *[f"{sql} AS {n}" for n, sql in cols.items()])


def rolling_stats(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing mean, sample deviation, max and min of the lagged combined price."""
    return _rolling(spark, data_dir, replace(config, legacy_rolling=False))


def rolling_legacy(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The original single rolling feature: its mean-named column holds the minimum."""
    return _rolling(spark, data_dir, replace(config, legacy_rolling=True))


def type_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean column per product-type level."""
    panel = load_panel(spark, data_dir)
    return panel.selectExpr(*PANEL_KEYS, *[f"{sql} AS {n}" for n, sql in feat.indicator_sql().items()])


def feature_columns(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region, the ordered input features and their types."""
    return feat.feature_columns_by_region(load_panel(spark, data_dir), config)


def target_region_features(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...] | None = None, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Feature rows of the target regions only; lenders still lend.

    Without explicit targets, the regions that have tuned parameters are
    the targets, as in the training job.
    """
    panel = load_panel(spark, data_dir)
    if targets is None:
        tuned = read_param_entries(spark, data_dir).select(F.col("region").alias(REGION)).distinct()
        wanted = panel.join(tuned, REGION, "left_semi")
    else:
        wanted = panel.where(F.col(REGION).isin(*targets))
    return feat.build_features(wanted, config, lending=panel)


def region_input_example(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each region's first feature row, stored with its model as an example."""
    return feat.region_input_example(feature_rows(spark, data_dir, config), config)


def future_feature_rows(spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows for the four weeks after each series' last week."""
    return feat.future_feature_rows(load_panel(spark, data_dir), config, steps=config.horizon)
