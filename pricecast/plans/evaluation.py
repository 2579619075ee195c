"""Evaluation jobs: hold-out split, time folds and baseline forecasts.

These jobs need only the keys, the price and one or two lagged prices, so
they start from stage one rather than the full feature table: the rows and
values are the same, without the other 40-odd features or the lender join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import evaluate
from pricecast.operators.features import lag_sql
from pricecast.operators.joins import by_region
from pricecast.operators.stage1 import quoted, stage1
from pricecast.plans.jobs import write_run
from pricecast.plans.panel import load_panel
from pricecast.schema import DATE, LEVELS, PANEL_KEYS, PRICE, REGION, TARGET, TYPE, level_column
from pricecast.session import new_run_dir

LAG = 4


def price_lags(spark: SparkSession, data_dir: str, lag: int = LAG) -> DataFrame:
    """Keys, price and the lagged own-type and combined prices of every panel row."""
    stage = stage1(by_region(load_panel(spark, data_dir)))
    sources = [level_column(PRICE, lv) for lv in (*LEVELS, "combined")]
    return stage.selectExpr(
        DATE, REGION, TYPE, quoted(TARGET), *[f"{lag_sql(src, lag)} AS {quoted(f'{src}_lag_{lag}')}" for src in sources]
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of each region's rows in time order is the test set."""
    return evaluate.holdout_split(by_region(load_panel(spark, data_dir).select(*PANEL_KEYS)))


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the same-as-four-weeks-ago forecast, per region."""
    return evaluate.naive_backtest(load_panel(spark, data_dir))


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding time-ordered validation folds with a gap for the horizon."""
    return evaluate.time_folds(by_region(load_panel(spark, data_dir).select(*PANEL_KEYS)))


def rolling_origin_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-forecast error on every fold of every region."""
    return evaluate.rolling_origin_naive_backtest(price_lags(spark, data_dir))


def forecast_trace(spark: SparkSession, data_dir: str, out: str | None = None, run_tag: str = "naive") -> DataFrame:
    """Training history, hold-out actuals and naive forecasts as one long table, with a partition per run below ``out``."""
    trace = evaluate.naive_forecast_trace(price_lags(spark, data_dir))
    return write_run(trace, f"{out or new_run_dir(spark, 'forecast_trace')}/forecast_trace", run_tag)


def linear_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region ridge line from the lagged combined price, scored on the hold-out."""
    return evaluate.linear_baseline_fit(price_lags(spark, data_dir))
