"""The feature table with look-backs counted in calendar weeks instead of rows.

Where a week is missing from a series, a lag by rows reaches a week further back
than it says. Here every lag is the value of exactly so many weeks before, or null,
whichever product types were reported then, and a rolling statistic needs every week
of its span. Both are window frames over day numbers, within the rows of a region
that fall on the same day of the week, so the partitioning on Region serves them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.functions.calendar import calendar_sql
from pricecast.operators.features import REGION_WINDOW, aux_specs, feature_names, indicator_sql, lag_specs
from pricecast.operators.joins import by_region
from pricecast.operators.stage1 import quoted, stage1
from pricecast.schema import COMBINED, DATE, PRICE, REGION, TARGET, TYPE, level_column

_DAY = f"datediff({DATE}, DATE'1970-01-04')"


def _weeks_back(most: int, least: int) -> str:
    """The rows of a region from ``most`` to ``least`` weeks before a row's date."""
    return f"(PARTITION BY {REGION}, pmod({_DAY}, 7) ORDER BY {_DAY} RANGE BETWEEN {7 * most} PRECEDING AND {7 * least} PRECEDING)"


def _rolling_sql(config: FeatureConfig) -> dict[str, str]:
    """Statistics of the combined price over n weeks, each counted once; null unless all are there."""
    nearest, out = min(config.lags, default=config.horizon), {}
    for n in config.rolling_window_sizes:
        weeks = _weeks_back(nearest + n - 1, nearest)
        for name, call in (("mean", "avg"), ("std", "stddev_samp"), ("max", "max"), ("min", "min")):
            out[f"rolling_{n}_{name}"] = f"CASE WHEN count(week_price) OVER {weeks} = {n} THEN {call}(week_price) OVER {weeks} END"
    return out


def build_calendar_features(panel: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per panel row, with the columns of the feature table."""
    stage = stage1(by_region(panel))
    price = quoted(level_column(PRICE, COMBINED))
    # Both types of a week carry its combined price; one of them stands for the week.
    once = f"CASE WHEN {TYPE} = min({TYPE}) OVER (PARTITION BY {REGION}, {DATE}) THEN {price} END AS week_price"
    columns = {name: f"max({quoted(source)}) OVER {_weeks_back(k, k)}" for name, source, k in lag_specs(config)}
    columns |= _rolling_sql(config) | calendar_sql(quoted(DATE), config.calendar) | indicator_sql()
    if config.trend_index:
        columns["TimeIndex"] = f"CAST(floor(datediff({DATE}, min({DATE}) OVER ({REGION_WINDOW})) / 7) AS BIGINT)"
    built = stage.selectExpr("*", once).selectExpr(DATE, REGION, TYPE, quoted(TARGET), *[f"{sql} AS {quoted(name)}" for name, sql in columns.items()])
    for name, lender, source, k in aux_specs(config):
        weekly = stage1(panel.where(F.col(REGION) == lender)).groupBy(F.date_add(DATE, 7 * k).alias(DATE))
        lent = weekly.agg(F.max(quoted(source)).alias(name))  # a row per week, which the calendar bounds
        built = built.join(F.broadcast(lent), DATE, "left").withColumn(name, F.when(F.col(REGION) != lender, F.col(quoted(name))))
    return built.select(DATE, REGION, TYPE, TARGET, *[F.col(quoted(n)) for n in feature_names(config)])
