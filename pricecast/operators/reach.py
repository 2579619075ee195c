"""Which feature rows a changed panel row reaches, and which panel rows those are built from.

A feature row looks back over its own series: at fixed offsets for lags, and over a
run of rows for rolling statistics. A corrected row reaches the rows that have it at
one of these offsets. A row that is new between others also moves everything behind
it, so it reaches all rows up to the farthest offset. Both product types feed the
columns of a region's week, and a lending region's rows reach the same weeks of all
other regions. A new first week moves a region's trend index, so it reaches the
whole region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.config import FeatureConfig
from pricecast.schema import DATE, PANEL_KEYS, REGION, TYPE


def own_offsets(config: FeatureConfig) -> tuple[int, int]:
    """The nearest and farthest row behind a feature row that its own columns read."""
    nearest = min(config.lags, default=config.horizon)
    rolling = nearest + max(config.rolling_window_sizes, default=1) - 1
    return nearest, max(rolling, *config.lags) if config.lags else rolling


def _series(start: int, end: int):
    return Window.partitionBy(REGION, TYPE).orderBy(DATE).rowsBetween(start, end)


def _any(flag, window):
    return F.coalesce(F.bool_or(flag).over(window), F.lit(False))


def _reached(rows: DataFrame, nearest: int, farthest: int):
    """Whether a changed value or a new row lies where the row looks."""
    return _any("value", _series(-farthest, -nearest)) | _any("added", _series(-farthest, 0))


def reached_rows(panel: DataFrame, changed: DataFrame, config: FeatureConfig) -> DataFrame:
    """Keys of the feature rows that ``changed`` (keys, ``added``) can change, with ``first_date`` and ``reached`` for every panel row."""
    marks = changed.select(*PANEL_KEYS, "added", F.lit(True).alias("own"))
    rows = panel.select(*PANEL_KEYS).join(marks, list(PANEL_KEYS), "left").repartition(REGION)
    rows = rows.withColumns({"own": F.coalesce("own", F.lit(False)), "added": F.coalesce("added", F.lit(False))})
    rows = rows.withColumn("value", _any("own", Window.partitionBy(REGION, DATE)))
    region = Window.partitionBy(REGION)
    first, before = F.min(DATE).over(region), F.min(F.when(~F.col("added"), F.col(DATE))).over(region)
    moved = F.lit(config.trend_index) & ~first.eqNullSafe(before)
    rows = rows.withColumns({"first_date": first, "reached": F.col("own") | moved | _reached(rows, *own_offsets(config))})
    if config.aux_regions and config.aux_lags:
        lenders = rows.where(F.col(REGION).isin(*config.aux_regions))
        lent = lenders.withColumn("lent", _reached(lenders, min(config.aux_lags), max(config.aux_lags)))
        # At most one row per week and product type.
        lent = lent.where("lent").select(DATE, TYPE, F.lit(True).alias("lent")).distinct()
        rows = rows.join(F.broadcast(lent), [DATE, TYPE], "left")
        rows = rows.withColumn("reached", F.col("reached") | F.coalesce("lent", F.lit(False))).drop("lent")
    return rows.select(*PANEL_KEYS, "first_date", "reached")


def with_context(rows: DataFrame, config: FeatureConfig) -> DataFrame:
    """Of the rows that ``reached_rows`` marked, those reached and those that their features are built from."""
    _, farthest = own_offsets(config)
    read = _any("reached", _series(0, farthest))
    return rows.repartition(REGION).withColumn("read", read).withColumn("read", _any("read", Window.partitionBy(REGION, DATE))).where("read").drop("read")
