"""Stage one: both product types side by side, plus combined measures.

For a (Date, Region) the two product-type rows are pivoted into
``<measure>_<level>`` columns and rolled up into ``<measure>_combined``:
volumes sum, and the combined price is the volume-weighted mean price.

The same aggregate expressions serve two shapes: a grouped aggregate (one
row per region-week) and a window over (Region, Date) (one row per panel
row, which is stage one). The window form needs no join back to the panel.
Expressions are written as SQL text and handed to Spark in one call per
projection, which keeps building a wide plan cheap on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.schema import (
    COMBINED,
    DATE,
    LEVELS,
    MEASURES,
    PRICE,
    REGION,
    TARGET,
    TYPE,
    VOLUME,
    combined_columns,
    level_column,
    pivot_columns,
)

DUPLICATE_KEY_MESSAGE = "repeated (Date, Region, Type) key in the panel"
WEEK_WINDOW = f"PARTITION BY {REGION}, {DATE}"


def quoted(name: str) -> str:
    """A column name as a SQL identifier (measure names may start with digits)."""
    return "`" + name.replace("`", "``") + "`"


def scoped(window: str, scope: tuple[str, ...]) -> str:
    """The window kept within one panel, where a frame holds several."""
    return window.replace("PARTITION BY ", "PARTITION BY " + "".join(f"{quoted(c)}, " for c in scope), 1)


def _agg(call: str, window: str | None) -> str:
    return call if window is None else f"{call} OVER ({window})"


def level_value_sql(measure: str, level: str, window: str | None = None) -> str:
    """Aggregate: the measure from the row of one level (null when absent)."""
    return _agg(f"max(CASE WHEN {TYPE} = '{level}' THEN {quoted(measure)} END)", window)


def duplicate_sql(window: str | None = None) -> str:
    """Aggregate: true when some level has more than one row in the group."""
    counts = ", ".join(_agg(f"count(CASE WHEN {TYPE} = '{lv}' THEN 1 END)", window) for lv in LEVELS)
    return f"greatest({counts}) > 1"


def combined_sql(measure: str, window: str | None = None) -> str:
    """Aggregate: the combined measure of a region-week.

    The price is sum(price * volume) over rows with both present, divided by
    the sum of present volumes; null when that sum is zero, so a row with a
    missing price still weighs in the denominator. Other measures sum their
    present values, 0 when none are present.
    """
    if measure == PRICE:
        p, v = quoted(PRICE), quoted(VOLUME)
        num = f"coalesce({_agg(f'sum(CASE WHEN {p} IS NOT NULL AND {v} IS NOT NULL THEN {p} * {v} END)', window)}, 0D)"
        den = f"coalesce({_agg(f'sum({v})', window)}, 0D)"
        return f"CASE WHEN {den} != 0 THEN try_divide({num}, {den}) END"
    return f"CAST(coalesce({_agg(f'sum({quoted(measure)})', window)}, 0D) AS DOUBLE)"


def guarded_sql(check: str, value: str) -> str:
    """``value``, raising instead when ``check`` holds; the output depends on it."""
    return f"CASE WHEN {check} THEN raise_error('{DUPLICATE_KEY_MESSAGE}') ELSE {value} END"


def combined_rollup(panel: DataFrame) -> DataFrame:
    """One row per (Date, Region) with the nine combined measures."""
    return panel.groupBy(DATE, REGION).agg(
        *[F.expr(combined_sql(m)).alias(level_column(m, COMBINED)) for m in MEASURES]
    )


def type_pivot(panel: DataFrame) -> DataFrame:
    """One row per (Date, Region) with each measure split by level.

    A repeated (Date, Region, Type) key raises rather than picking a row.
    """
    cols = pivot_columns()
    agg = panel.groupBy(DATE, REGION).agg(
        F.expr(duplicate_sql()).alias("_dup"),
        *[F.expr(level_value_sql(m, lv)).alias(level_column(m, lv)) for m in MEASURES for lv in LEVELS],
    )
    return agg.selectExpr(DATE, REGION, f"{guarded_sql('_dup', quoted(cols[0]))} AS {quoted(cols[0])}", *[quoted(c) for c in cols[1:]])


def stage1(panel: DataFrame, carry: tuple[str, ...] = (), scope: tuple[str, ...] = ()) -> DataFrame:
    """The 31-column stage-one table: one row per panel row.

    Computed with aggregate windows over (Region, Date), which hold at most
    one row per level, so no join back to the panel is needed. The caller
    decides the partitioning; a hash partitioning on Region satisfies it.
    ``carry`` names extra panel columns passed through unchanged; ``scope`` names
    those of them that tell apart several panels in one frame.
    """
    w = scoped(WEEK_WINDOW, scope)
    return panel.selectExpr(
        DATE,
        REGION,
        f"{guarded_sql(duplicate_sql(w), TYPE)} AS {TYPE}",
        quoted(TARGET),
        *[quoted(c) for c in carry],
        *[f"{level_value_sql(m, lv, w)} AS {quoted(level_column(m, lv))}" for m in MEASURES for lv in LEVELS],
        *[f"{combined_sql(m, w)} AS {quoted(level_column(m, COMBINED))}" for m in MEASURES],
    )


STAGE1_COLUMNS = (DATE, REGION, TYPE, TARGET, *pivot_columns(), *combined_columns())
