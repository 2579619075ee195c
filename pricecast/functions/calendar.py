"""Calendar terms of a date.

Cyclical terms map a periodic count x with period p to sin(2*pi*x/p) and
cos(2*pi*x/p). The weekday counts Monday as 0; the ISO week runs 1-53 over a
period of 52, so week 53 encodes like week 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# (term, count expression, period) of the cyclical calendar terms.
CYCLICAL_TERMS = (
    ("Month", F.month, 12),
    ("DayofWeek", F.weekday, 7),
    ("WeekofYear", F.weekofyear, 52),
    ("Quarter", F.quarter, 4),
)


CYCLICAL_NAMES = ("Year", "Day", *[f"{n}{f}" for n, _, _ in CYCLICAL_TERMS for f in ("Sin", "Cos")])
BASIC_NAMES = ("Year", "Month", "Day", "DayofWeek", "WeekofYear", "Quarter")


def calendar_names(mode: str = "cyclical") -> tuple[str, ...]:
    """Column names of a calendar mode, without building any expression."""
    return {"cyclical": CYCLICAL_NAMES, "basic": BASIC_NAMES}.get(mode, ())


def cyclical_columns(date: Column) -> dict[str, Column]:
    out: dict[str, Column] = {
        "Year": F.year(date).cast("int"),
        "Day": F.dayofmonth(date).cast("int"),
    }
    for name, count, period in CYCLICAL_TERMS:
        angle = F.lit(2 * math.pi) * count(date) / F.lit(float(period))
        out[f"{name}Sin"] = F.sin(angle)
        out[f"{name}Cos"] = F.cos(angle)
    return out


def basic_columns(date: Column) -> dict[str, Column]:
    """Plain integer calendar terms, for configurations without cyclical terms."""
    return {
        "Year": F.year(date).cast("int"),
        "Month": F.month(date).cast("int"),
        "Day": F.dayofmonth(date).cast("int"),
        "DayofWeek": F.weekday(date).cast("int"),
        "WeekofYear": F.weekofyear(date).cast("int"),
        "Quarter": F.quarter(date).cast("int"),
    }


def calendar_columns(date: Column, mode: str = "cyclical") -> dict[str, Column]:
    if mode == "cyclical":
        return cyclical_columns(date)
    if mode == "basic":
        return basic_columns(date)
    return {}


def weeks_between(later: Column, earlier: Column) -> Column:
    """Whole weeks from ``earlier`` to ``later``, floor-divided."""
    return F.floor(F.datediff(later, earlier) / F.lit(7)).cast("long")


# SQL names of the counting functions behind the cyclical terms.
_SQL_COUNTS = {"Month": "month", "DayofWeek": "weekday", "WeekofYear": "weekofyear", "Quarter": "quarter"}


def calendar_sql(date: str = "`Date`", mode: str = "cyclical") -> dict[str, str]:
    """The calendar terms as SQL expressions (same arithmetic as the Column form)."""
    if mode == "basic":
        return {
            "Year": f"CAST(year({date}) AS INT)",
            "Month": f"CAST(month({date}) AS INT)",
            "Day": f"CAST(dayofmonth({date}) AS INT)",
            "DayofWeek": f"CAST(weekday({date}) AS INT)",
            "WeekofYear": f"CAST(weekofyear({date}) AS INT)",
            "Quarter": f"CAST(quarter({date}) AS INT)",
        }
    if mode != "cyclical":
        return {}
    out = {"Year": f"CAST(year({date}) AS INT)", "Day": f"CAST(dayofmonth({date}) AS INT)"}
    for name, _, period in CYCLICAL_TERMS:
        angle = f"{2 * math.pi!r}D * {_SQL_COUNTS[name]}({date}) / {float(period)!r}D"
        out[f"{name}Sin"] = f"sin({angle})"
        out[f"{name}Cos"] = f"cos({angle})"
    return out
