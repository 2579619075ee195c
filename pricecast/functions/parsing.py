"""Strict and lenient parsing of text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DIGITS_PATTERN = r"^[0-9]+$"
# A decimal or scientific number with an optional sign: 5, -3, 0.25, .5, 1e-3.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strict_iso_date(text: Column) -> Column:
    """The calendar date of text written exactly ``yyyy-MM-dd``, else null.

    No trimming and no other formats; impossible dates such as February 30
    or day 40 give null instead of an error.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def nan_to_null(c: Column) -> Column:
    """Missing numbers are null in Spark; NaN would otherwise spread through sums."""
    return F.when(~F.isnan(c), c)


def number_kind(text: Column) -> Column:
    """'long' for all-digit text, 'double' for other numbers, else 'text'.

    The rule of the parameter file: a leading sign or point always means a
    double, so '-3' is the double -3.0.
    """
    return (
        F.when(text.isNull(), F.lit("text"))
        .when(text.rlike(DIGITS_PATTERN), F.lit("long"))
        .when(text.rlike(NUMBER_PATTERN), F.lit("double"))
        .otherwise(F.lit("text"))
    )


def lenient_double(text: Column) -> Column:
    """A number read from text that is a decimal or scientific number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
