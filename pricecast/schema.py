"""Column names, product-type levels and declared table schemas.

The panel is keyed by (Date, Region, Type) and carries nine measures. Raw
report columns are renamed to their clean names; the mapping is stated here
once so that every job, the quarantine and the column report agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "Date"
REGION = "Region"
TYPE = "Type"
TARGET = "AveragePrice"
PANEL_KEYS = (DATE, REGION, TYPE)

# The nine panel measures, in panel order: price, total volume, the three
# size codes, and bags in total and by bag size.
MEASURES = (
    "AveragePrice",
    "TotalVolume",
    "4046",
    "4225",
    "4770",
    "TotalBags",
    "SmallBags",
    "LargeBags",
    "XLargeBags",
)
PRICE = "AveragePrice"
VOLUME = "TotalVolume"
SUMMED_MEASURES = MEASURES[1:]

# Product-type levels, in ascending code-point order.
LEVELS = ("conventional", "organic")
COMBINED = "combined"

# Raw report column -> clean panel column. report_id and year are dropped.
REPORT_COLUMN_NAMES = {
    "week_date": "Date",
    "average_price": "AveragePrice",
    "total_volume": "TotalVolume",
    "plu_4046": "4046",
    "plu_4225": "4225",
    "plu_4770": "4770",
    "total_bags": "TotalBags",
    "small_bags": "SmallBags",
    "large_bags": "LargeBags",
    "xlarge_bags": "XLargeBags",
    "type": "Type",
    "region": "Region",
}
DROPPED_REPORT_COLUMNS = ("report_id", "year")
RAW_MEASURES = tuple(raw for raw, clean in REPORT_COLUMN_NAMES.items() if clean in MEASURES)

WEEKLY_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("week_date", T.StringType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("plu_4046", T.DoubleType()),
        T.StructField("plu_4225", T.DoubleType()),
        T.StructField("plu_4770", T.DoubleType()),
        T.StructField("total_bags", T.DoubleType()),
        T.StructField("small_bags", T.DoubleType()),
        T.StructField("large_bags", T.DoubleType()),
        T.StructField("xlarge_bags", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SIGNATURE_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
)
COEFFICIENTS_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("weight", T.DoubleType())])
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("backend", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("signature", SIGNATURE_TYPE),
        T.StructField("input_example", T.StringType()),
        T.StructField("feature_state", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", COEFFICIENTS_TYPE),
    ]
)

PARAM_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

FEATURE_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("lags", T.ArrayType(T.IntegerType())),
        T.StructField("aux_regions", T.ArrayType(T.StringType())),
        T.StructField("aux_features", T.ArrayType(T.StringType())),
        T.StructField("aux_lags", T.ArrayType(T.IntegerType())),
        T.StructField("rolling_window_sizes", T.ArrayType(T.IntegerType())),
        T.StructField("calendar", T.StringType()),
        T.StructField("trend_index", T.BooleanType()),
    ]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(REGION, T.StringType()),
        T.StructField(TYPE, T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def level_column(measure: str, level: str) -> str:
    """Name of a measure split by product type, measure first."""
    return f"{measure}_{level}"


def stage1_measure_columns() -> list[str]:
    """The 27 stage-one measure columns: per measure, both levels then combined."""
    out = []
    for m in MEASURES:
        out.extend(level_column(m, lv) for lv in (*LEVELS, COMBINED))
    return out


def pivot_columns() -> list[str]:
    return [level_column(m, lv) for m in MEASURES for lv in LEVELS]


def combined_columns() -> list[str]:
    return [level_column(m, COMBINED) for m in MEASURES]
