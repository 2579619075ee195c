"""Clean weekly reports into the keyed panel.

A raw report row is good when its week date is a real date written
``yyyy-MM-dd``, its region is present and its type, trimmed and lower-cased,
is a known level. Good rows resolve per (Date, Region, Type): the latest
``loaded_at`` wins, ties to the larger ``report_id``. Exact copies share a
``report_id`` and collapse for free in that rule.

Resolution is a ``max(struct(loaded_at, report_id, ...))`` aggregate rather
than a ranking window: Spark combines it map-side, so a key or a report that
arrives a million times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricecast.functions.parsing import nan_to_null, strict_iso_date
from pricecast.schema import (
    DATE,
    DROPPED_REPORT_COLUMNS,
    LEVELS,
    MEASURES,
    PANEL_KEYS,
    RAW_MEASURES,
    REGION,
    REPORT_COLUMN_NAMES,
    TYPE,
)

BAD_DATE = "bad_date"
MISSING_REGION = "missing_region"
BAD_TYPE = "bad_type"


def clean_type(raw: Column) -> Column:
    return F.lower(F.trim(raw))


def rejection_reason(reports: DataFrame) -> Column:
    """The first check a raw report row fails, or null for a good row."""
    date = strict_iso_date(F.col("week_date"))
    region = F.col("region")
    level = clean_type(F.col("type"))
    return (
        F.when(date.isNull(), F.lit(BAD_DATE))
        .when(region.isNull() | (region == ""), F.lit(MISSING_REGION))
        .when(~F.coalesce(level.isin(*LEVELS), F.lit(False)), F.lit(BAD_TYPE))
    )


def tag_reports(reports: DataFrame) -> DataFrame:
    """Raw rows with their clean key columns and rejection reason.

    Column names are case-insensitive in Spark, so the raw type text is kept
    as ``type_text`` beside the clean ``Type``; ``Region`` is the raw region.
    """
    return reports.select(
        "report_id",
        "week_date",
        *RAW_MEASURES,
        "loaded_at",
        strict_iso_date(F.col("week_date")).alias(DATE),
        F.col("region").alias(REGION),
        F.col("type").alias("type_text"),
        clean_type(F.col("type")).alias(TYPE),
        rejection_reason(reports).alias("reason"),
    )


def good_reports(reports: DataFrame) -> DataFrame:
    return tag_reports(reports).where(F.col("reason").isNull())


def candidate_rows(good: DataFrame) -> DataFrame:
    """Good tagged rows as panel candidates: keys, report id, load time, clean measures."""
    return good.select(
        *PANEL_KEYS,
        "report_id",
        "loaded_at",
        *[F.col(raw).alias(clean) for raw, clean in zip(RAW_MEASURES, MEASURES)],
    )


def resolve_candidates(candidates: DataFrame, keep_report_id: bool = False) -> DataFrame:
    """One row per key: the latest ``loaded_at`` wins, ties to the larger report id.

    NaN measures become null. Idempotent: resolving a resolved panel together
    with new candidates gives the same result as resolving all raw rows.
    """
    won = candidates.groupBy(*PANEL_KEYS).agg(
        F.max(F.struct("loaded_at", "report_id", *[F.col(f"`{m}`") for m in MEASURES])).alias("w")
    )
    return won.select(
        *PANEL_KEYS,
        *[nan_to_null(F.col(f"w.`{m}`")).alias(m) for m in MEASURES],
        F.col("w.loaded_at").alias("loaded_at"),
        *([F.col("w.report_id").alias("report_id")] if keep_report_id else []),
    )


def resolve_panel(good: DataFrame, keep_report_id: bool = False) -> DataFrame:
    """One row per key from tagged good rows."""
    return resolve_candidates(candidate_rows(good), keep_report_id)


def clean_panel(reports: DataFrame) -> DataFrame:
    """The clean weekly panel keyed by (Date, Region, Type)."""
    return resolve_panel(good_reports(reports))


def panel_as_of(reports: DataFrame, as_of) -> DataFrame:
    """The clean panel as it stood at load time ``as_of`` (inclusive)."""
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return clean_panel(reports.where(F.col("loaded_at") <= ts))


def panel_history(reports: DataFrame) -> DataFrame:
    """Every state a panel key was ever in, with the load times between which it held.

    ``valid_to`` is the next state's ``valid_from``, null for the last. Of reports
    loaded at the same time only the one with the largest id ever showed.
    """
    states = candidate_rows(good_reports(reports)).groupBy(*PANEL_KEYS, "loaded_at").agg(
        F.max(F.struct("report_id", *[F.col(f"`{m}`") for m in MEASURES])).alias("w")
    )
    following = F.lead("loaded_at").over(Window.partitionBy(*PANEL_KEYS).orderBy("loaded_at"))
    return states.select(
        *PANEL_KEYS,
        *[nan_to_null(F.col(f"w.`{m}`")).alias(m) for m in MEASURES],
        "w.report_id",
        F.col("loaded_at").alias("valid_from"),
        following.alias("valid_to"),
    )


def panels_as_of(history: DataFrame, times: list) -> DataFrame:
    """The panel at each of some load times, told apart by ``as_of``, from one read of its history."""
    held = lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    moments = F.filter(F.array(*[F.lit(t).cast("timestamp") for t in times]), held)
    return history.select(F.explode(moments).alias("as_of"), *PANEL_KEYS, *[F.col(f"`{m}`") for m in MEASURES])


def quarantine(reports: DataFrame) -> DataFrame:
    """Distinct bad rows with the first reason each fails."""
    bad = tag_reports(reports).where(F.col("reason").isNotNull())
    return bad.groupBy("report_id").agg(
        F.any_value("reason").alias("reason"),
        F.any_value("week_date").alias("date_text"),
        F.any_value(REGION).alias("region"),
        F.any_value("type_text").alias("type"),
        F.any_value("loaded_at").alias("loaded_at"),
    )


def duplicate_rows(reports: DataFrame) -> DataFrame:
    """Report ids delivered more than once, with their number of copies."""
    return (
        reports.groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def parse_dates(reports: DataFrame) -> DataFrame:
    """Each distinct report's date text and its strictly parsed date."""
    return (
        reports.groupBy("report_id")
        .agg(F.any_value("week_date").alias("date_text"))
        .select("report_id", "date_text", strict_iso_date(F.col("date_text")).alias("report_date"))
    )


def revisions(reports: DataFrame) -> DataFrame:
    """Keys that received more than one distinct report, and the one kept.

    ``price_changed`` compares the kept raw price with the earliest-loaded
    report's, null-safe, so null equals null and NaN equals NaN.
    """
    good = good_reports(reports)
    # Collapse copies first so counting distinct reports is a plain count.
    reports_per_key = good.groupBy(*PANEL_KEYS, "report_id").agg(
        F.any_value("loaded_at").alias("loaded_at"), F.any_value("average_price").alias("price")
    )
    order = F.struct("loaded_at", "report_id", "price")
    agg = reports_per_key.groupBy(*PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(order).alias("kept"),
        F.min(order).alias("first"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *PANEL_KEYS,
        "versions",
        F.col("kept.report_id").alias("kept_report_id"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("kept.loaded_at").alias("last_loaded_at"),
        (~F.col("kept.price").eqNullSafe(F.col("first.price"))).alias("price_changed"),
    )


def revisions_since(reports: DataFrame, since: DataFrame) -> DataFrame:
    """Per region, how its clean panel changed after the ``registered_at`` that ``since`` gives it.

    Both states of a key come from one aggregate. A key that is present only
    now is late when the region already had a row of its week or a later one.
    """
    rows = candidate_rows(good_reports(reports)).join(since, REGION)
    version = F.struct("loaded_at", "report_id", *[nan_to_null(F.col(f"`{m}`")).alias(m) for m in MEASURES])
    order = F.struct("loaded_at", "report_id")
    by_then = F.col("loaded_at") <= F.col("registered_at")
    keys = rows.groupBy(*PANEL_KEYS).agg(
        F.max_by(version, order).alias("now"), F.max_by(F.when(by_then, version), F.when(by_then, order)).alias("old")
    )
    known = F.col("old").isNotNull()
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col("now")[m].eqNullSafe(F.col("old")[m])
    last_week = F.max(F.when(known, F.col(DATE))).over(Window.partitionBy(REGION))
    kind = (
        F.when(known & same, F.lit("same"))
        .when(known, F.lit("corrected"))
        .when(F.col(DATE) <= last_week, F.lit("late"))
        .otherwise(F.lit("new"))
    )
    count = lambda name: F.count(F.when(F.col("kind") == name, F.lit(1))).alias(f"{name}_rows")
    return keys.withColumn("kind", kind).groupBy(REGION).agg(
        F.count("old").alias("rows_then"),
        count("corrected"),
        count("late"),
        count("new"),
        F.max(F.when(F.col("kind") != "same", F.col("now.loaded_at"))).alias("last_change"),
    )


def panel_gaps(panel: DataFrame) -> DataFrame:
    """Span of each (Region, Type) series and its missing weeks on the 7-day grid."""
    series = Window.partitionBy(REGION, TYPE)
    with_first = panel.select(REGION, TYPE, DATE, F.min(DATE).over(series).alias("first_date"))
    on_grid = F.when(F.datediff(F.col(DATE), F.col("first_date")) % 7 == 0, F.lit(1))
    agg = with_first.groupBy(REGION, TYPE).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("weeks_present"),
        F.count(on_grid).alias("on_grid"),
    )
    grid = F.floor(F.datediff("last_date", "first_date") / 7) + 1
    return agg.select(
        REGION,
        TYPE,
        "first_date",
        "last_date",
        "weeks_present",
        (grid - F.col("on_grid")).cast("long").alias("weeks_missing"),
    )


def report_column_names(reports: DataFrame) -> DataFrame:
    """Each raw report column with its clean name, or null when dropped.

    Dropping is decided on the raw name before renaming. Two raw columns that
    would share a clean name fail the job.
    """
    rows = []
    seen: dict[str, str] = {}
    for pos, raw in enumerate(reports.columns, start=1):
        clean = None if raw in DROPPED_REPORT_COLUMNS else REPORT_COLUMN_NAMES.get(raw, raw)
        if clean is not None:
            if clean in seen:
                raise ValueError(f"columns {seen[clean]!r} and {raw!r} both clean to {clean!r}")
            seen[clean] = raw
        rows.append((pos, raw, clean))
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("raw_name", T.StringType(), False),
            T.StructField("clean_name", T.StringType(), True),
        ]
    )
    return reports.sparkSession.createDataFrame(rows, schema)


def panel_type_levels(panel: DataFrame) -> DataFrame:
    """The distinct Type values of the panel, numbered in ascending order.

    Clean rows only carry known levels, so the set is bounded by the level
    domain; ``collect_set`` merges per-task sets of at most that size.
    """
    levels = panel.agg(F.array_sort(F.collect_set(TYPE)).alias("levels"))
    return levels.select(F.posexplode("levels").alias("position", "level")).select(
        (F.col("position") + 1).cast("int").alias("position"), "level"
    )


def require_unique_keys(panel: DataFrame, keys=PANEL_KEYS) -> Column:
    """A column that raises when a key occurs twice; select it to enforce the check."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    return F.when(n > 1, F.raise_error(F.lit("duplicate panel key (Date, Region, Type)")))
