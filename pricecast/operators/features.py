"""Feature table for every region at once.

From the clean panel: stage one (both levels and combined measures), lags
of every stage-one measure within each (Region, Type) series, lagged columns
lent by auxiliary regions and matched by (Date, Type), calendar terms, a
week index from the region's first date, trailing rolling statistics of the
lagged combined price, and one boolean column per product-type level.

Plan shape: the panel is hash-partitioned on Region once. Every window is
keyed by Region first ((Region, Date), (Region, Type), Region), so that one
exchange serves them all, and no group is larger than a region's history.
The auxiliary lender table has one row per (Date, Type), which the calendar
bounds, so it is broadcast.

Lags and rolling frames count rows, not weeks: a missing week is not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.functions.calendar import calendar_columns, calendar_sql, weeks_between
from pricecast.functions.calendar import calendar_names as calendar_mode_names
from pricecast.operators.joins import by_region
from pricecast.operators.stage1 import quoted, scoped, stage1
from pricecast.schema import COMBINED, DATE, LEVELS, MEASURES, REGION, TARGET, TYPE, level_column

INT_FEATURES = ("Year", "Day", "Month", "DayofWeek", "WeekofYear", "Quarter")
LONG_FEATURES = ("TimeIndex",)


def series_window():
    """Rows of one (Region, Type) series in date order (a missing date sorts last)."""
    return Window.partitionBy(REGION, TYPE).orderBy(F.col(DATE).asc_nulls_last())


def lag_specs(config: FeatureConfig = DEFAULT_CONFIG) -> list[tuple[str, str, int]]:
    """(output name, source column, offset) of the own-series lags."""
    out = []
    for m in MEASURES:
        for lv in (*LEVELS, COMBINED):
            src = level_column(m, lv)
            out.extend((f"{src}_lag_{k}", src, k) for k in config.lags)
    return out


def aux_specs(config: FeatureConfig = DEFAULT_CONFIG) -> list[tuple[str, str, str, int]]:
    """(output name, lending region, source column, offset) of lent columns."""
    return [
        (f"{a}_{f}_lag_{k}", a, f, k)
        for a in config.aux_regions
        for f in config.aux_features
        for k in config.aux_lags
    ]


def rolling_names(config: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    out = []
    for n in config.rolling_window_sizes:
        if config.legacy_rolling:
            out.append(f"rolling_{n}_mean")
        else:
            out.extend(f"rolling_{n}_{s}" for s in ("mean", "std", "max", "min"))
    return out


def calendar_names(config: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    return list(calendar_mode_names(config.calendar))


def indicator_names(levels=LEVELS) -> list[str]:
    return [f"Type_{lv}" for lv in levels]


def feature_names(config: FeatureConfig = DEFAULT_CONFIG, levels=LEVELS) -> list[str]:
    """All feature columns in table order."""
    return [
        *[name for name, _, _ in lag_specs(config)],
        *[name for name, _, _, _ in aux_specs(config)],
        *calendar_names(config),
        *(["TimeIndex"] if config.trend_index else []),
        *rolling_names(config),
        *indicator_names(levels),
    ]


def feature_type(name: str, levels=LEVELS) -> str:
    """Signature type of a feature column."""
    if name in INT_FEATURES:
        return "integer"
    if name in LONG_FEATURES:
        return "long"
    if name in indicator_names(levels):
        return "boolean"
    return "double"


SERIES_WINDOW = f"PARTITION BY {REGION}, {TYPE} ORDER BY {DATE} ASC NULLS LAST"
REGION_WINDOW = f"PARTITION BY {REGION}"


def lag_sql(source: str, k: int, scope: tuple[str, ...] = ()) -> str:
    """The column ``k`` rows earlier in the row's (Region, Type) series."""
    return f"lag({quoted(source)}, {k}) OVER ({scoped(SERIES_WINDOW, scope)})"


def lag_matrix(stage: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each stage-one measure column lagged by row offsets within its series."""
    return stage.selectExpr(
        DATE, REGION, TYPE, *[f"{lag_sql(src, k)} AS {quoted(name)}" for name, src, k in lag_specs(config)]
    )


def aux_lender(stage: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per (Date, Type) holding each lending region's lagged columns.

    The value at a date is the lender's column k rows earlier in its own
    (region, Type) series, so a gap in the borrowing series changes nothing.
    """
    specs = aux_specs(config)
    lenders = stage.where(F.col(REGION).isin(*config.aux_regions))
    lagged = lenders.selectExpr(*scope, DATE, REGION, TYPE, *[f"{lag_sql(f, k, scope)} AS {quoted(name)}" for name, _, f, k in specs])
    return lagged.groupBy(*scope, DATE, TYPE).agg(
        *[F.expr(f"max(CASE WHEN {REGION} = '{a}' THEN {quoted(name)} END)").alias(name) for name, a, _, _ in specs]
    )


def attach_aux(
    frame: DataFrame, lender: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Left-join lent columns on (Date, Type); a lender's own rows get null.

    The lender table has one row per week and type level, so the calendar
    bounds it whatever the number of regions, and it is always broadcast.
    """
    specs = aux_specs(config)
    joined = frame.join(F.broadcast(lender), [*scope, DATE, TYPE], "left")
    return joined.withColumns(
        {name: F.when(F.col(REGION) != F.lit(a), F.col(quoted(name))) for name, a, _, _ in specs}
    )


def rolling_sql(source: str, config: FeatureConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()) -> dict[str, str]:
    """Trailing n-row statistics, null unless all n frame values are present."""
    out: dict[str, str] = {}
    src = quoted(source)
    for n in config.rolling_window_sizes:
        frame = f"{scoped(SERIES_WINDOW, scope)} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
        full = f"count({src}) OVER ({frame}) = {n}"
        stat = lambda fn: f"CASE WHEN {full} THEN {fn}({src}) OVER ({frame}) END"
        if config.legacy_rolling:
            # The original single rolling feature: its mean-named column holds the minimum.
            out[f"rolling_{n}_mean"] = stat("min")
            continue
        out[f"rolling_{n}_mean"] = stat("avg")
        out[f"rolling_{n}_std"] = stat("stddev_samp")
        out[f"rolling_{n}_max"] = stat("max")
        out[f"rolling_{n}_min"] = stat("min")
    return out


def indicator_sql(levels=LEVELS) -> dict[str, str]:
    return {f"Type_{lv}": f"coalesce({TYPE} = '{lv}', false)" for lv in levels}


def trend_index(panel: DataFrame) -> DataFrame:
    """Weeks since the region's first date, over both types."""
    origin = F.min(DATE).over(Window.partitionBy(REGION))
    return panel.select(DATE, REGION, TYPE, origin.alias("origin_date")).withColumn(
        "TimeIndex", weeks_between(F.col(DATE), F.col("origin_date"))
    )


def calendar_table(panel: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar terms of each distinct panel date."""
    dates = panel.select(DATE).distinct()
    return dates.select(DATE, *[c.alias(n) for n, c in calendar_columns(F.col(DATE), config.calendar).items()])


def build_features(
    panel: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    carry: tuple[str, ...] = (),
    levels=LEVELS,
    with_origin: bool = False,
    lending: DataFrame | None = None,
    partitions: int | None = None,
    first_date: str = DATE,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """The feature table: keys, target and features, one row per panel row.

    ``carry`` names extra panel columns passed through unchanged. Warm-up
    rows keep null features; no row is dropped and no value filled.
    ``lending`` is the panel that auxiliary regions lend from, where ``panel``
    holds only some rows; ``first_date`` then names a carried column with each
    region's first date. ``partitions`` sets the number of region
    partitions for a job that goes on to fit models on them. ``scope`` names
    carried columns that tell apart several panels in one frame, each of which
    gets its features as if it were alone.
    """
    stage = stage1(by_region(panel, partitions=partitions), carry, scope)
    kept = [DATE, REGION, TYPE, quoted(TARGET), *[quoted(c) for c in carry]]
    lagged = stage.selectExpr(*kept, *[f"{lag_sql(src, k, scope)} AS {quoted(name)}" for name, src, k in lag_specs(config)])
    extra = {}
    if config.rolling_window_sizes:
        extra.update(rolling_sql(config.rolling_column, config, scope))
    extra.update(calendar_sql(quoted(DATE), config.calendar))
    extra["origin_date"] = f"min({first_date}) OVER ({scoped(REGION_WINDOW, scope)})"
    extra.update(indicator_sql(levels))
    enriched = lagged.selectExpr("*", *[f"{sql} AS {quoted(n)}" for n, sql in extra.items()])
    if config.trend_index:
        enriched = enriched.selectExpr("*", f"CAST(floor(datediff({DATE}, origin_date) / 7) AS BIGINT) AS TimeIndex")
    if aux_specs(config):
        lenders = (panel if lending is None else lending).where(F.col(REGION).isin(*config.aux_regions))
        enriched = attach_aux(enriched, aux_lender(stage1(lenders.repartition(REGION), scope, scope), config, scope), config, scope)
    keep_origin = ["origin_date"] if with_origin else []
    names = [quoted(n) for n in feature_names(config, levels)]
    return enriched.selectExpr(DATE, REGION, TYPE, *[quoted(c) for c in carry], quoted(TARGET), *names, *keep_origin)


def feature_columns_by_region(panel: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, levels=LEVELS) -> DataFrame:
    """Per region, its model's input features sorted by code point, with types.

    A lending region does not borrow from itself, so its own lent columns
    are left out of its list.
    """
    specs = aux_specs(config)
    names = sorted(feature_names(config, levels))
    own = {name: a for name, a, _, _ in specs}
    catalog = F.array(
        *[
            F.struct(
                F.lit(n).alias("name"),
                F.lit(feature_type(n, levels)).alias("type"),
                F.lit(own.get(n)).cast("string").alias("lender"),
            )
            for n in names
        ]
    )
    regions = panel.select(REGION).distinct()
    usable = F.filter(catalog, lambda f: f["lender"].isNull() | (f["lender"] != F.col(REGION)))
    return regions.select(REGION, F.posexplode(usable).alias("pos", "f")).select(
        REGION,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"),
        F.col("f.type").alias("type"),
    )


def region_input_example(features: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, levels=LEVELS) -> DataFrame:
    """Each region's first feature row by (Date, Type): the stored input example."""
    names = feature_names(config, levels)
    first = features.groupBy(REGION).agg(
        F.min(F.struct(DATE, TYPE, *names)).alias("r")
    )
    return first.select(F.col(f"r.{DATE}").alias(DATE), REGION, F.col(f"r.{TYPE}").alias(TYPE), *[F.col(f"r.`{n}`").alias(n) for n in names])


def future_panel_rows(panel: DataFrame, steps: int = 4, scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows dated 1..steps weeks after each series' last date, measures null."""
    last = panel.groupBy(*scope, REGION, TYPE).agg(F.max(DATE).alias("_last"))
    fut = last.select(*scope, REGION, TYPE, "_last", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    return fut.select(
        *scope,
        F.date_add(F.col("_last"), F.col("step") * 7).alias(DATE),
        REGION,
        TYPE,
        *[F.lit(None).cast(T.DoubleType()).alias(m) for m in MEASURES],
        F.col("step").cast("int").alias("step"),
    )


def future_feature_rows(panel: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, steps: int = 4) -> DataFrame:
    """Feature rows for the ``steps`` weeks after each series' last observed week.

    The panel is extended with empty rows and featurised as a whole, so lags
    reach back into observed rows and lent columns match the lender's own
    extended rows.
    """
    observed = panel.select(DATE, REGION, TYPE, *MEASURES, F.lit(None).cast("int").alias("step"))
    extended = observed.unionByName(future_panel_rows(panel, steps))
    feats = build_features(extended, config, carry=("step",))
    return feats.where(F.col("step").isNotNull())
