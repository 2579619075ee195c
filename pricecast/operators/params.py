"""Tuned model parameters: read, type and resolve per region.

Entries arrive in file order; per region the latest entry that is a JSON
object replaces earlier ones as a whole. Text values become integers when
all digits, decimals when they read as a number, and stay text otherwise.
Every panel region then gets eight typed parameters, falling back to
defaults for missing or unusable values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.json_text import unmarked, with_marked_numbers
from pricecast.functions.parsing import number_kind
from pricecast.schema import REGION

# Boosted-tree parameter defaults: regularisation and learning settings used
# when a region has no usable tuned value.
DEFAULT_PARAMS = {
    "reg_lambda": 1.0,
    "learning_rate": 0.3,
    "max_depth": 6,
    "colsample_bytree": 1.0,
    "reg_alpha": 0.0,
    "subsample": 1.0,
    "gamma": 0.0,
    "n_estimators": 100,
}
PARAM_ORDER = tuple(DEFAULT_PARAMS)
INTEGER_PARAMS = {"max_depth": 0, "n_estimators": 1}  # name -> smallest allowed value


def latest_param_entries(entries: DataFrame) -> DataFrame:
    """(region, entry_id, key, value_text) of each region's latest JSON-object entry."""
    parsed = entries.select("entry_id", "region", F.from_json(with_marked_numbers(F.col("params")), "map<string,string>").alias("m"))
    won = (
        parsed.where(F.col("m").isNotNull())
        .groupBy("region")
        .agg(F.max_by(F.struct("entry_id", "m"), F.col("entry_id")).alias("w"))
    )
    return won.select(
        "region", F.col("w.entry_id").alias("entry_id"), F.explode("w.m").alias("key", "value_text")
    ).withColumn("value_text", unmarked(F.col("value_text")))


def typed_params(rows: DataFrame) -> DataFrame:
    """Adds kind ('long', 'double' or 'text') and the typed value columns."""
    text = F.col("value_text")
    kind = number_kind(text)
    return rows.select(
        "region",
        "key",
        "value_text",
        kind.alias("kind"),
        F.when(kind == "long", text.try_cast("long")).alias("value_long"),
        F.when(kind == "double", text.try_cast("double")).alias("value_double"),
    )


def _usable(name: str, kind: Column, as_long: Column, as_double: Column) -> Column:
    """The typed value of one parameter if it is usable, else null."""
    if name in INTEGER_PARAMS:
        return F.when((kind == "long") & (as_long >= INTEGER_PARAMS[name]), as_long.try_cast("int"))
    num = F.when(kind == "long", as_long.cast("double")).when(kind == "double", as_double)
    if name == "learning_rate":
        ok = num > 0
    elif name in ("subsample", "colsample_bytree"):
        ok = (num > 0) & (num <= 1)
    else:
        ok = num >= 0
    return F.when(ok, num)


def params_by_region(typed: DataFrame) -> DataFrame:
    """One row per region with an entry: each known parameter's typed value, other keys."""
    known = list(PARAM_ORDER)
    return typed.groupBy(F.col("region").alias(REGION)).agg(
        *[
            F.max(F.when(F.col("key") == k, F.struct("kind", "value_long", "value_double"))).alias(f"_{k}")
            for k in known
        ],
        F.array_sort(F.collect_list(F.when(~F.col("key").isin(*known), F.col("key")))).alias("_ignored"),
        F.lit(True).alias("_has_entry"),
    )


def resolved_columns() -> list[Column]:
    """The eight parameters, ``used_defaults`` and ``ignored_keys`` of a row joined
    (left) to :func:`params_by_region`; a region without an entry gets defaults."""
    known = list(PARAM_ORDER)
    cols, defaulted = [], []
    for k in known:
        v = _usable(k, F.col(f"_{k}.kind"), F.col(f"_{k}.value_long"), F.col(f"_{k}.value_double"))
        default = F.lit(DEFAULT_PARAMS[k]).cast("int" if k in INTEGER_PARAMS else "double")
        cols.append(F.coalesce(v, default).alias(k))
        defaulted.append(v.isNull())
    any_default = F.lit(False)
    for d in defaulted:
        any_default = any_default | d
    used_defaults = F.col("_has_entry").isNull() | any_default
    return [
        *cols,
        used_defaults.alias("used_defaults"),
        F.coalesce(F.col("_ignored"), F.array().cast("array<string>")).alias("ignored_keys"),
    ]


def resolve_params(regions: DataFrame, typed: DataFrame) -> DataFrame:
    """Eight typed parameters per region, defaults where missing or unusable.

    ``regions`` has one row per Region; ``typed`` is the output of
    :func:`typed_params`. ``ignored_keys`` lists other keys of the winning
    entry in ascending order.
    """
    joined = regions.select(REGION).join(params_by_region(typed), REGION, "left")
    return joined.select(REGION, *resolved_columns())


def param_log_rows(
    resolved: DataFrame, raw: DataFrame, run_ids: DataFrame, experiment: str, applied_keys: tuple[str, ...]
) -> DataFrame:
    """One row per region and parameter handed to the model, plus ignored keys.

    ``run_ids`` has (Region, run_id); ``raw`` is the output of
    :func:`latest_param_entries`, whose value text is logged for ignored keys.
    """
    def text(k: str) -> Column:
        return F.col(k).cast("string")

    entries = F.array(
        *[
            F.struct(F.lit(k).alias("key"), text(k).alias("value"), F.lit(k in applied_keys).alias("applied"))
            for k in PARAM_ORDER
        ]
    )
    base = resolved.join(run_ids, REGION, "inner")
    known = base.select(
        F.lit(experiment).alias("experiment"), "run_id", REGION, F.explode(entries).alias("e")
    ).select("experiment", "run_id", REGION, "e.key", "e.value", "e.applied")
    ignored = (
        base.select("run_id", REGION, F.explode("ignored_keys").alias("key"))
        .join(raw.select(F.col("region").alias(REGION), "key", F.col("value_text").alias("value")), [REGION, "key"], "left")
        .select(F.lit(experiment).alias("experiment"), "run_id", REGION, "key", "value", F.lit(False).alias("applied"))
    )
    return known.unionByName(ignored)
