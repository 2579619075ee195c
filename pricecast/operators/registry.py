"""Model registry: versions per name and the one model serving each region.

The registry is a table of (model_name, version) rows. For each name only
its highest version counts; that row serves when it has a region tag, a
signature and loadable coefficients. An unusable latest version takes its
name out of service: an earlier version is never used instead. Among usable
rows sharing a region, the latest registration wins, ties to the greater
name. All steps are aggregates, so they combine map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.schema import REGION

NO_REGION_TAG = "no_region_tag"
NO_SIGNATURE = "no_signature"
LOAD_ERROR = "load_error"
TREE_BACKEND = "boosted_trees"

# Signature type -> Spark type of the field records are checked against.
SPARK_TYPE_OF_SIGNATURE = {
    "string": "string",
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "binary": "binary",
    "map": "variant",
    "array": "variant",
    "struct": "variant",
}

_MODEL_FIELDS = (
    "model_name", "version", "region", "run_id", "registered_at", "backend", "uri", "signature", "intercept", "coefficients",
    "feature_state",
)


def registry_versions(registry: DataFrame) -> DataFrame:
    """Per model name: version count, latest version and the next version number."""
    latest = registry.groupBy("model_name").agg(
        F.count_distinct("version").alias("versions"),
        F.max_by(F.struct("version", "registered_at"), F.col("version")).alias("l"),
    )
    return latest.select(
        "model_name",
        "versions",
        F.col("l.version").alias("latest_version"),
        F.col("l.registered_at").alias("latest_registered_at"),
        (F.col("l.version") + 1).cast("int").alias("next_version"),
    )


def latest_versions(registry: DataFrame) -> DataFrame:
    """The highest-version row of each model name."""
    won = registry.groupBy("model_name").agg(
        F.max_by(F.struct(*[c for c in _MODEL_FIELDS if c != "model_name"]), F.col("version")).alias("l")
    )
    return won.select("model_name", "l.*")


def skip_reason() -> Column:
    """First reason a registry row cannot serve, or null when it can."""
    return (
        F.when(F.col("region").isNull() | (F.col("region") == ""), F.lit(NO_REGION_TAG))
        .when(F.col("signature").isNull() | (F.size("signature") == 0), F.lit(NO_SIGNATURE))
        .when(~loadable(), F.lit(LOAD_ERROR))
    )


def loadable() -> Column:
    """A linear model needs its intercept and coefficients; a tree model its stored uri."""
    linear = F.col("intercept").isNotNull() & F.col("coefficients").isNotNull()
    trees = (F.col("backend") == F.lit(TREE_BACKEND)) & F.col("uri").isNotNull()
    return linear | F.coalesce(trees, F.lit(False))


def unusable_models(registry: DataFrame) -> DataFrame:
    latest = latest_versions(registry).withColumn("skip_reason", skip_reason())
    return latest.where(F.col("skip_reason").isNotNull()).select("model_name", "version", "skip_reason")


def serving_models(registry: DataFrame) -> DataFrame:
    """One row per served region with the chosen model and its coefficients."""
    usable = latest_versions(registry).where(skip_reason().isNull())
    won = usable.groupBy(F.col("region").alias(REGION)).agg(
        F.max_by(
            F.struct(*[c for c in _MODEL_FIELDS if c != "region"]),
            F.struct("registered_at", "model_name"),
        ).alias("m")
    )
    return won.select(REGION, "m.*").withColumn("n_features", F.size("signature").cast("int"))


def models_in_service(registry: DataFrame, moments: DataFrame) -> DataFrame:
    """The model that served each region at each of ``moments`` (Region, due, further columns).

    A version stands for its name from its registration until a higher one is
    registered. Of the names that stand for a region at a moment, the latest
    registered serves, as in :func:`serving_models`; a moment without one gives no row.
    """
    rows = registry.select(*_MODEL_FIELDS).where("registered_at IS NOT NULL").dropDuplicates(["model_name", "version"])
    so_far = Window.partitionBy("model_name").orderBy("registered_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    highest = rows.withColumn("highest", F.max("version").over(so_far)).where("version = highest").drop("highest")
    until = F.lead("registered_at").over(Window.partitionBy("model_name").orderBy("registered_at"))
    standing = highest.withColumn("until", until).where(skip_reason().isNull()).withColumnRenamed("region", REGION)
    due = moments["due"]
    met = moments.join(standing, REGION).where((F.col("registered_at") <= due) & (F.col("until").isNull() | (due < F.col("until"))))
    fields = F.struct(*[c for c in _MODEL_FIELDS if c != "region"])
    won = met.groupBy(*moments.columns).agg(F.max_by(fields, F.struct("registered_at", "model_name")).alias("m"))
    return won.select(*moments.columns, "m.*")


def latest_usable_models(registry: DataFrame) -> DataFrame:
    return serving_models(registry).select(
        REGION, "model_name", "version", "registered_at", "run_id", "uri", "n_features"
    )


def model_input_schema(registry: DataFrame) -> DataFrame:
    """Each serving model's signature as typed, required fields in stored order."""
    sig = serving_models(registry).select(REGION, F.posexplode("signature").alias("pos", "f"))
    sig_type = F.lower(F.col("f.type"))
    spark_type = F.lit("string")
    for k, v in reversed(list(SPARK_TYPE_OF_SIGNATURE.items())):
        spark_type = F.when(sig_type == k, F.lit(v)).otherwise(spark_type)
    return sig.select(
        REGION,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"),
        sig_type.alias("sig_type"),
        spark_type.alias("spark_type"),
    )


def next_versions(registry: DataFrame, names: DataFrame) -> DataFrame:
    """(model_name, model_version) a new registration of each name receives."""
    current = registry.groupBy("model_name").agg(F.max("version").alias("_v"))
    return names.join(current, "model_name", "left").select(
        "*", (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int").alias("model_version")
    ).drop("_v")
