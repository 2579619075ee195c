"""Table readers.

Each reader passes the declared schema to the Parquet scan, so no inference
pass runs and column pruning and filter pushdown reach the files. A table is
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.schema import (
    FEATURE_CONFIGS_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    PARAM_ENTRIES_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    WEEKLY_REPORTS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "weekly_reports", WEEKLY_REPORTS_SCHEMA)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "score_requests", SCORE_REQUESTS_SCHEMA)


def read_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "model_registry", MODEL_REGISTRY_SCHEMA)


def read_param_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "param_entries", PARAM_ENTRIES_SCHEMA)


def read_feature_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "feature_configs", FEATURE_CONFIGS_SCHEMA)


def read_parameter_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a parameter file holding one JSON object of region -> {name: value}.

    Returns (entry_id, region, params) rows in file order, the shape of
    param_entries, so the same resolution rules apply to both sources.
    """
    from pyspark.sql import functions as F

    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", "map<string,string>").alias("m"))
    return parsed.select(F.posexplode("m").alias("entry_id", "region", "params")).select(
        F.col("entry_id").cast("long"), "region", "params"
    )


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern from which a table can be read as a stream, be it one file or a folder of parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")


def overwrite_partitions(
    df: DataFrame, path: str, *partition_cols: str, spread_by: str | None = None, few_partitions: bool = False
) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Rows are first clustered by the partition columns, so each partition
    folder is written by a few tasks instead of every task writing a small
    file into every folder. ``spread_by`` (a column) splits one folder over
    more tasks as the cluster grows: one extra writer per 64 task slots, or all
    slots if ``few_partitions`` says that the frame fills one or two folders.
    """
    from pyspark.sql import functions as F

    writer_df = df
    if partition_cols:
        spark = df.sparkSession
        slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        keys = [F.col(c) for c in partition_cols]
        if spread_by:
            keys.append(F.pmod(F.xxhash64(F.col(spread_by)), F.lit(slots if few_partitions else max(1, slots // 64))))
        # An explicit count keeps one writer per slot even when the rows are few.
        writer_df = df.repartition(slots, *keys)
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
