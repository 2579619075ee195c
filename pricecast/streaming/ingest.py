"""Stream weekly reports into the clean panel, replacing values on correction.

Each micro-batch:

1. tags its rows; bad rows go to ``quarantine/batch_id=N``;
2. appends its good rows to the accepted-row log, partitioned by week
   (``Date``) and batch, overwriting only ``(Date, batch_id=N)`` partitions;
3. rebuilds the panel partitions of the weeks it touched from the whole log
   for those weeks (latest ``loaded_at`` wins, ties to the larger
   ``report_id``), overwriting only those ``Date`` partitions.

A panel week is a pure function of the log, so replays, any split into
micro-batches and any arrival order give the same table, and a week lost in
a crash between delete and rename is rebuilt by the replay. Only touched
weeks are read and rewritten; partition pruning on ``Date`` keeps the log
read to those weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.operators.ingest import candidate_rows, resolve_candidates, tag_reports
from pricecast.schema import DATE, MEASURES, PANEL_KEYS, REGION, TYPE, WEEKLY_REPORTS_SCHEMA
from pricecast.sources.tables import overwrite_partitions

LOG = "accepted"
PANEL = "panel"
QUARANTINE = "quarantine"

LOG_SCHEMA = T.StructType(
    [
        T.StructField(REGION, T.StringType()),
        T.StructField(TYPE, T.StringType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField(DATE, T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
PANEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(REGION, T.StringType()),
        T.StructField(TYPE, T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField(DATE, T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def merge_report_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Upsert one micro-batch of raw reports into the panel under ``root``."""
    spark = batch.sparkSession
    tagged = tag_reports(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        bad = tagged.where(F.col("reason").isNotNull()).select(
            "report_id",
            "reason",
            F.col("week_date").alias("date_text"),
            F.col(REGION).alias("region"),
            F.col("type_text").alias("type"),
            "loaded_at",
            "batch_id",
        )
        overwrite_partitions(bad, f"{root}/{QUARANTINE}", "batch_id", spread_by="report_id", few_partitions=True)
        good = candidate_rows(tagged.where(F.col("reason").isNull())).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        overwrite_partitions(good.select(*[f.name for f in LOG_SCHEMA.fields]), f"{root}/{LOG}", DATE, "batch_id", spread_by=REGION)
        # As literals, so that the log's other weeks aren't read; the calendar bounds them.
        touched = [r[0] for r in good.select(DATE).distinct().collect()]
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
        weeks = log.where(F.col(DATE).isin(touched))
        panel = resolve_candidates(weeks).select(*[f.name for f in PANEL_TABLE_SCHEMA.fields])
        overwrite_partitions(panel, f"{root}/{PANEL}", DATE, spread_by=REGION)
    finally:
        tagged.unpersist()


def report_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Raw weekly reports arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(WEEKLY_REPORTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_report_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the upsert stream; with ``available_now`` it stops when input is drained."""
    writer = stream.writeStream.foreachBatch(lambda df, i: merge_report_batch(df, i, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_panel_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel in clean-panel column order."""
    table = spark.read.schema(PANEL_TABLE_SCHEMA).parquet(f"{root}/{PANEL}")
    return table.select(*PANEL_KEYS, *MEASURES, "loaded_at")


def read_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/{QUARANTINE}")
