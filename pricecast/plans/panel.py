"""Panel jobs: load and clean the weekly reports, explain what was rejected or
revised, and reshape the panel into stage one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import ingest, stage1 as stage_ops
from pricecast.schema import REGION
from pricecast.session import new_run_dir
from pricecast.sources import read_weekly_reports, versions
from pricecast.sources.csv import read_report_csv
from pricecast.sources.tables import table_path

# A past load time for reproducing the panel as it then stood.
DEFAULT_AS_OF = "2020-06-30 00:00:00"


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weekly panel of the folder's weekly reports."""
    return ingest.clean_panel(read_weekly_reports(spark, data_dir))


def ingest_weekly_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean panel: good rows only, repeats and revisions resolved by latest load.

    Writes the panel and the quarantine of bad rows below ``out``, by default a
    new run folder, and returns the panel read back.
    """
    return ingest_reports(read_weekly_reports(spark, data_dir), out or new_run_dir(spark, "ingest_weekly_reports"))


def ingest_csv_delivery(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The same panel and quarantine from delivered CSV files with their original headers."""
    return ingest_reports(read_report_csv(spark, path), out or new_run_dir(spark, "ingest_csv_delivery"))


def ingest_reports(reports: DataFrame, out: str) -> DataFrame:
    from pricecast.plans import jobs

    jobs.run_ingest(reports, out)
    return jobs.read_panel(reports.sparkSession, out).drop("report_id")


def report_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report columns with their clean names (null when dropped)."""
    # The file's own columns, not the declared ones: a new column must show up here.
    return ingest.report_column_names(spark.read.parquet(table_path(data_dir, "weekly_reports")))


def parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's date text and its strictly parsed date."""
    return ingest.parse_dates(read_weekly_reports(spark, data_dir))


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot enter the panel, with the first reason each fails."""
    return ingest.quarantine(read_weekly_reports(spark, data_dir))


def duplicate_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids delivered more than once, with their number of copies."""
    return ingest.duplicate_rows(read_weekly_reports(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel keys with more than one distinct report, and which one is kept."""
    return ingest.revisions(read_weekly_reports(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and missing weeks of each (Region, Type) series."""
    return ingest.panel_gaps(load_panel(spark, data_dir))


def panel_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The clean panel as it stood at a past load time."""
    return ingest.panel_as_of(read_weekly_reports(spark, data_dir), as_of)


def panel_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every state the clean panel ever had, with the load times between which it held.

    The history is written below ``out``, by default a new run folder.
    """
    history = ingest.panel_history(read_weekly_reports(spark, data_dir))
    return versions.written(history, f"{out or new_run_dir(spark, 'panel_history')}/panel_history")


def combined_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both product types of a region-week rolled into combined measures."""
    return stage_ops.combined_rollup(load_panel(spark, data_dir))


def type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures of a region-week, one column per measure and type."""
    return stage_ops.type_pivot(load_panel(spark, data_dir))


def build_stage1_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each panel row with both types' measures, combined measures and target, written below ``out``."""
    stage = stage_ops.stage1(load_panel(spark, data_dir).repartition(REGION))
    return versions.written(stage, f"{out or new_run_dir(spark, 'build_stage1_table')}/stage1")


def panel_type_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted product-type levels shared by all regions and models."""
    return ingest.panel_type_levels(load_panel(spark, data_dir))

