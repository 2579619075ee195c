"""Partition counts for work that is grouped by region."""

from __future__ import annotations

from pyspark.sql import DataFrame


def task_slots(spark) -> int:
    """Partitions for compute-heavy stages: the shuffle setting or the cluster's cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


# Partitions per task slot for per-group model fitting: several per slot even
# out the uneven number of groups hashing puts in each partition.
PARTITIONS_PER_SLOT = 4


def group_partitions(spark) -> int:
    return PARTITIONS_PER_SLOT * task_slots(spark)


def by_region(df: DataFrame, key: str = "Region", partitions: int | None = None) -> DataFrame:
    """Hash-partition on the region into a fixed number of partitions.

    Every feature window, per-region join and per-region fit is keyed by
    Region first, so this one exchange serves them all. The count is
    explicit so adaptive execution keeps the parallelism of the window and
    fitting stages, which cost far more than their bytes suggest.
    """
    return df.repartition(partitions or task_slots(df.sparkSession), key)
