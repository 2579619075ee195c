"""Labelled rows for training: which may be learnt from, all of them or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept for evaluation; rows without an id don't."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def training_labels(labels: DataFrame, label_col: str, test: Column, most: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of the documents outside the held-out part, of at most ``most`` if given.

    Labels other than 0 and 1 are left out, as are documents with conflicting
    ones. The choice depends on the ids alone, so it is the same in every run.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~test)
    one = usable.groupBy(id_col).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other")
    known = one.select(id_col, F.col("label").cast("double"))
    return known if most is None else known.orderBy(F.xxhash64(id_col), id_col).limit(most)
