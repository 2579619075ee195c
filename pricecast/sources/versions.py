"""Keyed tables that grow by versions and are never rewritten in place.

Every version is a folder of its own: either the whole table, or only the rows
that are new or changed since the one before. A version counts from the moment its
numbered file is in the table's commit folder, which is written last. A job that
stops earlier leaves a folder that nobody reads, and a frame read before a commit
keeps showing the same rows after it.

Several jobs may write at once: the file of a number is made by renaming, which file
systems like HDFS refuse when the name is taken, so each number goes to one job and
the others move on to the next. Keys are never null.
"""

from __future__ import annotations

import json
import threading
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``covers`` is the version of another table that this one was derived from.
COMMIT_SCHEMA = "number long, folder string, whole boolean, covers long"
#: After so many partial versions the next one is the whole table again.
MOST_PARTS = 30


#: Local file systems replace the target of a renaming, so jobs of one process take turns.
_RENAMING = threading.Lock()


class NumberTaken(Exception):
    """Another job has published the version number that this one wanted."""


def commits(spark: SparkSession, table: str) -> list:
    """The table's versions in order; none for a table that doesn't exist yet."""
    try:
        found = spark.read.schema(COMMIT_SCHEMA).json(f"{table}/commits")
    except AnalysisException:
        return []
    return sorted(found.collect())  # one short line per version


def _commit(spark: SparkSession, table: str, line: dict) -> bool:
    """Make the file of a version number, unless there is one."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{table}/commits/{line['number']:09d}.json")
    draft = hadoop.Path(f"{table}/commits/.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(line).encode()))
    out.close()
    with _RENAMING:
        if not files.exists(target) and files.rename(draft, target):
            return True
    files.delete(draft, False)
    return False


def publish(df: DataFrame, table: str, whole: bool, covers: int | None = None, number: int | None = None) -> int:
    """Write ``df`` as the table's next version and return its number.

    With ``number``, it becomes that version or raises :class:`NumberTaken`: for
    rows that are only right as long as nobody else has added any.
    """
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    df.write.parquet(f"{table}/data/{folder}")
    while True:
        wanted = number or max((c.number for c in commits(spark, table)), default=0) + 1
        if _commit(spark, table, {"number": wanted, "folder": folder, "whole": whole, "covers": covers}):
            return wanted
        if number:
            raise NumberTaken(f"{table}: {number}")


def written(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the table's next whole version and return it read back."""
    number = publish(df, table, whole=True)
    spark = df.sparkSession
    folder = next(c.folder for c in commits(spark, table) if c.number == number)
    return spark.read.schema(df.schema).parquet(f"{table}/data/{folder}")


def _parts(spark: SparkSession, table: str, until: int | None) -> list:
    """The last whole version up to ``until`` and the partial ones after it."""
    seen = [c for c in commits(spark, table) if until is None or c.number <= until]
    start = max((i for i, c in enumerate(seen) if c.whole), default=None)
    if start is None:
        raise ValueError(f"{table} has no complete version")
    return seen[start:]


def _newest(spark: SparkSession, table: str, parts: list, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """One row per key of partial versions: that of the last one which holds it."""
    frames = [spark.read.schema(schema).parquet(f"{table}/data/{c.folder}").withColumn("_number", F.lit(c.number)) for c in parts]
    row = F.struct(*[F.col(f"`{name}`") for name in schema.names])
    newest = reduce(DataFrame.unionByName, frames).groupBy(*keys).agg(F.max_by(row, "_number").alias("row"))
    return newest.select(*[F.col(f"row.`{name}`").alias(name) for name in schema.names])


def read_version(spark: SparkSession, table: str, schema: T.StructType, keys: tuple[str, ...], until: int | None = None) -> DataFrame:
    """The table as of version ``until``, by default the latest."""
    first, *later = _parts(spark, table, until)
    base = spark.read.schema(schema).parquet(f"{table}/data/{first.folder}")
    if not later:
        return base
    newest = _newest(spark, table, later, schema, keys)
    return base.join(newest.select(*keys), list(keys), "left_anti").select(*base.columns).unionByName(newest)


def upsert(df: DataFrame, table: str, schema: T.StructType, keys: tuple[str, ...], covers: int | None = None) -> int:
    """Add new rows and replace those with the same key; only ``df`` is written, save for a whole version now and then."""
    spark = df.sparkSession
    number = publish(df, table, whole=False, covers=covers)
    if len(_parts(spark, table, None)) > MOST_PARTS:
        number = publish(read_version(spark, table, schema, keys), table, whole=True, covers=covers)
    return number


def changed_rows(spark: SparkSession, table: str, schema: T.StructType, keys: tuple[str, ...], since: int) -> DataFrame | None:
    """The rows written after version ``since``; None if only the whole table can tell."""
    later = [c for c in commits(spark, table) if c.number > since]
    if not later or any(c.whole for c in later):
        return None
    return _newest(spark, table, later, schema, keys)
