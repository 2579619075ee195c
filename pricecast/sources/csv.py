"""Sales panels delivered as CSV with a header row.

The delivered layout has a blank first header (a saved row index), headers
with spaces such as ``Total Volume``, lower-case ``type``, ``year`` and
``region``. Columns are dropped on their raw names first (the index and
``year``), then every header is normalised: trimmed, spaces removed and the
first character upper-cased, the rest kept (so ``XLarge Bags`` becomes
``XLargeBags``). Two headers that normalise alike fail the read.

The file is read with an all-string schema taken from its header, then cast
to the panel types, so no inference pass runs over the data.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.parsing import strict_iso_date
from pricecast.schema import DATE, MEASURES, REPORT_COLUMN_NAMES, TYPE, WEEKLY_REPORTS_SCHEMA
from pricecast.session import shared_dir

DROPPED_RAW = ("", "_c0", "Unnamed: 0", "year")


def normalize_header(name: str) -> str:
    """Trim, delete spaces and upper-case the first character only."""
    cleaned = name.strip().replace(" ", "")
    return cleaned[:1].upper() + cleaned[1:]


def clean_header_names(headers: list[str]) -> list[tuple[str, str | None]]:
    """(raw, clean) for every header; clean is None for dropped columns."""
    out, seen = [], {}
    for raw in headers:
        if raw.strip() in DROPPED_RAW:
            out.append((raw, None))
            continue
        clean = normalize_header(raw)
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both normalise to {clean!r}")
        seen[clean] = raw
        out.append((raw, clean))
    return out


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The delivered CSV as a panel-shaped frame with clean names and types.

    Date is parsed strictly (``yyyy-MM-dd``; anything else becomes null),
    measures become doubles (unparseable text becomes null), and the type
    level is trimmed and lower-cased. Quarantine rules are left to the
    ingest operators.
    """
    header_line = spark.read.text(path).limit(1).collect()  # the header row only
    if not header_line:
        raise ValueError(f"{path} is empty")
    headers = next_csv_fields(header_line[0][0])
    schema = T.StructType([T.StructField(f"_h{i}", T.StringType()) for i in range(len(headers))])
    raw = spark.read.schema(schema).option("header", True).csv(path)
    kept = [(f"_h{i}", clean) for i, (_, clean) in enumerate(clean_header_names(headers)) if clean is not None]
    frame = raw.select(*[F.col(src).alias(clean) for src, clean in kept])
    casts = {}
    for clean in frame.columns:
        if clean == DATE:
            casts[clean] = strict_iso_date(F.col(clean))
        elif clean in MEASURES:
            casts[clean] = F.trim(F.col(clean)).try_cast("double")
        elif clean == TYPE:
            casts[clean] = F.lower(F.trim(F.col(clean)))
    return frame.withColumns(casts)


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the first line of every delivered file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value"
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    shared_dir(spark)  # names the checkpoint folder
    return first.checkpoint()  # one short row per file


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered report files in the layout of the weekly reports, ready for the ingest rules.

    Each file's own header line says where its columns are: files may differ in
    order, lack columns, which are then null, or have further ones, which are
    ignored. Two headers of a file that clean to the same name fail the read. A
    delivery without any line gives no rows.

    Texts stay as they are: spaces, quotes and line breaks included, and no word
    stands for a missing value. As a value may hold line breaks, a file is read by
    one task; large deliveries come in many files.
    """
    headers = header_lines(spark, path)
    # The two delivery columns have no clean name of their own.
    names = {**REPORT_COLUMN_NAMES, "report_id": "Report_id", "loaded_at": "Loaded_at"}
    layouts, widest = [], 1
    for (line,) in headers.select("header").distinct().toLocalIterator():  # layouts, not files
        fields = next_csv_fields(line)
        place = {clean: i for i, (_, clean) in enumerate(clean_header_names(fields)) if clean is not None}
        layouts.append((line, [place.get(names.get(f.name)) for f in WEEKLY_REPORTS_SCHEMA.fields]))
        widest = max(widest, len(fields))
    placed = headers.join(spark.createDataFrame(layouts, "header string, places array<int>"), "header").select("file", "places")

    schema = T.StructType([T.StructField(f"_h{i}", T.StringType()) for i in range(widest)])
    raw = spark.read.schema(schema).csv(path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"')
    cells = raw.select(F.col("_metadata.file_path").alias("file"), F.array(*schema.names).alias("cells")).join(placed, "file")
    columns = []
    for i, field in enumerate(WEEKLY_REPORTS_SCHEMA.fields):
        text = F.get("cells", F.col("places")[i])
        columns.append((text if field.dataType == T.StringType() else text.try_cast(field.dataType)).alias(field.name))
    return cells.select(*columns)


def next_csv_fields(line: str) -> list[str]:
    """Split one CSV header line (quotes allowed) into its fields."""
    return next(csv.reader(io.StringIO(line)), [""])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns of a frame, in order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]

