"""Repeated passages across documents, by content-defined chunks.

A gear rolling hash runs over the UTF-8 bytes of each text. A chunk ends where
the hash is the largest within ``REACH`` bytes on either side, so boundaries
depend on nearby bytes only: an insertion moves the boundaries around it and no
others, and chunks have between ``REACH`` and a few times ``REACH`` bytes.
Chunks are compared by digest. Chunks that occur in two documents or more and
follow each other form a passage, which is reported when it is at least
``LEAST_BYTES`` long. Up to about 100 bytes at either end of a shared passage
belong to chunks that reach beyond it and are not covered.

Null and empty texts have no chunks. Repeats inside one document don't count.
Rows that repeat an id count as one document; rows without an id take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.tables import slices, stored

REACH = 24
LEAST_BYTES = 100
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
_WINDOW_STEPS = (1, 2, 4, 8)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """The gear hash of the last 16 bytes at every position: each byte's gear value, shifted by its distance.

    Sums over 1, 2, 4 and 8 bytes are combined, so every step handles all positions at once.
    """
    total = _GEAR[raw]
    for step in _WINDOW_STEPS:
        total[step:] += total[:-step] << np.uint32(step)
    return total


def boundaries(raw: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text, the last one at its end."""
    n = len(raw)
    if n <= 2 * REACH:
        return np.array([n] if n else [], dtype=np.int64)
    hashes = gear_hashes(raw)
    largest, width = hashes, 1
    while width < 2 * REACH + 1:  # the maximum over a window of any width from two windows half as wide
        step = min(width, 2 * REACH + 1 - width)
        largest = np.maximum(largest[step:], largest[:-step])
        width += step
    ends = np.flatnonzero(hashes[REACH:-REACH] == largest) + REACH + 1
    ends = ends[np.diff(ends, prepend=-REACH) >= REACH]  # equal values in a row, as in "aaaa", are one boundary
    return np.append(ends, n) if not len(ends) or ends[-1] < n else ends


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk: document, number in the document, first byte, end and digest."""

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 1, 4 << 20):
                docs_, numbers, starts, stops, digests = [], [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    raw = (text or "").encode("utf-8", "replace")
                    ends = boundaries(np.frombuffer(raw, np.uint8)).tolist()
                    begins = [0, *ends[:-1]] if ends else []
                    docs_ += [doc] * len(ends)
                    numbers += range(len(ends))
                    starts += begins
                    stops += ends
                    digests += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs_, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int32()),
                        pa.array(stops, pa.int32()), pa.array(np.array(digests, np.uint64).view(np.int64)),
                    ],
                    names=["doc", "number", "start", "stop", "digest"],
                )

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc long, number int, start int, stop int, digest long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that other documents share.

    ``doc_id, start, stop`` give it in bytes; ``first_doc_id`` is the smallest id
    that holds part of it. ``repeats`` is true if smaller ids hold all of its
    chunks, so deleting the passages that repeat leaves a copy of everything.
    Where smaller ids hold only parts of a passage, as in an edited copy that was
    copied in turn, these parts follow as passages of their own that repeat.
    """
    cut = chunks(docs, id_col, text_col)
    shared = cut.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    hits = cut.join(stored(shared.select("digest", "first"), "shared-chunks"), "digest").select("doc", "number", "start", "stop", "first").distinct()
    # Within a document, chunk numbers minus their rank are equal exactly in an unbroken run.
    order = Window.partitionBy("doc").orderBy("number")
    held_order = Window.partitionBy("doc", "held").orderBy("number")
    runs = hits.withColumn("held", F.col("first") < F.col("doc")).withColumn("run", F.col("number") - F.dense_rank().over(order))
    extent = F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first").alias("first_doc_id")
    parts = runs.withColumn("part", F.col("number") - F.dense_rank().over(held_order)).groupBy("doc", "run", "held", "part").agg(*extent)
    parts = parts.withColumnRenamed("first_doc_id", "first")
    held = F.collect_list(F.when(F.col("held"), F.struct("start", "stop", F.col("first").alias("first_doc_id"), F.lit(True).alias("repeats"))))
    stretches = parts.groupBy("doc", "run").agg(*extent, F.every("held").alias("repeats"), held.alias("parts"))
    whole = F.array(F.struct("start", "stop", "first_doc_id", "repeats"))
    passages = stretches.select("doc", F.explode(F.when(F.col("repeats"), whole).otherwise(F.concat(whole, "parts"))).alias("p"))
    return passages.where(F.col("p.stop") - F.col("p.start") >= LEAST_BYTES).select(F.col("doc").alias("doc_id"), "p.*")
