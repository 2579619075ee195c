"""Near-duplicate documents: tensored MinHash banding, full-set checks, components.

A document is the set of its distinct word shingles. Documents whose sets are
equal form a class at once. For the rest, two small collections of half keys
are computed, each half key from ``HASHES`` MinHash values; one table per pair
of half keys gives ``HALVES``² tables for the hashing cost of two collections,
and two documents meet in a table when both halves agree. At a similarity of
0.8 a pair misses all tables about once in 1,800 times, and a group of copies is
held together by many pairs.

No bucket is expanded into all pairs. Every member is first compared with one
member of its bucket, the same few centres serving all tables. Documents whose
buckets still hold several components afterwards are joined exactly, so links
that don't run through a centre are found too: two sets that are similar enough
share one of their rarest shingles, and only documents that do are compared.
Each link is confirmed on the two full shingle sets.

Defined results: texts are lower-cased in A-Z and split at ASCII white space;
a text with fewer words than a shingle is one shingle; null texts and texts
without words have no shingles and no links. Rows that repeat an id are each judged by
their own text. Rows without an id take no part and have no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.tables import slices, stored

HALVES = 8
HASHES = 2
CENTRE_ROUNDS = 2

_ODD = np.random.default_rng(20240229).integers(1, 1 << 63, 2 * HALVES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.uint64(32)
_BLOCK = 1 << 15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _FOLD)) * _MIX
    return values ^ (values >> _FOLD)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    of_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[real]
    ends = np.searchsorted(of_text, np.arange(len(texts)), side="right")
    coded = words.filter(pa.array(real)).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    hashes = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    rolled = hashes.copy()
    for k in range(1, width):
        rolled = _mixed(rolled[: len(hashes) - k] * _STEP + hashes[k:]) if len(hashes) > k else rolled[:0]
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= width:
            out.append(np.unique(rolled[start:end - width + 1]))
        else:
            whole = np.uint64(end - start)
            out.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes(), int(whole))] if whole else [], dtype=np.uint64))
        start = end
    return out


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """2 x HALVES half keys of one shingle set, each from HASHES MinHash values."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        np.minimum(least, _mixed(shingles[start:start + _BLOCK, None] * _ODD).min(axis=0), out=least)
    keys = least.reshape(-1, HASHES)
    out = keys[:, 0].copy()
    for k in range(1, HASHES):
        out = _mixed(out * _STEP + keys[:, k])
    return out


def signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set and the half keys."""

    def sign(batches):
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                keys = [half_keys(s).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc", "n", "digest", "halves"],
                )

    chosen = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(sign, "doc long, n long, digest binary, halves array<long>")


def _bands(classes: DataFrame) -> DataFrame:
    """One row per class and table: the table key, the class's document and its set size."""
    first, second = F.slice("halves", 1, HALVES), F.slice("halves", HALVES + 1, HALVES)
    return (
        classes.select("rep", "n", F.posexplode_outer(first).alias("i", "x"), second.alias("second"))
        .select("rep", "n", "i", "x", F.posexplode_outer("second").alias("j", "y"))
        .select(F.xxhash64("i", "j", "x", "y").alias("key"), "rep", "n")
    )


def _may_link(n: str, m: str, percent: int) -> F.Column:
    """Set sizes alone rule out a link when one set is too small for the other."""
    return F.expr(f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    joined = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    return joined.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _rarest(members: DataFrame, percent: int) -> DataFrame:
    """(key, at, rep, n, component): the rarest shingles of each set, as many as a similar set can't all lack.

    Of n shingles, a similar set has at least ``percent`` hundredths, so with the
    same order of rarity the two sets meet in the first n minus that number, plus one.
    """
    shingles = members.select("rep", "n", "component", F.explode("shingles").alias("key"))
    counts = stored(shingles.groupBy("key").agg(F.count("*").alias("docs")), "shingle-counts")
    ordered = F.array_sort(F.collect_list(F.struct("docs", "key")))
    enough = F.col("n") - F.expr(f"(n * {percent} + 99) div 100") + 1
    chosen = shingles.join(counts, "key").groupBy("rep", "n", "component").agg(ordered.alias("all"))
    chosen = chosen.select("rep", "n", "component", F.posexplode(F.slice("all", 1, enough.cast("int"))).alias("at", "s"))
    return chosen.where("s.docs > 1").select("s.key", "at", "rep", "n", "component")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when at least ``percent`` hundredths of the shingles
    in either of them are in both. ``component_id`` is the smallest id that can
    be reached over links, the document itself included; ``kept`` marks the
    document that bears it.
    """
    signed = stored(signatures(docs, width, id_col, text_col), "signatures")
    classes = signed.where("n > 0 and doc is not null").groupBy("digest").agg(
        F.min("doc").alias("rep"), F.first("n").alias("n"), F.first("halves").alias("halves")
    )
    classes = stored(classes, "classes")
    bands = _bands(classes)
    shared = bands.groupBy("key").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    met = stored(bands.join(shared.select("key"), "key", "left_semi"), "shared-buckets")

    members = met.select("rep").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("rep"), F.col(text_col).alias("text"))
    sets = stored(_sets(texts.join(members, "rep", "left_semi"), width), "shingle-sets")

    labels = members.select(F.col("rep").alias("node"), F.col("rep").alias("component"))
    links = None
    for turn in range(CENTRE_ROUNDS + 1):
        rows = met.join(labels.withColumnRenamed("node", "rep"), "rep").select("key", "rep", "n", "component")
        # The order in which members serve as centres is the same in all tables and new in each turn.
        order = F.struct(F.xxhash64("rep", F.lit(turn)) if turn else F.col("rep"), "rep", "n", "component")
        centres = rows.groupBy("key").agg(
            F.min(order).alias("c"), F.min("component").alias("low"), F.max("component").alias("high")
        ).where("low < high")
        centres = stored(centres.select("key", "c.*").toDF("key", "order", "a", "m", "k"), "centres")
        if centres.isEmpty():
            break
        pairs = rows.join(centres, "key").where("component <> k")
        if turn == CENTRE_ROUNDS:
            still_open = rows.join(centres, "key", "left_semi").select("rep", "n", "component").distinct()
            rare = stored(_rarest(still_open.join(sets, "rep"), percent), "rare-shingles")
            other = rare.toDF("key", "place", "a", "m", "k")
            # From the first shingle they share, both sets must have enough left for the overlap of a link.
            overlap = f"{100 + percent} * least(n - at, m - place) >= {percent} * (n + m)"
            pairs = rare.join(other, "key").where(f"component < k and {overlap}")
        pairs = pairs.where(_may_link("n", "m", percent))
        found = stored(_confirmed(pairs.select("a", F.col("rep").alias("b")), sets, percent), "links")
        links = found if links is None else links.union(found)
        reached = connected_components(links)
        labels = stored(
            members.join(reached, members["rep"] == reached["node"], "left").select(
                F.col("rep").alias("node"), F.coalesce("component", "rep").alias("component")
            ),
            "components",
        )
    return _described(signed, classes, labels)


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def build(batches):
        for batch in batches:
            for part in slices(batch, 1):
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["rep", "shingles"])

    return texts.select("rep", "text").mapInArrow(build, "rep long, shingles array<long>")


def _described(signed: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Carry the components of class representatives over to every document."""
    of_class = classes.select("digest", "rep").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    of_class = stored(of_class.select("digest", F.coalesce("component", "rep").alias("component")), "class-components")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return signed.join(of_class, "digest", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each component stays.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, width, percent, id_col, text_col).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = stored(kept, "kept-documents")
    once = docs.join(kept, docs[id_col].cast("long") == kept["kept_id"], "left_semi").dropDuplicates([id_col])
    return once.union(docs.where(F.col(id_col).isNull()))
