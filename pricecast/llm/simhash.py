"""Near copies by SimHash: fingerprints joined with themselves over a binary trie.

A fingerprint bit is set where more than half of a text's word shingles have it
set in their hash. Fingerprints that differ in at most ``bits`` places are linked,
and documents are grouped over links.

Equal fingerprints count once. To spread the rest over the cluster, the 64
places are cut into ``bits + 1`` fields: two linked fingerprints agree in one
field at least, so each fingerprint goes to one block per field. A block with
more than ``BLOCK_ROWS`` fingerprints is cut again by fields of the places that
are still free, and so on. Within a block the sorted fingerprints are a binary
trie whose nodes are ranges. Pairs of nodes go down the trie together, adding up
the bits in which they differ, and a pair is dropped once that exceeds the budget.
It is also dropped when both nodes already belong to one group, so a dense heap
of similar fingerprints isn't expanded into all its pairs. A block returns at
most one link per fingerprint.

Defined results: texts are lower-cased in A-Z and split at ASCII white space; a
text with fewer words than a shingle is one shingle; null texts and those without
words have the fingerprint zero, which is linked like any other. Rows that repeat
an id are linked by their own texts, and the id joins their groups. Rows without an
id have a fingerprint and no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.tables import slices, stored

SEED = 42
#: Fingerprints that one block may hold before it is cut again.
BLOCK_ROWS = 1 << 18
_LEVELS = 3
_PAIRS = 1 << 19
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, width: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())), "<u8"
    )
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _PAIRS):
        part = hashes[at:at + _PAIRS].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, print): each row's fingerprint as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                marks = np.array([fingerprint(t or "", width) for t in part.column(1).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view(np.int64))], names=["doc", "print"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(sign, "doc long, print long")


def _fields(places: list[int], parts: int) -> list[list[int]]:
    """The places cut into ``parts`` runs of about equal length."""
    cuts = [len(places) * i // parts for i in range(parts + 1)]
    return [places[a:b] for a, b in zip(cuts, cuts[1:])]


def _mask(places: list[int]) -> int:
    """The signed 64-bit number with these places set."""
    value = sum(1 << p for p in places)
    return value - (1 << 64) if value >> 63 else value


def _blocks(marks: DataFrame, bits: int) -> DataFrame:
    """(mask, part, print, node): every fingerprint in its blocks; a block agrees in the places of its mask."""
    places = list(range(64))
    fixed = [f for f in _fields(places, bits + 1) if f]
    masks = F.explode(F.array(*[F.lit(_mask(f)) for f in fixed]))
    placed = marks.select(masks.alias("mask"), "print", "node").withColumn("part", F.col("mask").bitwiseAND(F.col("print")))
    done = None
    for _ in range(_LEVELS):
        crowds = placed.groupBy("mask", "part").count().where(F.col("count") > BLOCK_ROWS).select("mask", "part")
        crowds = stored(crowds, "crowded-blocks")
        if crowds.isEmpty():
            break
        finer = [(f, f + g) for f in fixed for g in _fields([p for p in places if p not in f], bits + 1) if g]
        steps = placed.sparkSession.createDataFrame([(_mask(f), _mask(g)) for f, g in finer], "mask long, finer long")
        calm = placed.join(crowds, ["mask", "part"], "left_anti")
        done = calm if done is None else done.unionByName(calm)
        # One row per mask and field: 5 to the power of the level, at four bits.
        crowded = placed.join(crowds, ["mask", "part"], "left_semi").join(F.broadcast(steps), "mask")
        placed = crowded.select(F.col("finer").alias("mask"), "print", "node").withColumn("part", F.col("mask").bitwiseAND(F.col("print")))
        fixed = [g for _, g in finer]
    return placed if done is None else done.unionByName(placed)


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; a group is named after its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group[:] = group[group]


def trie_groups(marks: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """The smallest position that each fingerprint reaches over links within its block.

    ``marks`` are unsigned and sorted within each block; ``starts`` are the
    blocks' first positions. Nodes are ranges; a pair holds two of the same depth.
    """
    group = np.arange(len(marks))
    ends = np.append(starts[1:], len(marks))
    ones: dict[int, np.ndarray] = {}
    many = ends - starts > 1
    roots = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, many]
    stack = [(63, roots)]
    while stack:
        place, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS:  # keeps memory bounded: one part goes all the way down before the next
            half = pairs.shape[1] // 2
            stack += [(place, pairs[:, half:]), (place, pairs[:, :half])]
            continue
        # Both nodes in one group already: nothing below the pair can join anything.
        turns = np.concatenate(([0], np.cumsum(group[1:] != group[:-1])))
        a, a_end, b, b_end, _ = pairs
        open_ = (turns[a] != turns[a_end - 1]) | (turns[b] != turns[b_end - 1]) | (group[a] != group[b])
        pairs = pairs[:, open_]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(marks[left] ^ marks[right]) <= bits
        _merge(group, left[near], right[near])
        pairs = pairs[:, ~single]
        if place < 0 or not pairs.shape[1]:
            continue
        if place not in ones:
            ones[place] = np.concatenate(([0], np.cumsum((marks >> np.uint64(place)) & np.uint64(1), dtype=np.int32)))
        a, a_end, b, b_end, used = pairs
        a_mid, b_mid = a_end - (ones[place][a_end] - ones[place][a]), b_end - (ones[place][b_end] - ones[place][b])
        across = np.flatnonzero(a != b)  # a node paired with itself has only one mixed pair of children
        below = np.concatenate(
            [
                np.stack([a_mid[across], a_end[across], b[across], b_mid[across], used[across] + 1]),
                np.stack([a, a_mid, b_mid, b_end, used + 1]),
                np.stack([a_mid, a_end, b_mid, b_end, used]),
                np.stack([a, a_mid, b, b_mid, used]),
            ],
            axis=1,
        )
        size_a, size_b = below[1] - below[0], below[3] - below[2]
        alone = (below[0] == below[2]) & (size_a == 1)
        stack.append((place - 1, below[:, (size_a > 0) & (size_b > 0) & ~alone & (below[4] <= bits)]))
    return group


def _links(blocks: DataFrame, bits: int) -> DataFrame:
    """(a, b): within each block, every linked fingerprint's node and that of its group."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: pa.Table) -> pa.RecordBatch:
            mask, part, marks, nodes = (rows.column(i).to_numpy() for i in range(4))
            starts = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1]))))
            # Signed numbers were sorted; unsigned, the negative ones come last.
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(marks))))
            order = np.lexsort((marks.view(np.uint64), block))
            nodes = nodes[order]
            group = trie_groups(marks.view(np.uint64)[order], starts, bits)
            linked = np.flatnonzero(group != np.arange(len(group)))
            return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[group[linked]])], names=["a", "b"])

        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if size >= BLOCK_ROWS // 2:  # solve all blocks but the last, which may go on in this batch
                rows = pa.Table.from_batches(held)
                mask, part = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                cut = int(np.flatnonzero((mask != mask[-1]) | (part != part[-1])).max(initial=-1)) + 1
                if cut:
                    yield solve(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), len(mask) - cut
            held.append(batch)
            size += batch.num_rows
        if held:
            yield solve(pa.Table.from_batches(held))

    dealt = blocks.select("mask", "part", "print", "node").repartition("mask", "part").sortWithinPartitions("mask", "part", "print")
    return dealt.mapInArrow(join, "a long, b long")


def similar_fingerprints(docs: DataFrame, width: int = 4, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    that differ in at most ``bits`` places, the document itself included.
    """
    signed = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    named = signed.where("doc is not null")
    marks = stored(named.groupBy("print").agg(F.min("doc").alias("node")), "distinct-fingerprints")
    links = _links(_blocks(marks, bits), bits)
    # An id with several rows ties their fingerprints together.
    repeated = named.groupBy("doc").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high").select("doc")
    repeated = named.join(repeated, "doc", "left_semi").join(marks, "print").select(F.col("doc").alias("a"), F.col("node").alias("b"))
    reached = connected_components(links.union(repeated))
    groups = stored(marks.join(reached, "node", "left").select("print", F.coalesce("component", "node").alias("component")), "fingerprint-groups")
    return signed.join(groups, "print", "left").select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc").isNotNull(), F.col("component")).alias("component_id"),
    )
