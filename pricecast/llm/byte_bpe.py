"""Byte-level BPE encoding and decoding with a given rank table.

Encoding looks every pre-token up in two tiers. A minimal perfect hash over the
vocabulary (hash, displace: one displacement per small bucket of keys) resolves
pre-tokens that are whole vocabulary entries. The rest are merged byte pair by
byte pair: the bytes form a linked list and a heap yields the pair of lowest
rank, leftmost first, so a pre-token of n bytes costs n log n.

The rank table has one line per token, its bytes in base64 and its rank, and is
read through Spark, so it may lie in any store that Spark reads. Its size is
bounded by the vocabulary, which makes it safe to send to every task.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

#: Pre-tokens: words, numbers and other marks with at most one space before them, English
#: endings, white space. White space before a word leaves its last character to the word.
SPLIT_PATTERN = r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
KEYS_PER_BUCKET = 3
#: Distinct pre-tokens whose ids a task remembers; after that it starts anew.
MEMO_ENTRIES = 400_000

_MASK = 0xFFFFFFFFFFFFFFFF
_SHIFT_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys fill n slots without a gap.

    Keys fall into small buckets. For each bucket, largest first, a displacement
    is sought that sends all its keys to free slots. A bucket of one key stores
    its slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.slots = n = max(1, len(keys))
        self.buckets = n // KEYS_PER_BUCKET + 1
        self.displace = [0] * self.buckets
        self.key_at = [-1] * n
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            value = xxhash.xxh3_64_intdigest(key)
            members[value % self.buckets].append((value, i))
        order = sorted((b for b in range(self.buckets) if members[b]), key=lambda b: -len(members[b]))
        for b in order:
            if len(members[b]) == 1:
                break
            shift = 0
            while True:
                spots = {self._slot(value, shift) for value, _ in members[b]}
                if len(spots) == len(members[b]) and all(self.key_at[s] < 0 for s in spots):
                    break
                shift += 1
            self.displace[b] = shift
            for value, i in members[b]:
                self.key_at[self._slot(value, shift)] = i
        free = (s for s in range(n) if self.key_at[s] < 0)
        for b, slot in zip([b for b in order if len(members[b]) == 1], list(free)):
            self.displace[b] = -1 - slot
            self.key_at[slot] = members[b][0][1]

    def _slot(self, value: int, shift: int) -> int:
        return (((value ^ (shift * _SHIFT_STEP)) * 0xD6E8FEB86659FD93 & _MASK) >> 20) % self.slots

    def slot(self, key: bytes) -> int:
        """The slot of the only key that ``key`` can equal; the caller compares them."""
        value = xxhash.xxh3_64_intdigest(key)
        shift = self.displace[value % self.buckets]
        return self._slot(value, shift) if shift >= 0 else -1 - shift


class ByteBpe:
    """Encoder and decoder of one rank table (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.text_of = {i: str(i) for i in self.bytes_of}
        self.whole = PerfectHash(list(ranks))
        entries = list(ranks.items())
        #: The vocabulary entry in each slot: its bytes and its id.
        self.entry_in = [entries[i] if i >= 0 else (None, -1) for i in self.whole.key_at]
        self._prepare()

    def _prepare(self) -> None:
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self._memo: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("pieces", "_memo")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._prepare()

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one pre-token."""
        token, rank = self.entry_in[self.whole.slot(piece)]
        return (rank,) if token == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge pairs of neighbouring parts, lowest rank first, until none is in the vocabulary."""
        rank_of, push, pop, n = self.ranks.get, heapq.heappush, heapq.heappop, len(piece)
        after = list(range(1, n + 2))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n))
        # An entry is one number: rank, start and end of the pair, in this order of weight.
        bits = (n + 1).bit_length()
        low = (1 << bits) - 1
        heap = [((r << bits) + i << bits) + i + 2 for i in range(n - 1) if (r := rank_of(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            i, stop = entry >> bits & low, entry & low
            middle = after[i]
            if not middle or middle >= stop or after[middle] != stop:
                continue  # one of the two parts has changed since
            after[i], after[middle], before[stop] = stop, 0, i
            if stop < n and (r := rank_of(piece[i:after[stop]])) is not None:
                push(heap, ((r << bits) + i << bits) + after[stop])
            if i and (r := rank_of(piece[before[i]:stop])) is not None:
                push(heap, ((r << bits) + before[i] << bits) + stop)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i:after[i]]))
            i = after[i]
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text, each pre-token encoded by itself."""
        pieces, memo = self.pieces(text or ""), self._memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        for piece in pieces:
            if piece not in memo:
                memo[piece] = self.encode_piece(piece.encode("utf-8", "replace"))
        return list(chain.from_iterable(map(memo.__getitem__, pieces)))

    def decode(self, ids) -> bytes:
        """The bytes that a list of ids stands for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank table of a vocabulary file; its length is bounded by the vocabulary."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0].strip())}


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The rows of ``docs`` with their token ids in a new last column.

    Raises if ``docs`` already has a column of that name. Every id list decodes
    to exactly the UTF-8 bytes of its text.
    """
    if ids_col.lower() in map(str.lower, docs.columns):
        raise ValueError(f"documents already have a column {ids_col}")
    coder = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(docs.sparkSession, rank_file)))
    at = docs.columns.index(text_col)

    def encode(batches):
        bpe = coder.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # ids take several times the room of the text
                part = batch.slice(start, 500)
                ids = [np.array(bpe.encode(t.as_py()), dtype=np.int32) for t in part.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32()))], names=[*part.schema.names, ids_col]
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encode, ", ".join([*fields, f"`{ids_col}` array<int>"]))


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the token count and digests of its ids and of what they decode to."""
    coder = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(docs.sparkSession, rank_file)))

    def digest(batches):
        bpe = coder.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                listed = ",".join(map(bpe.text_of.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(digest, schema)
