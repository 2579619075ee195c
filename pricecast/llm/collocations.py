"""Phrases of two to four words that occur together more often than their parts suggest.

Texts are turned into sequences of word numbers once; words that are too rare to
be in a frequent phrase become breaks. A phrase can only be frequent if all
phrases inside it are, so candidates are found length by length: each task adds
up hashed phrases in a fixed number of buckets, only where both shorter phrases
inside passed. A bucket's sum is never below the count of a phrase in it, so no
frequent phrase is missed. The candidates then go into double-array tries
of bounded size, which are broadcast; every task walks its texts through
them from all positions at once, and the tasks' counts are added up. More candidates
than one trie holds take one pass over the numbered texts per trie.

A phrase of a occurrences that is cut in two parts of l and r occurrences scores
``floor(2000000 * a / (l + r))``, in exact whole numbers. Its weakest cut counts.
Phrases that mostly occur inside a longer one are left out.

Defined results: everything is counted per language, null being ``und``. Texts are
lower-cased in A-Z; null texts are empty. Repeated rows count each time. Equal
scores are ordered by count, then by phrase. A language without frequent phrases
has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.phrase_trie import PhraseTrie
from pricecast.llm.tables import slices, stored

LONGEST = 4
#: Candidates in one broadcast trie at most, on average.
TRIE_PHRASES = 1 << 20
#: Buckets of the hashed counts: a broadcast filter of 8 MB per length, whatever the corpus.
BUCKETS = 1 << 26
_BUCKET_RANGE = 1 << 16
_WORD_GROUPS = 256
#: What a task holds at a time: text in a slice, slices, word numbers in a stored row, and those worked on together.
_SLICE_BYTES = 1 << 22
_TASK_SLICES = 6
_ROW_WORDS = 1 << 9
_STEP_BYTES = 1 << 21
#: Phrases whose counts travel together.
_COUNT_GROUP = 1 << 12
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PLAIN = _LOWER.translate(bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"\n" * 10))


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts as one sequence of word numbers from 1 on, with zeros between pieces; the words; their counts."""
    data = b"\n".join(texts).translate(_PLAIN)
    coded = pa.array(data.split(), pa.binary()).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
    letters = np.frombuffer(data, dtype=np.uint8)
    breaks = letters == 10
    blank = breaks | (letters == 32)
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1]))) if len(letters) else np.empty(0, dtype=np.int64)
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    places = np.arange(len(numbers)) + np.concatenate(([0], np.cumsum(piece[1:] != piece[:-1])))[:len(numbers)]
    out = np.zeros(places[-1] + 1 if len(places) else 0, dtype=np.int32)
    out[places] = numbers
    return out, coded.dictionary.cast(pa.string()), np.bincount(numbers - 1, minlength=len(coded.dictionary))


def _numbered_slices(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(slice, lang, numbers, words): texts of one language together, with numbers of their own."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                for part in slices(batch.filter(pa.array(langs.indices.to_numpy() == i)), 1, _SLICE_BYTES):
                    numbers, words, counts = numbered_words([t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])
                    entries = pa.StructArray.from_arrays([words, pa.array(counts.astype(np.int64))], ["word", "n"])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([key], pa.int64()), pa.array([lang], pa.string()), pa.array([numbers.tobytes()], pa.binary()),
                            pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries),
                        ],
                        names=["slice", "lang", "numbers", "words"],
                    )
                    key += 1

    chosen = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(number, "slice long, lang string, numbers binary, words array<struct<word:string,n:long>>")


def _vocabulary(counts: DataFrame, least: int) -> DataFrame:
    """(lang, word, f, id): the frequent words, numbered from 1 on almost without gaps."""
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(_WORD_GROUPS)).cast("int")
    row = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word"))
    frequent = counts.where(F.col("f") >= least).withColumn("part", group)
    return frequent.select("lang", "word", "f", ((row - 1) * _WORD_GROUPS + F.col("part") + 1).cast("int").alias("id"))


def _renumbered(cut: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(ids): the texts in the numbers of the vocabulary; rare words become zeros, which break phrases.

    Every row ends with a break, so rows can be worked on in any grouping.
    """
    words = cut.select("slice", "lang", F.posexplode("words").alias("at", "w")).select("slice", "lang", "at", "w.word")
    tasks = -(-cut.count() // _TASK_SLICES) or 1
    known = words.join(vocabulary, ["lang", "word"]).select("slice", "at", "id").repartition(tasks, "slice")
    known = known.groupBy("slice").agg(F.collect_list(F.struct("at", "id")).alias("known"))  # the distinct words of one slice

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, row in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(numbers.as_buffer(), dtype=np.int32)
                ids = np.zeros(int(own.max(initial=0)) + 1, dtype=np.int32)
                ids[row.values.field(0).to_numpy() + 1] = row.values.field(1).to_numpy()
                ids = np.append(ids[own], np.int32(0))
                ids = ids[(ids > 0) | np.concatenate(([False], ids[:-1] > 0))]
                breaks = np.flatnonzero(ids == 0) + 1
                ends = np.unique(breaks[np.searchsorted(breaks, np.arange(_ROW_WORDS, len(ids), _ROW_WORDS))])
                ends = np.concatenate(([0], ends, [len(ids)] if not len(ends) or ends[-1] < len(ids) else [])).astype(np.int32)
                rows = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([rows], names=["ids"])

    numbers = cut.select("slice", "numbers").repartition(tasks, "slice")
    return numbers.join(known, "slice").select("numbers", "known").mapInArrow(translate, "ids binary")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The stored word numbers, about half a million at a time."""
    for batch in batches:
        for part in slices(batch, 0, _STEP_BYTES):
            yield np.frombuffer(b"".join(part.column(0).to_pylist()), dtype=np.int32)


def _hashed(ids: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 on: positions whose phrase has only parts that passed, and its bucket.

    One length more than there are filters.
    """
    code, fine = ids.astype(np.uint64), ids > 0
    for width, passed in enumerate([*filters, None], 2):
        code = (code[:-1] * _STEP + ids[width - 1:].astype(np.uint64)) * _MIX
        code ^= code >> np.uint64(32)
        fine = fine[:-1] & fine[1:]
        at = np.flatnonzero(fine)
        bucket = (code[at] % np.uint64(BUCKETS)).astype(np.int64)
        yield at, bucket
        if passed is not None:
            fine[at] = (passed[bucket >> 6] >> (bucket & 63)) & 1 == 1


def _bucket_filter(numbered: DataFrame, filters: list[np.ndarray], least: int) -> np.ndarray:
    """One bit per bucket: whether phrases of the next length in it occur often enough together.

    Counts travel packed by ranges of buckets, each of which one task adds up.
    """
    borders = np.arange(0, BUCKETS + 1, _BUCKET_RANGE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _sequences(batches):
            *_, (_, buckets) = _hashed(ids, filters)
            bucket, n = np.unique(buckets.astype(np.int32), return_counts=True)
            counts = np.stack([bucket, n.astype(np.int32)], axis=1)
            cuts = np.searchsorted(bucket, borders)
            filled = np.flatnonzero(np.diff(cuts))
            packed = [counts[cuts[i]:cuts[i + 1]].tobytes() for i in filled.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(packed, pa.binary())], names=["part", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(part, np.zeros(_BUCKET_RANGE, dtype=np.int64))
                bucket, n = np.frombuffer(packed.as_buffer(), dtype=np.int32).reshape(-1, 2).T
                total[bucket - part * _BUCKET_RANGE] += n
        bits = [np.packbits(total >= least, bitorder="little").tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(bits, pa.binary())], names=["part", "bits"])

    found = numbered.mapInArrow(count, "part long, counts binary").repartition("part").mapInArrow(add_up, "part long, bits binary")
    passed = np.zeros((BUCKETS // _BUCKET_RANGE, _BUCKET_RANGE // 64), dtype=np.int64)
    for row in found.collect():  # BUCKETS bits at most
        passed[row["part"]] = np.frombuffer(row["bits"], dtype=np.int64)
    return passed.ravel()


def _packed(ids: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases at these positions, two word numbers to a 64-bit one."""
    columns = [ids[at + k].astype(np.int64) if k < width else np.zeros(len(at), dtype=np.int64) for k in range(LONGEST)]
    first, second = columns[0] << 32 | columns[1], columns[2] << 32 | columns[3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))[:len(first)]
    return first[new], second[new]


def _candidates(numbered: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(a, b): the distinct phrases whose own bucket passed, and those of all parts."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _sequences(batches):
            for width, ((at, bucket), passed) in enumerate(zip(_hashed(ids, filters), filters), 2):
                a, b = _packed(ids, at[(passed[bucket >> 6] >> (bucket & 63)) & 1 == 1], width)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return numbered.mapInArrow(pick, "a long, b long").distinct()


def _counted(numbered: DataFrame, candidates: DataFrame) -> DataFrame:
    """(a, b, f): how often each candidate occurs."""
    tries = max(1, -(-candidates.count() // TRIE_PHRASES))
    counts = None
    for turn in range(tries):
        share = candidates.where(F.pmod(F.xxhash64("a", "b"), F.lit(tries)) == turn).toArrow()  # about TRIE_PHRASES rows
        a, b = share["a"].to_numpy(), share["b"].to_numpy()
        trie = numbered.sparkSession.sparkContext.broadcast(
            (PhraseTrie(np.stack([a >> 32, a & 0xFFFFFFFF, b >> 32, b & 0xFFFFFFFF], axis=1)), a, b)
        )

        def count(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            walker = trie.value[0]
            total = np.zeros(walker.phrases, dtype=np.int64)
            for ids in _sequences(batches):
                total += walker.count(ids)
            for group in range(0, len(total), _COUNT_GROUP):
                seen = np.flatnonzero(total[group:group + _COUNT_GROUP]) + group
                if len(seen):
                    packed = np.stack([seen, total[seen]]).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), pa.array([packed], pa.binary())], names=["part", "counts"])

        def add_up(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            _, a, b = trie.value
            total = np.zeros(len(a), dtype=np.int64)
            for batch in batches:
                for packed in batch.column(1):
                    seen, n = np.frombuffer(packed.as_buffer(), dtype=np.int64).reshape(2, -1)
                    total[seen] += n
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(a[seen]), pa.array(b[seen]), pa.array(total[seen])], names=["a", "b", "f"])

        # All counts of one group of phrases meet in one task, packed into one row per task that counted them.
        counted = numbered.mapInArrow(count, "part long, counts binary").repartition("part")
        found = stored(counted.mapInArrow(add_up, "a long, b long, f long"), "phrase-counts")
        trie.unpersist()
        counts = found if counts is None else counts.union(found)
    return counts


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """(ids, f, l, r, score): each phrase at its weakest cut."""
    cuts = phrases.select("ids", "f", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("ids", "f", "k", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("tail"))
    cuts = cuts.join(parts.toDF("head", "l"), "head").join(parts.toDF("tail", "r"), "tail")
    score = F.expr("(2000000BD * cast(f as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("ids", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("ids", "f", "cut.l", "cut.r", "cut.score")


def _not_inside(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases that no longer one covers in ``percent`` hundredths of their occurrences or more."""
    inner = "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"
    covered = phrases.where("size(ids) > 2").select(F.explode(F.expr(inner)).alias("ids"), "f")
    covered = covered.groupBy("ids").agg(F.max("f").alias("longer"))
    return phrases.join(covered, "ids", "left").where(f"longer is null or 100 * longer < {percent} * f").drop("longer")


def collocations(
    docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n``
    all words of the language.
    """
    cut = stored(_numbered_slices(docs, text_col, lang_col), "numbered-texts")
    words = cut.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word").agg(F.sum("w.n").alias("f"))
    words = stored(words, "word-counts")
    vocabulary = stored(_vocabulary(words, least), "vocabulary")
    numbered = stored(_renumbered(cut, vocabulary), "word-numbers")
    filters: list[np.ndarray] = []
    for _ in range(2, LONGEST + 1):
        filters.append(_bucket_filter(numbered, filters, least))
    candidates = stored(_candidates(numbered, filters), "phrase-candidates")
    ids = F.expr("filter(transform(array(a div 4294967296, a % 4294967296, b div 4294967296, b % 4294967296), i -> cast(i as int)), i -> i > 0)")
    phrases = stored(_counted(numbered, candidates).where(F.col("f") >= least).select(ids.alias("ids"), "f"), "phrases")

    parts = phrases.union(vocabulary.select(F.array("id"), "f"))
    kept = stored(_scored(_not_inside(phrases, percent), parts), "scored-phrases")
    spelled = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    named = kept.join(spelled, "ids").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = [F.desc("score"), F.desc("f"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a large language.
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", F.col("score").cast("long").alias("score")
    )
