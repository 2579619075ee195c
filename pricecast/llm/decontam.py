"""Benchmark decontamination: find the word windows of test items in training texts.

Test items and documents are lower-cased in A-Z and cut into words of letters,
digits and all characters outside ASCII. The windows of an item are its runs of
``width`` consecutive words; a shorter item is one window. Every document is
scanned once: each of its windows gets a fingerprint, which is looked up in the
hash set of item windows, and a second, independent fingerprint verifies a hit.
Texts never leave their task; only hits are grouped.

Everything is a DataFrame expression. Up to ``INLINE_WINDOWS`` item windows are
part of the scan's own expression, so other windows are dropped where they are
made. A larger set is only joined: by broadcast up to ``BROADCAST_WINDOWS`` rows
of about 60 bytes each, else by a shuffle. The result is the same in all cases.

Null texts and texts without words have no windows. Rows that repeat an id are
each judged by their own text; items that share an id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_WINDOWS = 2_000_000
INLINE_WINDOWS = 50_000


def _hashed(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``n_words``, a hash per word in ``h`` and one per two neighbouring words in ``p``.

    The text is put between marks, so that both arrays hold exactly one entry
    before the first word and one after the last.
    """
    framed = F.concat(F.lit("|"), F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower()), F.lit("|"))
    words = df.withColumn("h", F.transform(F.split(framed, NOT_WORD), lambda w: F.xxhash64(w)))
    words = words.withColumn("n_words", F.greatest(F.size("h") - 2, F.lit(0)))
    return words.withColumn("p", F.transform("h", lambda first, i: F.xxhash64(first, F.get("h", i + 1))))


def _parts(start: Column, length: int) -> list[Column]:
    """Hashes that together cover the ``length`` words from ``start`` on."""
    if length == 1:
        return [F.get("h", start)]
    return [F.get("p", start + k) for k in [*range(0, length - 1, 2), *[length - 2] * (length % 2)]]


def _windows(length: int, known: list[int] | None = None) -> Column:
    """(start, key, check) of each window of ``length`` words, or of those whose key is among ``known``."""
    starts = F.when(F.col("n_words") >= length, F.sequence(F.lit(1), F.col("n_words") - (length - 1)))
    starts = starts.otherwise(F.array().cast("array<int>"))

    def key(start: Column) -> Column:
        return F.xxhash64(F.lit(length), *_parts(start, length))

    if known is not None:
        starts = F.filter(starts, lambda i: key(i).isin(known))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), key(i).alias("key"), F.hash(*_parts(i, length)[::-1]).alias("check")))


def item_windows(items: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: its length, fingerprints and the items that hold it."""
    hashed = _hashed(items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")), "text")
    windows = F.when(F.col("n_words") >= width, _windows(width))
    lengths = F.when(F.col("n_words") >= width, width).otherwise(F.col("n_words"))
    for short in range(1, width):
        windows = windows.when(F.col("n_words") == short, _windows(short))
    rows = hashed.select("item", lengths.alias("length"), F.explode_outer(windows).alias("w")).where("w is not null")
    return rows.groupBy("length", "w.key", "w.check").agg(F.collect_set("item").alias("items"))


def scan(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row ``row, doc_id, n_words, hits``: what each verified window covers and whose it is.

    ``hits`` is an array of (start, length, items), ``row`` tells repeated rows apart.
    """
    known = item_windows(items, width)
    # At most ``width`` different lengths; only those that occur are looked for.
    sizes = {r["length"]: r["count"] for r in known.groupBy("length").count().collect()}
    keys: dict[int, list[int]] = {}
    if sum(sizes.values()) <= INLINE_WINDOWS:
        for r in known.select("length", "key").distinct().collect():
            keys.setdefault(r["length"], []).append(r["key"])
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    hashed = _hashed(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"), F.col(text_col).alias("text")), "text"
    ).select("row", "doc", "n_words", "h", "p")
    by_length = F.array(*[F.struct(F.lit(n).alias("length"), _windows(n, keys.get(n)).alias("windows")) for n in sorted(sizes) or [width]])
    # The outer forms of explode: the plain ones would work out all windows twice, to drop empty arrays first.
    found = (
        hashed.select("row", "doc", "n_words", by_length.alias("s"))
        .select("row", "doc", "n_words", F.explode_outer("s").alias("s"))
        .select("row", "doc", "n_words", "s.length", F.explode_outer("s.windows").alias("w"))
        .select("row", "doc", "n_words", "length", "w.*")
    )
    hits = found.join(known, ["length", "key", "check"], "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "length", "items"))
    return hits.groupBy("row", "doc", "n_words").agg(F.collect_list(hit).alias("hits"))


def covered_words(hits: Column) -> Column:
    """How many words lie inside at least one of the windows."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("s"), (h["start"] + h["length"]).alias("e"))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["e"] - F.greatest(span["s"], so_far["end"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["end"], span["e"]).alias("end"))

    return F.aggregate(spans, zero, add, lambda x: x["n"])


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, words inside an item window, the items found and whether there are any."""
    found = scan(docs, items, width, id_col, text_col)
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return found.select(
        F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"), covered_words(F.col("hits")).cast("long").alias("n_hit"), names.alias("items")
    ).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of an item; rows without an id stay.

    An item of fewer than ``width`` words may be a usual phrase, so it only counts
    where such items make up half of a document's words.
    """
    whole, short = F.filter("hits", lambda h: h["length"] >= width), F.filter("hits", lambda h: h["length"] < width)
    mostly = 2 * covered_words(short) >= F.col("n_words")
    leaks = scan(docs, items, width, id_col, text_col).where((F.size(whole) > 0) | ((F.size(short) > 0) & mostly))
    found = leaks.select(F.col("doc").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
