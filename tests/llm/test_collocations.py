"""Phrases against plain counts of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricecast.llm import collocations
from pricecast.llm.phrase_trie import PhraseTrie


def by_counting(rows, least, top=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            longer = [q for q in frequent if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * frequent[q] >= 80 * a for q in longer):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


def made_up_texts(draw, many):
    words = ["the", "New", "york", "times", "of", "é", "state", "x"] + [f"w{i}" for i in range(300)]
    for _ in range(many):
        text = ""
        for _ in range(draw.randint(0, 60)):
            text += draw.choice(["New York Times", "the state of the", "x x x x x", *draw.choices(words[:8], k=5), draw.choice(words)])
            text += draw.choice([" ", " ", " ", " ", "\t ", ", ", ".", "\x0b", " ! "])
        yield text, draw.choice(["en", "en", "fr", None, "und"])


@pytest.mark.parametrize("trie_phrases", [1 << 20, 40])
def test_equals_plain_counts(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    rows = [*made_up_texts(random.Random(4), 400), (None, "en"), ("", None), ("in one line " * 3000, "de")]
    frame = spark.createDataFrame([(*r, "taken", 0) for r in rows], "text string, lang string, word string, f int")
    expected = by_counting(rows, 10)
    assert len(expected) > 100
    assert {tuple(r) for r in collocations.collocations(frame, least=10).collect()} == expected
    best = {tuple(r) for r in collocations.collocations(frame, least=10, top=3).collect()}
    assert best == {r for r in expected if r[1] <= 3}


def test_no_texts_and_no_frequent_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")).count() == 0


def test_trie_counts_phrases_with_shared_beginnings():
    draw = np.random.default_rng(6)
    text = np.where(draw.random(20000) < 0.05, 0, draw.choice([1, 2, 3, 255, 256, 257, 70000], 20000)).astype(np.int32)
    seen = Counter()
    for k in (2, 3, 4):
        seen.update(tuple(text[i:i + k].tolist()) for i in range(len(text) - k + 1) if (text[i:i + k] > 0).all())
    phrases = [*seen, (1, 99999), (5, 5, 5, 5)]
    table = np.array([[*p, *[0] * (4 - len(p))] for p in phrases])
    assert PhraseTrie(table).count(text).tolist() == [seen[p] for p in phrases]
