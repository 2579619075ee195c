"""Repeated passages: found wherever they stand, and nothing else. Texts are random words made up for the tests."""

import random

import numpy as np

from pricecast.llm.chunk_dedup import _GEAR, boundaries, gear_hashes, repeated_passages


def words(draw, n):
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(n))


def test_gear_hash_equals_the_rolling_form():
    raw = np.frombuffer(words(random.Random(1), 40).encode(), np.uint8)
    for i in (20, 77, len(raw) - 1):
        rolled = 0
        for b in raw[i - 15:i + 1].tolist():
            rolled = (rolled * 2 + int(_GEAR[b])) % 2**32
        assert int(gear_hashes(raw)[i]) == rolled


def test_boundaries_survive_an_insertion():
    text = words(random.Random(2), 400).encode()
    plain = boundaries(np.frombuffer(text, np.uint8))
    moved = boundaries(np.frombuffer(text[:900] + b"inserted" + text[900:], np.uint8))
    assert set(plain[plain > 1000] + 8) <= set(moved.tolist()) and plain[-1] == len(text)
    assert list(boundaries(np.frombuffer(b"a" * 1000, np.uint8)))[-1] == 1000


def test_shared_passages_are_found(documents):
    draw = random.Random(3)
    passages = [words(draw, 55) for _ in range(30)]
    texts = [f"{words(draw, draw.randint(0, 80))} {p} {words(draw, draw.randint(0, 80))}" for p in passages for _ in range(3)]
    clean = [words(draw, 200) + "\nReleased under the MIT License." for _ in range(30)] + [None, "", "twice " * 300]
    rows = repeated_passages(documents(*texts, *clean)).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        part = texts[r.doc_id].encode()[r.start:r.stop].decode()
        assert part.strip() in passages[r.doc_id // 3] and r.first_doc_id == r.doc_id // 3 * 3
    assert not any(r.repeats for r in rows if r.doc_id % 3 == 0) and sum(r.repeats for r in rows) > 50


def test_copies_of_an_edited_copy(documents):
    draw = random.Random(4)
    before, old, new, after = (words(draw, n) for n in (150, 40, 40, 150))
    edited = f"{before} {new} {after}"
    rows = repeated_passages(documents(f"{before} {old} {after}", edited, edited)).collect()
    assert [(r.start, r.stop, r.first_doc_id) for r in rows if r.doc_id == 2 and r.repeats] == [(0, len(edited), 0)]
    assert [(r.start, r.stop, r.first_doc_id) for r in rows if r.doc_id == 1 and not r.repeats] == [(0, len(edited), 0)]
    head, tail = sorted((r.start, r.stop) for r in rows if r.doc_id == 1 and r.repeats)
    # All of the unedited text repeats, but for the chunks around the edit.
    assert head[0] == 0 and len(before) - 150 < head[1] <= len(before) + 1
    assert len(edited) - len(after) - 1 <= tail[0] < len(edited) - len(after) + 150 and tail[1] == len(edited)


def test_empty_table(documents):
    assert repeated_passages(documents("a").limit(0)).count() == 0
