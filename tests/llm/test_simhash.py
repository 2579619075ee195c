"""Fingerprints and their groups against plain loops."""

import random
import re

import numpy as np
import pytest
import xxhash

from pricecast.llm import simhash
from pricecast.llm.simhash import fingerprint, similar_fingerprints, trie_groups


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, bits=4):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def close_marks(draw, centres, each, most):
    out = set()
    for _ in range(centres):
        centre = draw.getrandbits(64)
        for _ in range(each):
            out.add(centre ^ sum(1 << b for b in set(draw.choices(range(64), k=draw.randint(0, most)))))
    return sorted(out)


TEXTS = ["", "one", "One two\tthree", "a b c d e f g", "É à b\x0bc d É à", "the same words " * 50, "x " * 5000, "\x1c not a space\x1c"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text, 4) == plain_fingerprint(text)


def test_trie_finds_the_groups_of_all_pairs():
    marks = close_marks(random.Random(8), 12, 40, 5)
    assert trie_groups(np.array(marks, dtype=np.uint64), np.array([0]), 4).tolist() == plain_groups(marks)


@pytest.mark.parametrize("block_rows", [1 << 18, 25])
def test_groups_of_documents_with_blocks_cut_again(spark, documents, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    draw = random.Random(2)
    bases = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(90)] for _ in range(12)]
    texts = []
    for base in bases:
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(90)] = draw.choice(["new", "words"])
            texts.append(" ".join(words))
    texts += [None, "", " \n", "alone", "alone", "Alone"]
    marks = [plain_fingerprint(t) for t in texts]
    found = {r[0]: (r[1], r[2]) for r in similar_fingerprints(documents(*texts)).collect()}
    assert found == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, plain_groups(marks)))}
    assert len({g for _, g in found.values()}) < len(texts) - 20


def test_repeated_missing_and_no_ids(spark, documents):
    rows = documents((5, "a b c d e"), (5, "quite another text here"), (3, "a b c d e"), (9, "quite another text here"), (None, "a b c d e"))
    found = sorted(((r[0], r[2]) for r in similar_fingerprints(rows).collect()), key=str)
    assert found == [(3, 3), (5, 3), (5, 3), (9, 3), (None, None)]
    assert similar_fingerprints(rows.limit(0)).count() == 0
