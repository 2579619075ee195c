"""Near copies against a comparison of all pairs."""

import itertools
import random

from pricecast.llm.components import connected_components
from pricecast.llm.near_dups import drop_near_duplicates, near_duplicates


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts, width, percent):
    sets, label = [shingles(t, width) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label, [len(s) for s in sets]


def test_components_equal_all_pairs(documents):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One", " \t", "É x", "é x"]
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.randint(20, 90))]
        for _ in range(6):  # a chain: each copy changes the last one a little
            texts.append(" ".join(base))
            base = [draw.choice(vocabulary) if draw.random() < 0.04 else w for w in base]
    label, sizes = groups(texts, 2, 80)
    got = {r.doc_id: r for r in near_duplicates(documents(*texts), width=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_of_each_group_stays(documents):
    text = "a b c d e f g h i j k l m n o p"
    docs = documents((5, text), (3, text), (3, text), (None, text), (7, "other words in here"), (8, None))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect() if r.doc_id is not None) == [3, 7, 8]
    assert drop_near_duplicates(docs).where("doc_id is null").count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
