"""Benchmark text in documents against plain loops over all windows."""

import re

from pricecast.llm import decontam


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, items, width):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(str(item))
    for text in texts:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        yield len(w), len(hit), sorted(found), bool(hit)


def test_equals_plain_loops(spark, documents, monkeypatch):
    items = [(1, "a b c d e f"), (2, "C d, e"), (3, "É b"), (4, None), (5, "..."), (6, "x"), (10, "b c d e"), (10, "q r s t u")]
    texts = [None, "", "!?", "a b c d e f", "z A b-c d e z x", "é b É b", "x x x", "q r s t", "b c d e f g " * 50, "n\nq r\ts t u"]
    table, docs = spark.createDataFrame(items, "item_id long, text string"), documents(*texts)
    for inline, broadcast in ((50_000, 50_000), (0, 50_000), (0, 0)):  # the three ways to look windows up
        monkeypatch.setattr(decontam, "INLINE_WINDOWS", inline)
        monkeypatch.setattr(decontam, "BROADCAST_WINDOWS", broadcast)
        got = sorted(decontam.contamination(docs, table, width=4).collect())
        assert [tuple(r)[1:] for r in got] == list(expected(texts, items, 4))


def test_clean_documents_stay(spark, documents):
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = documents("see one two three here", "one two", None, (None, "nothing"), "a long text that has one two three in it among other words")
    assert {r.text for r in decontam.drop_contaminated(docs, table, width=3).collect()} == {"one two", None, "nothing"}
    # An item shorter than a window is a usual phrase in longer texts.
    assert {r.doc_id for r in decontam.drop_contaminated(docs, table).collect()} == {1, 2, None, 4}
    assert decontam.drop_contaminated(docs, table.limit(0)).count() == 5


def test_no_python_in_the_plan(spark, documents):
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    plan = decontam.contamination(documents("one two three"), table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
