"""Personal data: agreement with plain regular expressions, checksums, context and masking. All data is made up for the tests."""

import random
import re
import time

from pricecast.llm.pii import BASE_KINDS, find_spans, iban_valid, luhn_valid, mask_personal_data, mask_text, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_valid(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_plain_patterns():
    draw = random.Random(3)
    texts = ["".join(draw.choice("1234.@-+ ()ab_\n") for _ in range(draw.randint(0, 45))) for _ in range(20_000)]
    texts += ["4111 1111 1111 1111", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "+49 (30) 1234-567", "é@b.c x@b.c"]
    for text in texts:
        plain = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if accepted(k, m.group())]
        assert [s[:3] for s in find_spans(text) if s.kind in BASE_KINDS] == plain, text


def test_checksums():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert iban_valid("GB82 WEST 1234 5698 7654 32") and not iban_valid("GB83 WEST 1234 5698 7654 32")


def test_context_decides_on_weak_patterns():
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("ssn 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert kinds("call 555-123-4567") == ["local_phone"] and kinds("lot 555-123-4567") == []
    assert kinds("to GB82 WEST 1234 5698 7654 32.") == ["iban"]


def test_account_numbers_before_capitals_and_numbers():
    assert mask_text("BE68 5390 0754 7034 EUR 250") == "<IBAN> EUR 250"
    assert mask_text("BE68 5390 0754 7034 BANK 2024 EUR") == "<IBAN> BANK 2024 EUR"
    assert mask_text("BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32 OK") == "<IBAN> <IBAN> OK"
    assert mask_text("REF AB12 3456 BE68 5390 0754 7034") == "REF AB12 3456 <IBAN>"
    assert mask_text("BE68539007547034 EUR, BE69 5390 0754 7034 EUR") == "<IBAN> EUR, BE69 5390 0754 7034 EUR"


def test_table_of_odd_rows(documents):
    rows = {r.doc_id: r for r in personal_data(documents(None, "", "mail a@b.io", "x" * 300_000 + "@")).collect()}
    assert [rows[i].n_email for i in range(4)] == [0, 0, 1, 0]
    assert rows[0].base_sha256 == rows[1].base_sha256 and rows[2].spans == "email:5:11"
    assert personal_data(documents("a").limit(0)).count() == 0


def test_masking_keeps_other_columns(documents):
    docs = documents(None, "", "mail a@b.io or +49 301 234 567!")
    out = sorted(mask_personal_data(docs).collect())
    assert [r.text for r in out] == [None, "", "mail <EMAIL> or <PHONE>!"]
    assert [r[2:] for r in out] == [r[2:] for r in sorted(docs.collect())]
    assert mask_text("nothing here") == "nothing here"


def test_time_grows_with_the_length_of_the_text():
    def seconds(n):
        text = "call +49 301 234 567 or 555-123-4567, mail a@b.io " * n
        start = time.process_time()
        assert len(find_spans(text)) == 3 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 16 * seconds(5_000) + 0.5
