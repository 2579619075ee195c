"""Personal data in free text: patterns propose, checksums confirm, context scores.

Four base kinds are always reported when their pattern and check hold: e-mail
addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers. Further kinds are reported only when their score reaches
``MIN_SCORE``: a pattern gives a starting score, a passed checksum (mod 97 for
bank accounts) raises it, and a telling word shortly before the span raises it
again. Added spans never overlap a base span.

Null and empty texts have no spans. Positions count code points, end exclusive.
All scans are linear in the length of the text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.6
CONTEXT_CHARS = 48

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits can only match from its first digit on, so the look-behind
# changes no result. It follows the digit, which lets the scan skip to digits.
_IP = re.compile(r"([0-9](?<![0-9].)[0-9]*+)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?<![0-9].)(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# kind, pattern, starting score, words before the span that raise the score
_ADDED = (
    ("iban", re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), 0.3,
     re.compile(r"iban|account|konto|cuenta|compte", re.I)),
    ("national_id", re.compile(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.4,
     re.compile(r"ssn|social security|tax id", re.I)),
    ("local_phone", re.compile(r"[0-9](?<![0-9+-].)[0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"), 0.4,
     re.compile(r"phone|mobile|call|tel\b|telefon|tel[eé]fono|t[eé]l[eé]phone", re.I)),
)
_CHECKSUM_GAIN, _CONTEXT_GAIN = 0.5, 0.4
#: Characters of a bank account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """The Luhn check: every second digit from the right doubled, digit sum divisible by ten."""
    plain = sum(map(int, digits[-1::-2]))
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (plain + doubled) % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 check of a bank account number: rearranged and spelled in digits, remainder one."""
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield Span("email", start, done, 1.0)
        at = text.find("@", done)


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            yield Span("ip", m.start(), m.end(), 1.0)


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m.group())
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                yield Span("card", m.start(), m.end(), 1.0)


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield Span("phone", m.start(), m.end(), 1.0)


def _ibans(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Start and end of each valid bank account number, without words or numbers in capitals that follow it."""
    m = pattern.search(text)
    while m:
        found = m.group()
        borders = [i for i, c in enumerate(found) if c == " "]
        length = _IBAN_LENGTHS.get(found[:2])
        fitting = [i for i in [*borders, len(found)] if len(found[:i].replace(" ", "")) == length]
        ends = [*fitting, len(found), *([] if length else reversed(borders))]
        end = next((i for i in ends if iban_valid(found[:i])), None)
        if end:
            yield m.start(), m.start() + end
        m = pattern.search(text, m.start() + (end or 1))


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order and apart from each other."""
    starts, ends = [], []
    for s in sorted(spans, key=lambda s: s.start):
        if ends and s.start < ends[-1]:
            ends[-1] = max(ends[-1], s.end)
        else:
            starts.append(s.start)
            ends.append(s.end)
    return starts, ends


def _added(text: str, taken: list[Span]) -> Iterator[Span]:
    starts, ends = _merged(taken)
    for kind, pattern, score, context in _ADDED:
        for start, end in _ibans(text, pattern) if kind == "iban" else map(re.Match.span, pattern.finditer(text)):
            before = bisect_left(starts, end)
            if before and ends[before - 1] > start:
                continue
            total = score + (_CHECKSUM_GAIN if kind == "iban" else 0)
            if context.search(text, max(0, start - CONTEXT_CHARS), start):
                total += _CONTEXT_GAIN
            if total >= MIN_SCORE:
                yield Span(kind, start, end, min(1.0, total))


def find_spans(text: str | None) -> list[Span]:
    """All spans of one text: base kinds in their order, then added kinds, each by start."""
    if not text:
        return []
    base = [*_emails(text), *_ips(text), *_cards(text), *_phones(text)]
    return base + list(_added(text, base))


def mask_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets.

    Where spans overlap (a card inside a phone number), the whole stretch gets
    the kind of the span that starts first. Null stays null.
    """
    if not text:
        return text
    out, done = [], 0
    for s in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done:s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join(out) + text[done:] if out else text


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans per base kind counted, all spans and their scores listed.

    ``base_sha256`` is the SHA-256 of the base spans' text form, ``spans`` the
    same form of all spans, ``scores`` their scores in the same order. Repeated
    rows give repeated results; other columns of ``docs`` are not read.
    """
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, scores array<double>"
    )

    def scan(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py())
                base = [s for s in spans if s.kind in BASE_KINDS]
                counts = [sum(s.kind == k for s in base) for k in BASE_KINDS]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append((*counts, digest, _joined(spans), [s.score for s in spans]))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.float64())]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays],
                names=[id_col, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores"],
            )

    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked.

    Only the text column is changed; null and empty texts stay as they are.
    """
    at = docs.columns.index(text_col)

    def mask(batches):
        for batch in batches:
            column = batch.column(at)
            texts = pa.array((mask_text(t.as_py()) for t in column), column.type, size=len(column))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]], schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
