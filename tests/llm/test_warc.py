"""Archives: exact round trips, equal payloads stored once, and recovery from damage. Pages and damage are made up for the tests."""

import base64
import gzip
import hashlib
import time

from pricecast.llm.warc import encode_record, page_records, read_archives, salvage, write_archives


def member(page, text, first=None):
    payload = text.encode()
    return encode_record(page, f"http://example.com/{page}", payload, hashlib.sha256(payload).hexdigest(), first, "2024-01-01T00:00:00Z")


def outline(raw):
    return [r.gap is None and r.payload.decode() for r in salvage(raw)]


def test_salvage_recovers_records_after_damage():
    parts = [member(i, f"text {i} " * 50) for i in range(4)]
    texts = [f"text {i} " * 50 for i in range(4)]
    assert outline(b"".join(parts)) == texts
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 0xFF
    raw = parts[0] + bytes(broken) + parts[2] + b"junk" + parts[3][:-5]
    found = list(salvage(raw))
    assert [r.payload.decode() if not r.gap else None for r in found] == [texts[0], None, texts[2], None]
    assert found[0].start == 0 and found[-1].stop == len(raw)
    assert all(a.stop == b.start for a, b in zip(found, found[1:]))  # no byte is unaccounted for


def test_plain_records_and_wrong_lengths():
    plain = [gzip.decompress(member(i, f"page {i}")) for i in range(3)]
    wrong = plain[1].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    assert outline(plain[0] + wrong + plain[2]) == ["page 0", False, "page 2"]
    assert outline(b"") == [] and outline(b"no archive") == [False]


def test_pages_come_back(spark, scratch):
    long = "é<p>" * 40
    rows = [(4, "http://a/b c\r\nx", long), (2, None, long), (9, "u", long), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", "no id"), (2, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, scratch + "/archive")
    got = sorted(map(tuple, page_records(spark, scratch + "/archive").collect()), key=str)
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    kind = lambda i, t: ("revisit", 2) if t == long and i != 2 else ("response", None)
    assert got == sorted([(i, len((t or "").encode()), digest(t), *kind(i, t)) for i, _, t in rows], key=str)
    payloads = {bytes(r.payload).decode() for r in read_archives(spark, scratch + "/archive").where("payload is not null").collect()}
    assert payloads == {long, "short", "", "no id"}


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/archive")
    assert page_records(spark, scratch + "/archive").count() == 0


def plain_record(kind, block, *fields):
    head = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *fields]
    return ("WARC/1.0\r\n" + "".join(f"{f}\r\n" for f in head) + "\r\n").encode() + block + b"\r\n\r\n"


def test_other_kinds_of_records_and_digests():
    block = b"first part\r\n\r\nsecond part"
    sha1 = base64.b32encode(hashlib.sha1(block).digest()).decode()
    whole = plain_record("resource", block, f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: text/plain")
    assert outline(whole) == [block.decode()]
    assert outline(whole.replace(b"second", b"sec0nd")) == [False]


def test_several_records_in_one_member():
    records = [gzip.decompress(member(i, f"page {i}")) for i in range(3)]
    assert outline(gzip.compress(b"".join(records)) + member(3, "page 3")) == [f"page {i}" for i in range(4)]
    records[1] = records[1].replace(b"page 1", b"page x")
    assert outline(gzip.compress(b"".join(records))) == ["page 0", False, "page 2"]


def test_time_grows_with_the_size_of_a_damaged_archive():
    bad = gzip.decompress(member(1, "text")).replace(b"Content-Length: ", b"Content-Length: 7", 1)

    def seconds(n):
        start = time.process_time()
        assert outline(bad * n) == [False]
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 16 * seconds(2_000) + 0.5
