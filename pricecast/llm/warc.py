"""WARC archives: writing pages as records and reading archives back, damaged ones too.

Every record is a gzip member of its own. Pages with equal payloads of at least
``REVISIT_BYTES`` are stored once: the page with the smallest id is a
``response``, the others are ``revisit`` records that refer to it and carry the
response's HTTP header only. Archives are written by Spark's text sink, one row
of raw bytes per member, so they may go to any store that Spark writes and a
lost executor leaves no half file behind.

The reader checks every member's gzip checksum, record frame, length and payload
digest (SHA-256, SHA-1 or MD5). After a failed check it searches for the next gzip
member or version line from which a whole record can be read, and reports the bytes
in between as a gap. It reads compressed and plain archives, also mixed in one file,
and members that hold several records; what is damaged inside a member is a gap with
the member's place.

Null payloads are empty. Rows without an id are written and come back without one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
#: Records and bytes per archive file at most, since a file is read as a whole. A single larger page has its own file.
FILE_RECORDS = 5_000
FILE_BYTES = 512 << 20
#: What the sink puts after each member: a gzip member without content.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER, _VERSION, _BREAK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
#: Longest record header.
_HEADER_BYTES = 1 << 20
_SAFE = "%/:=&?~#+!$,;'@()*[]"


class Record(NamedTuple):
    """One stretch of an archive: a record, or a gap with the reason why it can't be read."""

    start: int
    stop: int
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int
    gap: str | None = None


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One page as a gzip member; ``first`` is the page whose response holds the same payload."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=_SAFE),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + _BREAK, 6, mtime=0)


def _parse(raw: bytes, at: int = 0) -> tuple[int, dict[str, str], bytes, int]:
    """End, fields, payload and full payload length of the record at ``at``; raises ValueError if it isn't whole."""
    head_end = raw.find(_BREAK, at, at + _HEADER_BYTES)
    if not raw.startswith(_VERSION, at) or head_end < 0:
        raise ValueError("no record header")
    lines = raw[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    start = head_end + len(_BREAK)
    stop = start + int(size) if size.isdecimal() and len(size) < 19 else -1
    if stop < 0 or raw[stop:stop + len(_BREAK)] != _BREAK:
        raise ValueError("wrong record length")
    http, payload = b"", raw[start:stop]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(_BREAK)
    full = len(payload)
    if fields.get("warc-type") == "revisit":
        lengths = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"]
        full = int(lengths[0]) if lengths and lengths[0].strip().isdigit() else 0
    elif not _digest_holds(fields.get("warc-payload-digest", ""), payload):
        raise ValueError("wrong payload digest")
    return stop + len(_BREAK), fields, payload, full


def _digest_holds(stated: str, payload: bytes) -> bool:
    """Whether a payload has the digest stated for it, in hex or base 32; unknown kinds of digest pass."""
    kind, _, value = stated.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("sha256", "sha1", "md5"):
        return True
    digest = hashlib.new(kind, payload, usedforsecurity=False)
    return value.lower() in (digest.hexdigest(), base64.b32encode(digest.digest()).decode().lower())


class _Search:
    """The next place of a marker, remembered until the reading passes it."""

    def __init__(self, raw: bytes, marker: bytes):
        self.raw, self.marker, self.found = raw, marker, -1

    def after(self, at: int) -> int:
        if self.found <= at:
            place = self.raw.find(self.marker, at + 1)
            self.found = place if place >= 0 else len(self.raw)
        return self.found


def _member_at(raw: bytes, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``at``."""
    member, parts, used = zlib.decompressobj(31), [], at
    view = memoryview(raw)
    while not member.eof and used < len(raw):  # in pieces: the end of the member isn't known before
        parts.append(member.decompress(view[used:used + 65536]))
        used = min(len(raw), used + 65536)
    if not member.eof:
        raise ValueError("cut gzip member")
    return used - len(member.unused_data), b"".join(parts)


def salvage(raw: bytes) -> Iterator[Record]:
    """All records of an archive in order, and the gaps between them."""
    at, lost, why = 0, None, ""
    marks = [_Search(raw, _MEMBER), _Search(raw, _VERSION)]
    while at < len(raw):
        try:
            if raw.startswith(_MEMBER, at):
                stop, content = _member_at(raw, at)
                records = [r._replace(start=at, stop=stop) for r in salvage(content)]
                if records and all(r.gap for r in records):
                    raise ValueError(records[0].gap)
            else:
                records = [Record(at, *_parse(raw, at))]
                stop = records[0].stop
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, why = at, str(error)
            at = min(mark.after(at) for mark in marks)
            continue
        if lost is not None:
            yield Record(lost, at, {}, b"", 0, why)
            lost = None
        yield from records
        at = stop
    if lost is not None:
        yield Record(lost, len(raw), {}, b"", 0, why)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` rows as WARC files below ``path``, equal payloads once."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = F.octet_length("html") >= REVISIT_BYTES
    # Only payloads that repeat need to be known; counting them combines before the shuffle.
    firsts = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", other.alias("first"))

    def encode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pylist()
                members = [encode_record(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"), r["digest"], r["first"], date) for r in part]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    members = rows.mapInArrow(encode, "member binary").select(F.col("member").cast("string").alias("value"))
    largest = rows.agg(F.max(F.octet_length("html"))).first()[0] or 0
    sink = members.write.option("maxRecordsPerFile", max(1, min(FILE_RECORDS, FILE_BYTES // (largest + 1))))
    sink.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record or gap of the archives below ``path``.

    ``file, start, stop`` say where it lies, ``gap`` why a stretch can't be read
    (null for records), ``fields`` has the record's named fields in lower case.
    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits; ``payload`` is null for them and if ``payloads`` is false.
    """

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                group = []
                for record in salvage(content.as_py()):
                    digest = record.fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    if ":" in digest or not digest:  # another kind: the payload's own, if it is here
                        digest = digest if record.fields.get("warc-type") == "revisit" else hashlib.sha256(record.payload).hexdigest()
                    kept = payloads and record.gap is None and record.fields.get("warc-type") != "revisit"
                    group.append({
                        "file": name.as_py(), "start": record.start, "stop": record.stop, "gap": record.gap,
                        "fields": list(record.fields.items()), "payload_bytes": record.payload_bytes,
                        "payload_digest": None if record.gap else digest, "payload": record.payload if kept else None,
                    })
                    if len(group) == 500:
                        yield pa.RecordBatch.from_pylist(group, schema)
                        group = []
                yield pa.RecordBatch.from_pylist(group, schema)

    schema = pa.schema([
        ("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("gap", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        read, "file string, start long, stop long, gap string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
    )


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: payload length and digest, record type and the page it refers to."""
    records = read_archives(spark, path, payloads=False).where("gap is null")

    def page(field: str) -> F.Column:
        return F.regexp_extract(F.element_at("fields", field), "^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"), "payload_bytes", "payload_digest",
        F.element_at("fields", "warc-type").alias("record_type"), page("warc-refers-to").alias("refers_to"),
    )
