"""Write web pages as WARC archives and read archives back, damaged ones included.

Records end in two line breaks, which is just what Spark's text writer can put behind every row, so archives
are written by Spark itself to any file system it knows.  Pages with equal payloads are stored once; the others
are revisit records that refer to it.

The reader checks every record: its version line, header, length, end and payload digest.  After a failed check
it searches for the next gzip member or version line from which a record can be read, goes on there, and logs
the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import broadcast_if_small, staged

RECORDS_PER_FILE = 2_000
_BLOCK = 1 << 16
_END = "\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: str | None, refers_to: int | None, date: str) -> str:
    """A record without its end."""
    raw = (payload or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(raw)}{_END}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(raw)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = "" if refers_to is not None else payload or ""
    length = len(http) + (len(raw) if refers_to is None else 0)
    return "\r\n".join([*head, f"Content-Length: {length}"]) + _END + http + body


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = _DATE, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record per row of ``pages`` to new archives in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id keeps the
    payload.  A null payload is empty; repeated rows give repeated records, and rows that share an id keep each its own.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                columns = [batch.column(c)[a : a + 500].to_pylist() for c in ("page_id", "url", "payload", "refers_to")]
                yield pa.RecordBatch.from_arrays([pa.array([_record(*row, date) for row in zip(*columns)], pa.string())], ["value"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    # Pages that share an id may have different payloads.
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.coalesce("payload", F.lit("")).cast("binary"))))
    sizes = staged(rows.select("page_id", "digest", F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size")))
    shared = sizes.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = staged(sizes.join(shared, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct())
    (
        rows.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "refers_to")
        .mapInArrow(records, "value string")
        .write.option("lineSep", _END)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


class Record(NamedTuple):
    """A record, or a gap (``problem`` set) of bytes that hold none."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    problem: str | None


class _Damaged(ValueError):
    pass


def _parse(data: bytes, at: int) -> Record:
    """The record at a position of uncompressed bytes."""
    if not data.startswith(b"WARC/1.", at):
        raise _Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise _Damaged("header without end")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length):
        raise _Damaged("no length")
    start = head_end + 4
    end = start + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise _Damaged("record does not end where its length says")
    payload = data[start:end]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        headers["http-length"] = size[1].decode() if size else str(len(payload))
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != payload_digest(payload):
        raise _Damaged("payload does not match its digest")
    return Record(at, end + 4, headers, payload, None)


def _member(data: bytes, at: int) -> list[Record]:
    """The records in the gzip member at a position, with the gaps between them; all have the member's place."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):
            block = data[end : end + _BLOCK]
            parts.append(unzip.decompress(block))
            end += len(block)
    except zlib.error:
        raise _Damaged("broken gzip member") from None
    if not unzip.eof:
        raise _Damaged("gzip member without end")
    end -= len(unzip.unused_data)
    found = [r._replace(start=at, end=end) for r in salvage(b"".join(parts))]
    if all(r.problem for r in found):
        raise _Damaged(found[0].problem if found else "empty gzip member")
    return found


_BEGIN = re.compile(rb"\x1f\x8b\x08|(?:(?<=\n)|\A)WARC/1\.")


def salvage(data: bytes) -> Iterator[Record]:
    """All records that can be read from an archive, in order, with the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records = _member(data, at) if data.startswith(b"\x1f\x8b\x08", at) else [_parse(data, at)]
        except _Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            later = _BEGIN.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield Record(gap, at, {}, b"", problem)
            gap = None
        yield from records
        at = records[-1].end
    if gap is not None:
        yield Record(gap, len(data), {}, b"", problem)


_READ = "path string, start bigint, end bigint, record_id string, record_type string, refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary, problem string"


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records and gaps of all archives in a folder, whatever their names; Spark skips those with _ or . in front.

    Columns: ``path, start, end`` (where it or its gzip member lies), ``record_id, record_type, refers_to, url, payload_bytes,
    payload_digest, payload``, and ``problem``, which is null for records and tells what is wrong with a gap.
    A revisit has the length and digest of the payload that it refers to, but no payload.
    """
    names = [c.split()[0] for c in _READ.split(", ")]
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for n, c in zip(names, _READ.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for r in salvage(content.as_py()):
                    h = r.headers
                    whole = h.get("warc-type") != "revisit"
                    size = len(r.payload) if whole else int(h.get("http-length", 0))
                    digest = payload_digest(r.payload) if whole else h.get("warc-payload-digest", "").removeprefix("sha1:")
                    described = (size, digest, r.payload if with_payload and whole else None) if not r.problem else (None,) * 3
                    rows.append((path, r.start, r.end, h.get("warc-record-id"), h.get("warc-type"), h.get("warc-refers-to"), h.get("warc-target-uri"), *described, r.problem))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, _READ)
