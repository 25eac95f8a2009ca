"""WARC archives: writing pages as records, and reading them back past damage.

Every record is a gzip member of its own. The reader checks each member and
record; where a check fails it looks for the next member or version line that
holds a valid record, reads on from there, and reports the bytes between as a gap.
Members of other writers may hold many records: a damaged one costs none of the others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, utf8
from danbi.session import ship_package

GZIP = 31  # zlib's window setting for gzip members
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|" + VERSION.pattern)
CUT = "truncated member"
BREAK = b"\r\n\r\n"
STEP = 1 << 16


class Record(NamedTuple):
    """A record, or a gap that could not be read: then ``error`` says why and ``headers`` is empty.

    A record with an ``error`` was read from a member that fails its checksum. It is
    complete, but its headers may be wrong.
    """

    start: int
    end: int
    headers: dict[str, str]
    block: bytes
    error: str | None = None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def page_record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The record of a page: a response, or a revisit that has only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return member("".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + BREAK)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 1000,
                   date: str = "1970-01-01T00:00:00Z", key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    id is stored and the others refer to it. A null page is an empty payload. An
    empty table gives a folder without records.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), utf8(html).alias("payload")).withColumn("sha", F.sha1("payload"))
    equal = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha")
             .agg(F.max("id").alias("last"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(equal, "sha", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.when((F.col("id") != F.col("last")) & (F.octet_length("payload") >= least_bytes), F.col("last")).cast("string").alias("refers_to"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            records = [page_record(i.as_py() or "", u.as_py(), p.as_py(), r.as_py(), date) for i, u, p, r in zip(*batch.columns, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

        return apply

    # The text writer puts a separator after every row; an empty gzip member keeps the file valid.
    (map_batches(rows, make, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", records_per_file).option("encoding", "ISO-8859-1")
     .option("lineSep", member(b"").decode("latin-1")).text(path))


def unpack(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``start``, where it ends, and what is wrong with it: then both reach up to the fault."""
    unpacker, parts, at, step = zlib.decompressobj(GZIP), [], start, STEP
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), len(data), CUT
        before = unpacker.copy() if step > 1 else None
        try:
            parts.append(unpacker.decompress(data[at:at + step]))
        except zlib.error as failure:
            if before is None:
                return b"".join(parts), at, str(failure)
            unpacker, step = before, 1  # again byte by byte, for what comes before the fault
            continue
        at += step
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), None


def digest_holds(said: str, payload: bytes) -> bool:
    """Whether a payload has the digest that its record names; true if the algorithm or notation is unknown."""
    name, _, value = said.rpartition(":")
    name = name.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(name, payload).digest()
    value = value.rstrip("=").lower()
    notations = [n for n in (found.hex(), base64.b32encode(found).decode().rstrip("=").lower()) if len(n) == len(value)]
    return not notations or value in notations


def parse(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the uncompressed record at ``start``, and where it ends."""
    if not data.startswith(b"WARC/1.", start):
        raise ValueError("no version line")
    head = data.find(BREAK, start)
    if head < 0:
        raise ValueError("headers without end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head + len(BREAK) + int(headers["content-length"])
    if data[end:end + len(BREAK)] != BREAK:
        raise ValueError("wrong content length")
    block = data[head + len(BREAK):end]
    if headers.get("warc-type") == "response" and (said := headers.get("warc-payload-digest")):
        if not digest_holds(said, block.partition(BREAK)[2]):
            raise ValueError("wrong payload digest")
    return headers, block, end + len(BREAK)


def read_member(data: memoryview, start: int) -> tuple[list[Record], int, str | None]:
    """The records and gaps of the gzip member at ``start``, where it ends, and why it is not whole, if so."""
    content, end, fault = unpack(data, start)
    found, at = [], 0
    while at < len(content):
        try:
            headers, block, at = parse(content, at)
            found.append(Record(start, end, headers, block))
        except ValueError as failure:
            if not found or found[-1].headers:
                found.append(Record(start, end, {}, b"", str(failure)))
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
    records = [r for r in found if r.headers]
    if fault is None:
        return (found, end, None) if records or not found else ([], end, found[0].error)
    if len(found) < 2:
        return [], end, fault  # the fault is in the only record
    # What came before a cut is sound; any other fault may be in the headers of any record.
    return [r._replace(error=None if fault == CUT else fault) for r in records], end, fault


def salvage(data: bytes) -> Iterator[Record]:
    """The records of an archive, gzipped or plain, and the gaps between valid ones.

    Records and gaps within a gzip member have the member's place. A member that is
    not whole gives the records that can be read, and then counts as a gap.
    """
    view, at, gap, error = memoryview(data), 0, None, ""
    while at < len(data):
        if data.startswith(b"\x1f\x8b", at):
            found, end, fault = read_member(view, at)
        else:
            try:
                headers, block, end = parse(data, at)
                found, fault = [Record(at, end, headers, block)], None
            except ValueError as failure:
                found, fault = [], str(failure)
        if gap is not None and found:
            yield Record(gap, at, {}, b"", error)
            gap = None
        yield from found
        if fault is None:
            at = end
            continue
        if gap is None:
            gap, error = at, fault
        following = START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield Record(gap, len(data), {}, b"", error)


COLUMNS = {"file": pa.string(), "start": pa.int64(), "end": pa.int64(), "record_id": pa.string(), "record_type": pa.string(),
           "refers_to": pa.string(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
           "payload": pa.binary(), "error": pa.string()}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives in ``path``, and one per gap, whose ``error`` is not null.

    Records of a member that fails its checksum have an ``error`` too, besides their fields.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload, for revisits
    too; ``payload`` is null for them, and for all if ``payloads`` is false.
    """
    ship_package(spark)

    def row(file: str, r: Record) -> tuple:
        http, _, payload = r.block.partition(BREAK)
        size = re.search(rb"(?im)^content-length: *(\d+)", http)
        stored = bool(r.headers) and r.headers.get("warc-type") != "revisit"
        return (file, r.start, r.end, r.headers.get("warc-record-id"), r.headers.get("warc-type"), r.headers.get("warc-refers-to"),
                r.headers.get("warc-target-uri"), len(payload) if stored else int(size[1]) if size else None,
                digest(payload) if stored else r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                payload if stored and payloads else None, r.error)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                rows = []
                for record in salvage(content.as_py()):
                    rows.append(row(file.as_py(), record))
                    if len(rows) == 500:
                        yield columns(rows)
                        rows = []
                if rows:
                    yield columns(rows)

    def columns(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), COLUMNS.values(), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, list(COLUMNS))

    schema = ("file string, start long, end long, record_id string, record_type string, refers_to string, url string, "
              "payload_bytes long, payload_digest string, payload binary, error string")
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, schema)
