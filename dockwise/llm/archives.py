"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a ``filedesc:`` record that names its version.  Header
lines have five fields in version 1 and ten in version 2; the last is the length
of what follows.  The converter synthesises record ids, ISO dates, types and
payload digests.  Archives are rows of a binary table in a shared folder.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import new_run_dir

WHEN = "20261025040000"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
FIELDS = {1: 5, 2: 10}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "file string, archive binary, error string"
BATCH_BYTES = 32 << 20


def arc_record(url: str, block: bytes, version: int) -> bytes:
    url = "".join(url.split()) or "-"
    more = ["200", "-", "-", "0", "pages.arc"] if version == 2 else []
    return " ".join([url, "0.0.0.0", WHEN, "text/html", *more, str(len(block))]).encode() + b"\n" + block + b"\n"


def read_arc(data: bytes, version: int = 1) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record; a ``filedesc:`` record overrides ``version``."""
    at = 0
    while at < len(data):
        end = data.find(b"\n", at) % (len(data) + 1)
        line = data[at:end].decode("utf-8", "replace").strip()
        start = at = end + 1
        if not line:
            continue
        size = line.rsplit(" ", 1)[-1]
        if not re.fullmatch("[0-9]+", size):
            raise ValueError(f"ARC header line without a length: {line[:100]}")
        at += int(size)
        block = data[start:at]
        if line.startswith("filedesc:"):
            version = 2 if block.startswith(b"2") else 1
        fields = line.rsplit(" ", FIELDS[version] - 1)
        if len(fields) != FIELDS[version]:
            raise ValueError(f"ARC header line with {len(fields)} fields in version {version}: {line[:100]}")
        yield dict(url=fields[0], date=fields[2], type=fields[3], cut=at > len(data)), block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block, if it has one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank = re.search(rb"\r?\n\r?\n", block)
    end = blank.end() if blank else len(block)
    return block[:end], block[end:]


def iso_date(digits: str) -> str:
    """An ARC date in ISO form; missing parts are the earliest possible."""
    d = digits if re.fullmatch("[0-9]{4,14}", digits) else "1970"
    d += "00000101000000"[len(d):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(head: dict[str, str], block: bytes, name: str, refers_to: str | None = None) -> bytes:
    """The equivalent WARC record; a revisit leaves out the payload that it repeats."""
    http, payload = split_http(block)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if head["url"].startswith("filedesc:"):
        kind, content, target = "warcinfo", head["type"], "WARC-Filename: " + head["url"].removeprefix("filedesc:").lstrip("/")
    else:
        kind = "revisit" if refers_to else "response" if http or head["url"].startswith("dns:") else "resource"
        content, target = "application/http;msgtype=response" if http else head["type"], f"WARC-Target-URI: {head['url']}"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(name)}", f"WARC-Date: {iso_date(head['date'])}", target,
             f"Content-Type: {content}", f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}", f"Page: {name}"]
    if head["cut"]:
        lines.append("WARC-Truncated: unspecified")
    if refers_to:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}", f"Refers-To-Page: {refers_to}"]
        block = http
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{name}')}>"


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        yield head, data[end + 4:end + 4 + size]
        at = end + 8 + size


def _file_records(path: str, data: bytes) -> Iterator[tuple[str, bytes | None, str | None]]:
    try:
        data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
        for i, (head, block) in enumerate(read_arc(data)):
            yield path, warc_record(head, block, f"{path}#{i}"), None
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield path, None, str(error)


def _convert_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([("file", pa.string()), ("archive", pa.binary()), ("error", pa.string())])
    out, held = [], 0
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
            for row in _file_records(path, data.as_py() or b""):
                out.append(row)
                held += len(row[1] or b"")
                if held > BATCH_BYTES:
                    yield pa.record_batch(list(map(list, zip(*out))), schema=types)
                    out, held = [], 0
    if out:
        yield pa.record_batch(list(map(list, zip(*out))), schema=types)


def convert_archives(files: DataFrame, folder: str) -> DataFrame:
    """Convert ARC files, plain or gzipped, and write one WARC record per row to ``folder``.

    ``files`` is what Spark's ``binaryFile`` reader gives; a task holds the files of
    its partition one at a time.  Returns ``file``, ``archive`` and ``error``.  What
    follows a broken header line cannot be found: the records before it are kept, and
    one row with an ``error`` stands for the rest.  A file broken inside its gzip
    data gives that row alone.  A last record shorter than declared is marked as
    truncated.  Empty files give no rows; a file listed twice is converted twice.
    """
    files.select("path", "content").mapInArrow(_convert_files, RECORDS).write.parquet(folder)
    return files.sparkSession.read.schema(RECORDS).parquet(folder)


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, url, html, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first"))):
            version = 1 + (page or 0) % 2
            arc = arc_record(url or "", HTTP_HEADER + (html or "").encode(), version)
            refers_to = None if first is None or first == page else str(first)
            out += [warc_record(head, block, "" if page is None else str(page), refers_to) for head, block in read_arc(arc, version)]
        yield pa.record_batch([pa.array(out, pa.binary())], ["archive"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda x: int(x) if x else None
    for batch in batches:
        rows = [(number(h["Page"]), int(h["Payload-Length"]), h["WARC-Payload-Digest"][5:], h["WARC-Type"], number(h.get("Refers-To-Page")))
                for data in batch.column("archive").to_pylist() for h, _ in read_warc(data)]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                              ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page to ``folder`` and read them back.

    Of equal payloads the largest ``page_id`` is the response and the others
    revisit it.  Null pages are empty; a page without id is always a response.
    Repeated rows give repeated records.  Pages are joined by their id, so copies
    of one payload, however many, spread over all tasks.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    ids = keyed.select("page_id", "digest").where("page_id is not null")
    first = ids.groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).where("first > last").drop("last")
    revisits = ids.distinct().join(first, "digest").where("page_id < first")
    keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "first").mapInArrow(_convert, "archive binary").write.parquet(folder)
    return pages.sparkSession.read.schema("archive binary").parquet(folder).mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """The archive records of ``pages``."""
    return archive_pages(spark.read.parquet(f"{root}/pages.parquet"), new_run_dir(spark, "archives"))
