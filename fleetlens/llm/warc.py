"""Writing web pages to WARC archives and reading chosen records back.

Writing goes index first: each task streams its pages into archive files and
returns one index row per record with the file, offset, length, URL and payload
digest. Reading starts from index rows: they are sorted by place, neighbouring
byte ranges are joined into one read, and only the bytes of chosen records are
fetched. Records are compressed one by one, as is usual for ``.warc.gz``.

A page whose payload another page has already is written as a revisit: headers
only, pointing to the page with the smallest id among those with equal payloads.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.stored import stored
from fleetlens.session import new_run_dir

INDEX = "record_id string, url string, record_type string, digest string, file string, offset bigint, length bigint"
RECORD = "record_id string, url string, record_type string, refers_to string, digest string, payload_bytes bigint, payload binary"
#: Size at which a task starts another archive file.
FILE_BYTES = 1 << 30
#: Compressed bytes for one reading task, and for one read within it.
TASK_BYTES, READ_BYTES = 16 << 20, 8 << 20
#: Unwanted bytes between two records that are read along rather than skipped.
GAP_BYTES = 64 << 10

_SAME_PAYLOAD = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def _line(text: str | None) -> str:
    """A header value must be free of line breaks and blanks."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def _record(record_id: str, url: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def _write(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write records to new files; a repeated task writes new ones, which its index rows name."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, name, at = None, "", 0
    try:
        for batch in batches:
            rows = []
            for record_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                url, payload = _line(url), payload or b""
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                packed = pack.compress(_record(record_id, url, date, payload, digest, refers_to)) + pack.flush()
                out.write(packed)
                rows.append((record_id, url, "response" if refers_to is None else "revisit", digest, f"{folder}/{name}", at, len(packed)))
                at += len(packed)
            if rows:
                names = [part.split()[0] for part in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
    finally:
        if out is not None:
            out.close()


def write_archives(
    pages: DataFrame,
    *,
    folder: str | None = None,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page and return the stored index of all records.

    Payloads are the text in UTF-8; a null one is empty. Of pages with equal
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the others revisit it; rows that repeat that id are responses too.
    ``date`` is written as the time of capture. ``folder`` must be visible to all
    executors; by default it is a new one in the shared folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    first = stored(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1 and first is not null").select("digest", "first"),
        "warc-repeats",
    )
    refers_to = F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first").cast("string"))
    records = rows.join(first, "digest", "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")), "url", "payload", "digest", refers_to
    )
    return stored(records.mapInArrow(partial(_write, folder, date), INDEX), "warc-index")


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), rest


def _parse(packed: bytes, with_payload: bool) -> tuple:
    """The fields of one record; its payload must have the digest that its header states."""
    headers, block = _headers(zlib.decompress(packed, 31))
    http, payload = _headers(block[: int(headers["Content-Length"])])
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    size = int(http["Content-Length"])
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest or size != len(payload):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page, refers_to = (headers[h][len("<urn:page:") : -1] if h in headers else None for h in ("WARC-Record-ID", "WARC-Refers-To"))
    return page, headers["WARC-Target-URI"], kind, refers_to, digest, size, payload if with_payload and kind == "response" else None


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join neighbouring records of the sorted index into (file, start, end, records)."""
    name, start, end, records = None, 0, 0, []
    for batch in batches:
        for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if records and (file != name or offset > end + GAP_BYTES or offset + length > start + READ_BYTES):
                yield name, start, end, records
                records = []
            if not records:
                name, start, end = file, offset, offset
            records.append((offset, length))
            end = max(end, offset + length)
    if records:
        yield name, start, end, records


def _read(with_payload: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [part.split() for part in RECORD.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    file, source = None, None
    for name, start, end, records in _ranges(batches):
        if name != file:
            store, path = fs.FileSystem.from_uri(name)
            file, source = name, store.open_input_file(path)
        data = source.read_at(end - start, start)
        rows = [_parse(data[offset - start : offset - start + length], with_payload) for offset, length in records]
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows), fields)], [f for f, _ in fields])


def read_records(index: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Read the records that the given index rows name.

    Returns their headers, the payload's size and digest, and the payload itself
    for responses. A revisit has the size and digest of the payload it repeats.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    places = index.select("file", "offset", "length").repartitionByRange(max(1, math.ceil(total / TASK_BYTES)), "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(partial(_read, with_payload), RECORD)
