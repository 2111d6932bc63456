"""WARC archives of web pages: writing with segmented records, and reading them back.

Pages are stored as HTTP responses in chunked transfer framing. A block longer
than the segment size is split over continuation records. The reader groups
continuations by the record they continue, orders them by segment number,
checks the total length, and undoes the framing. Of pages with equal long
payloads only one is stored, the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.text import slices, utf8
from marketframe.session import materialize

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 5_000
FLUSH_BYTES = 8 << 20

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, digest string, "
    "origin_id string, segment int, total_length long, block binary"
)
PAGE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, complete boolean"
)


def frame_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe_chunks(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[line + 2 : at])
        at += 2


def record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One WARC record without the blank lines that end it; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))] if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def record_name(page_id: int | None, payload_digest: bytes) -> str:
    """The record id of a page: equal only for pages with the same id and the same payload."""
    return f"<urn:page:{page_id}:{payload_digest.hex()}>"


def page_records(page: dict, written: str, segment_bytes: int) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    payload = page["payload"]
    sha1 = hashlib.sha1(payload).digest()
    name = record_name(page["page_id"], sha1)
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "") or name[1:-1]
    digest = "sha1:" + base64.b32encode(sha1).decode()
    head = [("WARC-Date", written), ("WARC-Target-URI", target)]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["first_id"] is not None and page["first_id"] != page["page_id"]:
        fields = [("WARC-Type", "revisit"), ("WARC-Record-ID", name), *head, ("WARC-Payload-Digest", digest)]
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_name(page["first_id"], sha1))]
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        return [record([*fields, ("Content-Type", "application/http")], block)]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + frame_chunks(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", name), *head, ("WARC-Payload-Digest", digest)]
    fields += [("Content-Type", "application/http"), ("WARC-Segment-Number", 1 if len(parts) > 1 else None)]
    out = [record(fields, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:{n}>"), *head]
        fields += [("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", n)]
        fields += [("WARC-Segment-Total-Length", len(block) if n == len(parts) else None)]
        out.append(record(fields, part))
    return out


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a response or a revisit per row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``path``.

    A null html is an empty payload. Of rows with equal payloads of at least
    ``REVISIT_BYTES``, those with the largest page_id are stored and the
    others refer to them.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = utf8("html")
    keyed = pages.select(
        "page_id",
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        # Short payloads are never shared: their key is null, which joins nothing.
        F.when(F.length(payload) >= REVISIT_BYTES, F.sha2(payload, 256)).alias("same"),
    )
    # Written first: adaptive execution splits a payload of very many pages only where neither side is an aggregate.
    shared = materialize(
        keyed.where(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "payload"):
            rows = [r for page in part.to_pylist() for r in page_records(page, written, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    records = keyed.join(shared, "same", "left").select("page_id", "url", "payload", "first_id")
    (
        records.mapInArrow(to_records, "value binary")
        .select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record in an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("an archive record does not start with its version")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "refers_to", "digest", "origin_id", "segment", "total_length", "block"]
    kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for content in batch["content"]:
            rows, held = [], 0
            with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                for fields, block in read_records(stream):
                    name, number = fields["warc-record-id"], fields.get("warc-segment-number")
                    total = fields.get("warc-segment-total-length")
                    rows.append(
                        (
                            name,
                            fields["warc-type"],
                            fields.get("warc-refers-to"),
                            fields.get("warc-payload-digest"),
                            fields.get("warc-segment-origin-id", name),
                            number and int(number),
                            total and int(total),
                            block,
                        )
                    )
                    held += len(block)
                    if held > FLUSH_BYTES:
                        yield flush(rows)
                        rows, held = [], 0
            yield flush(rows)


def _page_id(name: str | None) -> int | None:
    """The page id inside a record id; null ids are written as None."""
    part = name.split(":")[2] if name else "None"
    return None if part == "None" else int(part)


def _page_row(row: dict, block: bytes, complete: bool) -> tuple:
    """A result row from a record's fields and its whole block."""
    http, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (h.partition(b":") for h in http.split(b"\r\n")[1:])}
    stated = base64.b32decode(row["digest"].removeprefix("sha1:")).hex()
    if row["record_type"] == "revisit":
        size = int(headers[b"content-length"])
        return _page_id(row["record_id"]), size, stated, "revisit", _page_id(row["refers_to"]), complete
    payload = b""
    if complete:
        payload = unframe_chunks(body) if headers.get(b"transfer-encoding") == b"chunked" else body
    digest = hashlib.sha1(payload).hexdigest()
    return _page_id(row["record_id"]), len(payload), digest, "response", None, complete and digest == stated


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "block"):
        yield _page_batch([_page_row(r, r["block"], True) for r in part.to_pylist()])


def _joined_pages(segments: pa.Table) -> pa.Table:
    """Put the segments of one record together; copies of the record give as many rows."""
    rows = sorted(segments.to_pylist(), key=lambda r: r["segment"])
    by_number = {r["segment"]: r for r in rows}
    first, last = by_number.get(1), rows[-1]
    if first is None:  # nothing but continuations: what they continue is lost
        return pa.Table.from_batches([_page_batch([])])
    block = b"".join(r["block"] for r in by_number.values())
    complete = len(by_number) == last["segment"] and len(block) == last["total_length"]
    copies = sum(r["segment"] == 1 for r in rows)
    return pa.Table.from_batches([_page_batch([_page_row(first, block, complete)] * copies)])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives of folder ``path``, segmented records put together.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) describe the page's full
    payload, for revisits as their record states it. ``complete`` is false
    where segments are missing or lengths or digests disagree; the payload of
    such a response counts as empty.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(_parse_archives, RECORD_SCHEMA)
    whole = records.where(F.col("segment").isNull()).mapInArrow(_whole_pages, PAGE_SCHEMA)
    joined = records.where(F.col("segment").isNotNull()).groupBy("origin_id").applyInArrow(_joined_pages, PAGE_SCHEMA)
    return whole.union(joined)
