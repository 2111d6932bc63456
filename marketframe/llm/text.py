"""Shared helpers for operators that read whole texts in Arrow batches.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, which is what ``bytes.split()`` yields.
Texts travel to Python as UTF-8 bytes, so nothing is decoded needlessly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes, null as empty."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("binary"), F.lit(b""))


def row_key() -> Column:
    """A key made of a row's doc_id and text, the same wherever it is computed; only repeats of a document share it."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return F.sha2(F.concat(name, F.lit(b":"), utf8("text")), 256).alias("document_key")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes, at least one row each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64)
        part = np.concatenate([[0], np.cumsum(sizes)[:-1]]) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut ``data`` at spaces into blocks of about ``size`` bytes, so that no word is divided."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64, at least ``length`` of each."""
    global _powers, _inverses
    if len(_powers) < length:
        n = 1 << (length - 1).bit_length()
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverses")):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word; different inputs stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(text: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, by the position of its first word.

    Equal word sequences have equal hashes in every text. The hash of a run
    is the difference of two prefix sums, so its cost does not depend on
    ``width``; long texts are hashed in blocks.
    """
    joined = b" ".join(text.split())
    if not joined:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined + b" ", np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    n = len(ends) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    starts = np.concatenate([[0], ends[:-1]])
    out, first = np.empty(n, np.uint64), 0
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES)) - width + 1))
        base, stop = starts[first], ends[last + width - 2]
        powers, inverses = _tables(int(stop - base))
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:stop]] * powers[: stop - base], out=sums[1:])
        begin = starts[first:last] - base
        out[first:last] = (sums[ends[first + width - 1 : last + width - 1] - base] - sums[begin]) * inverses[begin]
        first = last
    return mix(out)


def sent_if_small(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of a few fixed-width columns, marked to be sent to all machines if there are no more than ``limit``."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is among the document_keys of ``kept``; columns stay as they are."""
    return docs.withColumn("document_key", row_key()).join(kept, "document_key", "left_semi").select(*docs.columns)
