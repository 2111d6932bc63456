"""Removal of repeated spans, by compacting the De Bruijn graph of a corpus.

A run of ``WIDTH`` words is an edge of the graph, from its first ``WIDTH - 1``
words to its last. Edges that several documents share are joined with their
earliest occurrence, the source. Where one edge follows another in a document
and in its source alike, the path does not branch, and both become one span.
Spans are few and long; each is confirmed by comparing the words at its source
coordinates with its own before it is removed.

There is an edge for nearly every word of the corpus, so edges travel packed:
a row holds the edges that one batch of texts has in one hash range. A batch
sends only the first document that has an edge and settles the others itself,
so an edge of a third of all documents is sent once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import slices, utf8, window_hashes
from marketframe.session import materialize

WIDTH = 13
EDGES_PER_RANGE = 1_000_000
BYTES_PER_WORD = 6
HASH_BYTES = 6  # kept of each edge's hash, besides its range; spans are confirmed by their words
BATCH_BYTES = 8 << 20

EDGE_NAMES = ["range", "n", "edges", "docs", "places", "sources", "source_places"]
EDGE_SCHEMA = "range int, n int, edges binary, docs binary, places binary, sources binary, source_places binary"
SPAN_SCHEMA = "doc_id long, start int, length int, source_id long, source_start int"


def planes(values: np.ndarray, width: int | None = None) -> bytes:
    """The values byte plane by byte plane, the lowest first, which compresses well for slowly changing numbers."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return np.ascontiguousarray(data.T[:width]).tobytes()


def unplanes(column: pa.ChunkedArray, counts: list[int], kind: type) -> np.ndarray:
    """The values of all rows of a column written by ``planes``."""
    size, out, at = np.dtype(kind).itemsize, np.zeros(sum(counts), kind), 0
    view = out.view(np.uint8).reshape(-1, size)
    for value, n in zip(column, counts, strict=True):
        data = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, n)
        view[at : at + n, : len(data)] = data.T
        at += n
    return out


def _packed(ranges: np.ndarray, edges: np.ndarray | None, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per range with the packed values that belong to it."""
    order = np.argsort(ranges, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(ranges[order])) + 1).tolist(), len(order)] if len(order) else [0]
    groups = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    arrays = [pa.array([int(ranges[g[0]]) for g in groups], pa.int32()), pa.array([len(g) for g in groups], pa.int32())]
    arrays.append(pa.array([None if edges is None else planes(edges[g], HASH_BYTES) for g in groups], pa.binary()))
    arrays += [pa.array([planes(c[g]) for g in groups], pa.binary()) for c in columns]
    arrays += [pa.nulls(len(groups), pa.binary())] * (len(EDGE_NAMES) - len(arrays))
    return pa.RecordBatch.from_arrays(arrays, EDGE_NAMES)


def _repeats(edges: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For occurrences of edges: which have an earlier document with the same edge, and where each edge's source is."""
    order = np.lexsort((places, docs, edges))
    ordered = edges[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
    source = np.empty(len(order), np.int64)
    source[order] = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    return docs > docs[source], source


def _documents_range(docs: np.ndarray, n_ranges: int) -> np.ndarray:
    """Where the repeats of each document meet: a negative range, apart from those of edges."""
    mixed = (docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return -1 - (mixed % np.uint64(n_ranges)).astype(np.int64)


def _edge_rows(n_ranges: int):
    """Per batch of texts: repeats inside the batch, and the first occurrence of each edge for the other batches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", BATCH_BYTES):
            found = [window_hashes(t, WIDTH) for t in part["text"].to_pylist()]
            counts = [len(f) for f in found]
            edges = np.concatenate(found)
            docs = np.repeat(part["doc_id"].to_numpy(), counts)
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
            repeat, source = _repeats(edges, docs, places)
            first, again = np.flatnonzero(~repeat), np.flatnonzero(repeat)
            ranges = ((edges[first] >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
            yield _packed(ranges, edges[first], docs[first], places[first])
            source = source[again]
            yield _packed(
                _documents_range(docs[again], n_ranges), None, docs[again], places[again], docs[source], places[source]
            )

    return rows


def _range_repeats(n_ranges: int):
    """Per hash range: the occurrences of edges that an earlier document of another batch has.

    Repeats that a batch has settled itself come in negative ranges and pass as they are.
    """

    def repeats(rows: pa.Table) -> pa.Table:
        if rows["range"][0].as_py() < 0:
            return rows
        counts = rows["n"].to_pylist()
        edges = unplanes(rows["edges"], counts, np.uint64)
        docs, places = unplanes(rows["docs"], counts, np.int64), unplanes(rows["places"], counts, np.int32)
        repeat, source = _repeats(edges, docs, places)
        docs_again, places_again, source = docs[repeat], places[repeat], source[repeat]
        ranges = _documents_range(docs_again, n_ranges)
        return pa.Table.from_batches([_packed(ranges, None, docs_again, places_again, docs[source], places[source])])

    return repeats


def _compact(rows: pa.Table) -> pa.Table:
    """Join repeated edges that follow each other in their document and in its source into spans of words."""
    counts = rows["n"].to_pylist()
    docs, sources = (unplanes(rows[c], counts, np.int64) for c in ("docs", "sources"))
    places, source_places = (unplanes(rows[c], counts, np.int32) for c in ("places", "source_places"))
    order = np.lexsort((places, docs))
    docs, places, sources, source_places = (x[order] for x in (docs, places, sources, source_places))
    follows = (docs[1:] == docs[:-1]) & (places[1:] == places[:-1] + 1)
    follows &= (sources[1:] == sources[:-1]) & (source_places[1:] == source_places[:-1] + 1)
    heads = np.flatnonzero(np.concatenate([[True], ~follows]))
    lengths = np.diff(np.append(heads, len(docs))) + WIDTH - 1
    columns = [docs[heads], places[heads], lengths.astype(np.int32), sources[heads], source_places[heads]]
    return pa.table([pa.array(c) for c in columns], ["doc_id", "start", "length", "source_id", "source_start"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of ``texts`` (doc_id, text as bytes) whose every window of ``WIDTH`` words an earlier document has.

    Each row has the span's first word and length, and the earliest document
    and place where its words stand.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_ranges = int(size // (BYTES_PER_WORD * EDGES_PER_RANGE)) + 1
    known = texts.where(F.col("doc_id").isNotNull())
    edges = known.mapInArrow(_edge_rows(n_ranges), EDGE_SCHEMA)
    repeats = edges.groupBy("range").applyInArrow(_range_repeats(n_ranges), EDGE_SCHEMA)
    return repeats.groupBy("range").applyInArrow(_compact, SPAN_SCHEMA)


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _source_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the words at each of the places asked for in a source document."""
    for part in slices(batches, "text"):
        out = []
        for row in part.filter(pc.is_valid(part["wanted"])).to_pylist():
            words = row["text"].split()
            for start, length in {(p["source_start"], p["length"]) for p in row["wanted"]}:
                out.append((row["doc_id"], start, length, _digest(words[start : start + length])))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["source_id", "source_start", "length", "digest"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their confirmed spans."""
    for part in slices(batches, "text"):
        out = []
        for doc_id, text, spans in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            words = text.split()
            keep = np.ones(len(words), bool)
            for span in spans or ():
                covered = slice(span["start"], span["start"] + span["length"])
                if _digest(words[covered]) == span["digest"]:
                    keep[covered] = False
            n = int(np.count_nonzero(keep))
            kept = words if n == len(words) else [words[i] for i in np.flatnonzero(keep)]
            out.append((doc_id, len(words), len(words) - n, b" ".join(kept)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` per row of ``docs``, without spans that an earlier document has.

    A word goes when it lies in a run of ``WIDTH`` words that also stands in a
    document with a smaller doc_id; ``kept_text`` is the rest, joined by single
    spaces, as UTF-8. Null texts have no words. Nothing is removed from rows
    without doc_id, nor because of them, and rows that share a doc_id do not
    count as earlier than each other.
    """
    texts = docs.select("doc_id", utf8("text").alias("text"))
    spans = materialize(repeated_spans(texts))
    place = F.struct("source_start", "length")
    wanted = spans.groupBy(F.col("source_id").alias("doc_id")).agg(F.collect_set(place).alias("wanted"))
    # Both joins read the texts alike, so Spark moves them once for both.
    digests = texts.join(wanted, "doc_id", "left").mapInArrow(
        _source_digests, "source_id long, source_start int, length int, digest binary"
    )
    own = (
        spans.join(digests, ["source_id", "source_start", "length"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length", "digest")).alias("spans"))
    )
    return texts.join(own, "doc_id", "left").mapInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, kept_text binary"
    )
