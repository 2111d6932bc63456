"""Exact deduplication by content-defined chunk recipes.

A rolling hash over the text decides where chunks end, so equal passages are
cut alike wherever they stand. Each distinct chunk gets an identifier that is
verified by its SHA-256 digest, and a document becomes the ordered list of its
chunks' identifiers, its recipe. Documents are equal when their recipes are.
Only identifiers move between machines, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import row_key, slices, utf8
from marketframe.session import materialize

CHUNK_BITS = 13  # chunks of 2**13 bytes on average
WINDOW_STEPS = 5  # the rolling hash sees 2**5 bytes
BLOCK = 1 << 20

_GEAR = np.random.default_rng(20240608).integers(0, 2**32, 256, dtype=np.uint32)

RECIPE_SCHEMA = "row_key long, document_key string, doc_id long, text_sha256 string, fast array<long>, digests array<binary>"


def chunk_ends(data: bytes) -> list[int]:
    """End positions of the content-defined chunks of ``data``; an empty text is one empty chunk.

    Position i ends a chunk when the hash of the 32 bytes up to i has
    ``CHUNK_BITS`` leading zeros. The hash of 2n bytes is that of the later n
    plus the shifted hash of the earlier n, so five vector steps suffice.
    """
    window, cuts = 2**WINDOW_STEPS, []
    values = np.frombuffer(data, np.uint8)
    for start in range(0, len(values), BLOCK):
        skip = min(start, window - 1)
        hashes = _GEAR[values[start - skip : start + BLOCK]]
        for k in range(WINDOW_STEPS):
            earlier = hashes[: -(2**k)] << np.uint32(2**k)
            hashes = hashes.copy()
            hashes[2**k :] += earlier
        ends = np.flatnonzero(hashes[skip:] >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1
        cuts += ends[ends >= window].tolist()
    return cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)]


def _recipe(data: bytes) -> tuple[str, list[int], list[bytes]]:
    """Digest of the text, and for each chunk the first 8 bytes of its digest as a number, and the whole digest."""
    ends = chunk_ends(data)
    digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)]
    fast = [int.from_bytes(d[:8], "little", signed=True) for d in digests]
    return digests[0].hex() if len(ends) == 1 else hashlib.sha256(data).hexdigest(), fast, digests


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    for part in slices(batches, "text"):
        # bytes.lower() changes A-Z only.
        made = list(zip(*(_recipe(t.lower()) for t in part["text"].to_pylist()), strict=True))
        yield pa.RecordBatch.from_arrays(
            [part["row_key"], part["document_key"], part["doc_id"], *(pa.array(m, t) for m, t in zip(made, types, strict=True))],
            ["row_key", "document_key", "doc_id", "text_sha256", "fast", "digests"],
        )


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per document: ``row_key``, doc_id, text_sha256 and its ``recipe`` of verified chunk identifiers.

    A chunk is identified by eight bytes of its digest. Where two different
    digests share these, their chunks are told apart by the whole digest, so
    equal recipes always mean equal chunks in equal order.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), row_key(), "doc_id", utf8("text").alias("text"))
    cut = materialize(keyed.mapInArrow(_recipes, RECIPE_SCHEMA))
    chunks = cut.select(F.explode(F.arrays_zip("fast", "digests")).alias("c")).select("c.fast", "c.digests")
    shared = chunks.groupBy("fast").agg(F.min("digests").alias("a"), F.max("digests").alias("b")).where("a != b")
    clashes = (
        cut.select("row_key", F.explode("fast").alias("fast")).join(shared, "fast", "left_semi").select("row_key").distinct()
    )
    plain = F.transform("fast", lambda x: x.cast("string"))
    full = F.transform("digests", lambda x: F.hex(x))
    return cut.join(clashes.withColumn("clash", F.lit(True)), "row_key", "left").select(
        "row_key", "document_key", "doc_id", "text_sha256", F.when(F.col("clash"), full).otherwise(plain).alias("recipe")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the document that stays of its group of equal texts, the group's size, and whether it is that one.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text equals an empty one. The largest doc_id stays (a null id only where
    all are null); of repeated rows with that id, one row is kept.
    """
    recipes = chunk_recipes(docs)
    order = F.struct(F.col("doc_id"), F.col("row_key"))
    # Written first: adaptive execution splits a recipe of very many documents only where neither side is an aggregate.
    groups = materialize(recipes.groupBy("recipe").agg(F.max(order).alias("stays"), F.count(F.lit(1)).alias("group_size")))
    return recipes.join(groups, "recipe").select(
        "document_key",
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_key") == F.col("stays.row_key")).alias("kept"),
        "text_sha256",
    )
