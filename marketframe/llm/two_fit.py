"""Best-two-fit packing of tokenized documents into training sequences.

A sequence is first filled greedily, each time with the longest document that
still fits. If room is left, its smallest document may give way to two unpacked
documents that fill the larger gap more tightly.

Documents of equal length are interchangeable, so the choice only needs the
number of documents of each length, of which there are no more than tokens in a
sequence. It gives a short list of fillings, each used for many sequences.
Every document then finds its place by its rank among those of its length, on
all machines at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.packing import WordTokens
from marketframe.llm.text import slices, utf8
from marketframe.session import materialize

CAPACITY = 2048
ROWS_PER_SALT = 20_000

#: Tables of earlier tasks of the same Python worker, by the tokenizer file's CRC-32.
_tables: dict[int, WordTokens] = {}


class Places(NamedTuple):
    """Where documents of one length go: ``copies`` of them, next to each other, into each of some sequences.

    The documents ranked ``first_rank`` to ``end_rank`` - 1 take these places,
    from the sequence ``first_sequence`` on, each time beginning at ``start``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    begin: int


def _tighter_pair(left: np.ndarray, smallest: int, room: int) -> tuple[int, int] | None:
    """The two lengths in ``left`` with the largest sum above ``smallest`` and up to ``room``, if any."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    # The partner of each length is the longest that fits beside it, itself only if there are two.
    at = np.searchsorted(lengths, room - lengths, "right") - 1
    alone = (at == np.arange(len(lengths))) & (left[lengths] < 2)
    at = at - alone
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(np.argmax(sums))
    return (int(lengths[best]), int(lengths[at[best]])) if sums[best] > smallest else None


def fill_sequences(sizes: dict[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Pack ``sizes[length]`` documents of each length, none longer than ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.items():
        left[length] = n
    packed, sequence, places = np.zeros_like(left), 0, []
    while (rest := np.flatnonzero(left)).size:
        filling: dict[int, int] = {}
        gap, at = capacity, len(rest)
        while (at := min(at, int(np.searchsorted(rest, gap, "right"))) - 1) >= 0:
            length = int(rest[at])
            filling[length] = min(gap // length, int(left[length]))
            gap -= filling[length] * length
        if gap and sum(filling.values()) > 1:
            smallest = min(filling)
            unpacked = left.copy()
            for length, copies in filling.items():
                unpacked[length] -= copies
            if pair := _tighter_pair(unpacked, smallest, gap + smallest):
                filling[smallest] -= 1
                for length in pair:
                    filling[length] = filling.get(length, 0) + 1
        filling = {length: copies for length, copies in filling.items() if copies}
        times, begin = min(int(left[length]) // copies for length, copies in filling.items()), 0
        for length, copies in filling.items():
            rank = int(packed[length])
            places.append(Places(length, rank, rank + copies * times, copies, sequence, begin))
            packed[length] += copies * times
            left[length] -= copies * times
            begin += copies * length
        sequence += times
    return places


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut those longer than ``capacity``; only a last piece is shorter.

    One row per piece, numbered from 0 within its document, with its ``ids``
    as little-endian unsigned 32-bit numbers. A null text counts as empty and
    gives one piece with ``end_id``.
    """
    key, closing, width = zlib.crc32(tokenizer_json.encode()), np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables.get(key) or _tables.setdefault(key, WordTokens(tokenizer_json))
        for part in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), table.encode(part["text"]), strict=True):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), width)):
                    rows.append((doc_id, piece, at // 4, min(width, len(ids) - at) // 4, ids[at : at + width]))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_tightly(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets leave no gaps.

    ``pieces`` has a ``length`` up to ``capacity`` and any other columns. What
    reaches Spark's driver are the numbers of pieces per length, ``capacity``
    rows at most. Pieces of a length are ranked in groups of about
    ``ROWS_PER_SALT``, so no task ever holds a whole length.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    pieces = materialize(pieces)
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    salts = spark.createDataFrame([(k, n // ROWS_PER_SALT + 1) for k, n in sizes.items()], "length long, salts long")
    places = spark.createDataFrame(
        fill_sequences(sizes, capacity),
        "length long, first_rank long, end_rank long, copies long, first_sequence long, begin long",
    )
    salted = pieces.join(F.broadcast(salts), "length").withColumn("salt", F.pmod(F.xxhash64(*columns), "salts")).drop("salts")
    groups = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*columns))
    ranked = salted.withColumn("number", number).join(groups, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("number") - 1)
    among = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where("rank >= first_rank and rank < end_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(among / F.col("copies")))
        .withColumn("offset", F.col("begin") + among % F.col("copies") * F.col("length"))
        .select(*columns, "sequence_id", "offset")
    )


def pack_documents_tightly(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its ids to check the written sequences against."""
    pieces = tokenize_pieces(docs, tokenizer_json, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_tightly(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
