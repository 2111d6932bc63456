"""Harmonic packing of tokenized documents into training sequences.

A sequence holds ``capacity`` tokens. Each document is cut into full sequences
and a tail, and the tail into pieces that fill nearly an exact k-th of a
sequence, for some whole k. Pieces of class k are then interchangeable: every
sequence of that class takes exactly k of them, whichever worker they come
from. Only the last, incomplete sequence of each class is packed piece by
piece, and since there are few classes, that remainder has a fixed size.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.text import slices, utf8
from marketframe.session import materialize

CAPACITY = 4096
SLACK = 128  # a piece may leave a SLACK-th of its place empty before it is cut instead
ROWS_PER_SALT = 200_000
CACHED_PARTS = 800_000
WORD_END = 0xFFFFFFFF  # marks the end of a word among token ids

PIECE_SCHEMA = "doc_id long, start long, length long, places int, doc_tokens long, ids binary"


class WordTokens(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers, looked up once per different word of a batch.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in order. Words of Latin letters, digits
    and common punctuation take a short way: lower case, then the split into
    letters, digits and symbols that the tokenizer itself makes. Those pieces
    (str) and all other words (bytes) are kept here with their ids.
    """

    SHORT_WAY = r"^[!-~\x{A1}-\x{17F}\x{2010}-\x{2027}]*$"
    SPLIT = re.compile(
        "\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿĀ-ſ]+|[0-9²³¹¼-¾]|[^\na-z0-9ªµºß-öø-ÿĀ-ſ²³¹¼-¾]+"
    ).findall

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str | bytes) -> bytes:
        if part == "\n":
            numbers = [WORD_END]
        elif isinstance(part, bytes):
            numbers = self.tokenizer.encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids
        else:
            numbers = [t.id for t in self.tokenize(part if part.isascii() else self.as_letters(part)[0][0])]
        ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(part) < 64:
            self[part] = ids
        return ids

    def word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word; the words that take the short way are split together, one a line."""
        other = pc.invert(pc.match_substring_regex(words, self.SHORT_WAY))
        lines = pa.ListArray.from_arrays([0, len(words)], pc.if_else(other, "", words))
        text = pc.binary_join(lines, "\n")[0].as_py().lower() + "\n"
        ids = np.frombuffer(b"".join(map(self.__getitem__, self.SPLIT(text))), "<u4")
        ends = np.flatnonzero(ids == WORD_END) - np.arange(len(words))
        buffers = [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids[ids != WORD_END])]
        found = pa.array(map(self.__getitem__, words.filter(other).cast(pa.binary()).to_pylist()), pa.binary())
        return pc.replace_with_mask(pa.BinaryArray.from_buffers(pa.binary(), len(words), buffers), other, found)

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """The ids of each text. Once very many parts are kept, all are forgotten and computed again when needed."""
        if len(self) > CACHED_PARTS:
            self.clear()
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        different = words.flatten().dictionary_encode()
        ids = self.word_ids(different.dictionary).take(different.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()


#: Tables of earlier tasks of the same Python worker, by the hash of the tokenizer file.
_tables: dict[int, WordTokens] = {}


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Cut a document of ``tokens`` ids into (length, k) pieces, each fitting k times into a sequence."""
    cuts = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        places = capacity // rest
        room = capacity // places
        length = rest if (room - rest) * SLACK <= room or rest * rest <= capacity else capacity // (places + 1)
        cuts.append((length, capacity // length))
        rest -= length
    return cuts


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` to each, and cut them into pieces for packing.

    One row per piece, with its ``ids`` as little-endian unsigned 32-bit
    numbers. A null text counts as empty and gives one piece with ``end_id``.
    """
    key, closing = hash(tokenizer_json), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables.get(key) or _tables.setdefault(key, WordTokens(tokenizer_json))
        for part in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), table.encode(part["text"]), strict=True):
                ids, start = ids + closing, 0
                for length, places in piece_lengths(len(ids) // 4, capacity):
                    rows.append((doc_id, start, length, places, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                    start += length
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            names = ["doc_id", "start", "length", "places", "doc_tokens", "ids"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def _best_fit(capacity: int):
    """Pack the few pieces left over from all classes, the longest first, each where it leaves the least room."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "places", "rank"], ascending=[False, True, True], ignore_index=True)
        free: list[tuple[int, int]] = []  # (room, number) of the sequences begun, in order
        numbers, offsets = [], []
        for length in rows["length"]:
            at = bisect_left(free, (length, -1))
            room, number = free.pop(at) if at < len(free) else (capacity, len(free))
            numbers.append(number)
            offsets.append(capacity - room)
            insort(free, (room - length, number))
        return rows.assign(sequence=numbers, offset=offsets)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets leave no gaps.

    Takes the columns doc_id, start, length and places of ``piece_lengths``
    and keeps all others. Pieces of a class are numbered in groups of bounded
    size; adding the sizes of the groups before makes the numbers run through
    the whole class, so no task ever holds a class.
    """
    pieces = materialize(pieces)
    groups = pieces.count() // ROWS_PER_SALT + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = salted.groupBy("places", "salt").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("places").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "places",
        "salt",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
        F.sum("size").over(Window.partitionBy("places")).alias("class_size"),
    )
    number = F.row_number().over(Window.partitionBy("places", "salt").orderBy("doc_id", "start"))
    ranked = materialize(
        salted.withColumn("number", number)
        .join(sizes, ["places", "salt"])
        .withColumn("rank", F.col("earlier") + F.col("number") - 1)
        .withColumn("full", F.col("rank") < F.col("class_size") - F.col("class_size") % F.col("places"))
        .drop("salt", "number", "earlier", "class_size")
    )
    sequence = F.floor(F.col("rank") / F.col("places"))
    earlier = (
        Window.partitionBy("places", "sequence").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    full = (
        ranked.where("full")
        .withColumn("sequence", sequence)
        .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
        .withColumn("sequence_id", F.col("sequence") * (capacity + 1) + F.col("places"))
    )
    rest = ranked.where(~F.col("full"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rest.dtypes)
    left = (
        rest.groupBy("full")
        .applyInPandas(_best_fit(capacity), f"{fields}, sequence long, offset long")
        .withColumn("sequence_id", F.col("sequence") * (capacity + 1))
    )
    return full.unionByName(left).drop("rank", "full", "sequence", "places")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its ids to check the written sequences against."""
    pieces = tokenize_pieces(docs, tokenizer_json, end_id, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
