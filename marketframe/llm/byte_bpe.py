"""Byte-level BPE encoding by replaying merges over a corpus, and decoding.

A task collects the distinct pieces of the texts it holds and lays their bytes
out in one long array. An inverted index maps every pair of neighbouring
tokens to the positions where it stands. Merges are then applied in rank
order, each at all its positions at once, and only the neighbours of a merged
pair are looked at again. No data moves between machines.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import slices, utf8

#: How texts are cut into pieces before merging: contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts of ASCII characters only, where plain character classes are faster.
ASCII_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

#: Pieces of a text take about ten times its size in memory, so few bytes are encoded at once.
ENCODED_AT_ONCE = 3 << 20
CACHED_PIECES = 300_000

NO_MERGE = 2**31 - 1

#: The merge table and the pieces encoded by earlier tasks of the same Python worker, by the hash of the vocabulary.
_encoded: dict[int, tuple[MergeTable, dict[str, bytes]]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@dataclass
class MergeTable:
    """Which neighbouring tokens merge: the sorted ``pairs`` (left id, right id) with the ``merged`` id of each.

    A token is ``early`` when it can merge further with a rank below its own.
    """

    pairs: np.ndarray
    merged: np.ndarray
    bytes_ids: np.ndarray
    early: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> MergeTable:
        size, find = max(ranks.values(), default=-1) + 1, ranks.get
        rows = [
            (left, right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := find(token[:cut])) is not None and (right := find(token[cut:])) is not None
        ]
        left, right, merged = np.array(rows, np.int64).reshape(-1, 3).T
        early = np.zeros(size, bool)
        early[left[merged < left]] = early[right[merged < right]] = True
        pairs = left << 32 | right
        order = np.argsort(pairs)
        # The last entry matches no pair and keeps every search inside the table.
        pairs, merged = np.append(pairs[order], 2**63 - 1), np.append(merged[order], NO_MERGE)
        return cls(pairs, merged, np.array([find(bytes([b]), size) for b in range(256)]), early)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or ``NO_MERGE``."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NO_MERGE)


def file_positions(index: dict[int, list[np.ndarray]], ranks: np.ndarray, positions: np.ndarray) -> list[int]:
    """Add positions to the inverted index under the rank of their pair; returns the ranks that are new there."""
    order = np.argsort(ranks, kind="stable")
    ranks, positions = ranks[order], positions[order]
    ends = [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
    start, added = 0, []
    for rank, end in zip(ranks[[e - 1 for e in ends]].tolist() if len(ranks) else [], ends, strict=False):
        if rank in index:
            index[rank].append(positions[start:end])
        else:
            index[rank] = [positions[start:end]]
            added.append(rank)
        start = end
    return added


def replay_merges(pieces: list[bytes], table: MergeTable) -> list[bytes]:
    """Each piece's token ids after all merges of ``table``, the lowest rank first, left to right, as 32-bit numbers."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(data)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    # Position n stands for "no neighbour"; its token is in no pair.
    tokens = np.append(table.bytes_ids[data], len(table.early))
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[bounds[1:][bounds[1:] > 0] - 1] = after[n] = n
    before[bounds] = n
    pair = table.find(tokens, tokens[after])
    index: dict[int, list[np.ndarray]] = {}
    mergeable = np.flatnonzero(pair != NO_MERGE)
    order = file_positions(index, pair[mergeable], mergeable)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        found = index.pop(rank)
        at = np.concatenate(found) if len(found) > 1 else found[0]
        at = at[pair[at] == rank]  # the others are stale: a merge has changed one of their tokens
        if len(at) > 1:
            at.sort()
            at = at[np.append(True, at[1:] != at[:-1])]
            if table.early[rank]:
                # A merge of lower rank may follow and goes first in its piece, so only the leftmost is applied now.
                piece = np.searchsorted(bounds, at, side="right")
                first = np.append(True, piece[1:] != piece[:-1])
                if not first.all():
                    index[rank] = [at[~first]]
                    heapq.heappush(order, rank)
                    at = at[first]
            else:
                # Of pairs that overlap, as in a run of one letter, every second is applied.
                place = np.arange(len(at))
                apart = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 0]
        gone = after[at]
        following = after[gone]
        tokens[at], tokens[gone], pair[gone] = rank, -1, NO_MERGE
        after[at], before[following] = following, at
        touched = np.concatenate([at, before[at]])
        ranks = table.find(tokens[touched], tokens[after[touched]])
        pair[touched] = ranks
        grown = ranks != NO_MERGE
        if grown.any():
            for new in file_positions(index, ranks[grown], touched[grown]):
                heapq.heappush(order, new)
    left = tokens[:n] >= 0
    ends = (4 * np.append(0, np.cumsum(left))[bounds]).tolist()
    ids = tokens[:n][left].astype("<i4").tobytes()
    return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def encode_texts(
    texts: list[str], ranks: dict[bytes, int], table: MergeTable, pattern: str, known: dict[str, bytes]
) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit numbers; ``known`` keeps the pieces encoded so far."""
    split = regex.compile(pattern).findall
    plain = ASCII_PATTERN.findall if pattern == SPLIT_PATTERN else split
    cut = [plain(text) if text.isascii() else split(text) for text in texts]
    if len(known) > CACHED_PIECES:
        known.clear()
    new = list(set(chain.from_iterable(cut)).difference(known))
    as_bytes = [piece.encode() for piece in new]
    for piece, data, ids in zip(new, as_bytes, replay_merges(as_bytes, table), strict=True):
        # A piece that is a token itself stays whole, even if no merges lead to it.
        known[piece] = struct.pack("<i", ranks[data]) if data in ranks else ids
    return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs``: the token ids of its whole text; a null or empty text has none.

    ``ranks`` travels with the tasks, so executors need no vocabulary file.
    """
    vocabulary = hash(frozenset(ranks.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoded:
            _encoded[vocabulary] = MergeTable.of(ranks), {}
        table, known = _encoded[vocabulary]
        for part in slices(batches, "text", ENCODED_AT_ONCE):
            texts = [t.decode("utf-8", "replace") for t in part["text"].to_pylist()]
            ids = encode_texts(texts, ranks, table, pattern, known)
            lengths = (np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)
            flat = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))], ["doc_id", "ids"]
            )

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's ``ids`` stand for."""
    size = max(ranks.values(), default=-1) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            flat = table.take(ids.flatten())
            ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset : flat.offset + len(flat) + 1]
            lengths = np.asarray(pc.list_value_length(ids).fill_null(0))
            bounds = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
            joined = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int32)), flat.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: its number of tokens, and digests of the written ids and of the bytes they decode to."""
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
