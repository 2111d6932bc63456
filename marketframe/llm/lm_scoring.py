"""Language-model scoring by cross-entropy difference.

Two bigram models, one of a target corpus and one of all documents, judge
every word of a text. The mean difference of their losses tells how much more
the text resembles the target than the corpus at large. The models are
matched: they share one vocabulary, one smoothing, and the same total weight.
A document that is part of a corpus is judged by the rest of it.

Every distinct word and pair of neighbouring words has counts of its own, told
apart by 63-bit hashes, so the models grow with the corpus and no machine holds
them whole. Texts are encoded in batches. A batch sends each of its distinct
words and pairs once to the hash range where its counts are summed over the
corpus, and gets the sums back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import mix, sent_if_small, slices, utf8, window_hashes
from marketframe.session import materialize

BATCH_BYTES = 8 << 20
WORDS_PER_RANGE = 600_000
BROADCAST_IDS = 4_000_000
PRIOR_WEIGHT = 16.0  # how many observations of a word's history the word's own frequency is worth

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)

BATCH_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, "
    "all_words long, target_words long, n int, words binary, codes binary"
)
COUNT_SCHEMA = "batch long, range int, n int, keys binary, target binary, background binary"
TOTAL_SCHEMA = "batch long, range int, n int, vocabulary long, target binary, background binary"
SCORE_SCHEMA = "doc_id long, n_words long, target_loss double, background_loss double, loss_difference double"


def _table(schema: str, *columns: list | np.ndarray) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    kinds |= {"array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _pack(values: np.ndarray) -> bytes:
    """The values compressed byte plane by byte plane, which suits numbers whose high bytes are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(parts: list[bytes], sizes: list[int], kind: type) -> np.ndarray:
    """The values of all ``parts``, each written by ``_pack``."""
    width = np.dtype(kind).itemsize
    planes = [pa.decompress(p, n * width, "zstd", asbytes=True) for p, n in zip(parts, sizes, strict=True)]
    whole = [np.frombuffer(p, np.uint8).reshape(width, n).T for p, n in zip(planes, sizes, strict=True)]
    return np.ascontiguousarray(np.concatenate(whole)).view(kind).ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of texts: the hashes of its distinct words, and each word of the texts as a number among them."""
    for part in slices(batches, "text", BATCH_BYTES):
        found = [window_hashes(t, 1) for t in part["text"].to_pylist()]
        words, codes = np.unique(np.concatenate(found), return_inverse=True)
        chosen, lengths = [bool(c) for c in part["in_target"].to_pylist()], [len(f) for f in found]
        packed = [_pack(v) for v in (np.diff(words, prepend=np.uint64(0)), codes.astype(np.uint32))]
        row = [part["doc_id"].to_pylist(), chosen, lengths, len(codes), int(np.dot(chosen, lengths)), len(words)]
        yield _table(BATCH_SCHEMA, *([v] for v in row), *([p] for p in packed))


class Batch:
    """The words and pairs of a batch of texts, as places among its sorted distinct ``keys``.

    ``doc`` is the text of each word, and ``after`` the places of the words
    that follow another one in their text. Keys of words are even, those of
    pairs odd.
    """

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.lengths = row["doc_ids"], np.array(row["lengths"], np.int64)
        self.in_target = np.array(row["in_target"], bool)
        words = np.cumsum(_unpack([row["words"]], [row["n"]], np.uint64), dtype=np.uint64)
        codes = _unpack([row["codes"]], [row["all_words"]], np.uint32).astype(np.int64)
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.after = np.flatnonzero(self.doc[1:] == self.doc[:-1]) + 1
        n = max(len(words), 1)
        pairs, pair_codes = np.unique(codes[self.after - 1] * n + codes[self.after], return_inverse=True)
        pair_keys = mix(words[pairs // n] * _PAIR_FACTOR + words[pairs % n]) | np.uint64(1)
        self.keys, places = np.unique(np.concatenate([words & ~np.uint64(1), pair_keys]), return_inverse=True)
        self.words, self.pairs = places[: len(words)][codes], places[len(words) :][pair_codes]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in the texts of the target, and in all."""
        chosen = self.in_target[self.doc]
        of = lambda words, pairs: np.bincount(words, minlength=len(self.keys)) + np.bincount(pairs, minlength=len(self.keys))
        return of(self.words[chosen], self.pairs[chosen[self.after]]), of(self.words, self.pairs)


def _batch_counts(n_ranges: int):
    """Per batch, a row for each hash range with the keys that lie there and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                row = rows.slice(i, 1).to_pylist()[0]
                batch = Batch(row)
                target, background = batch.counts()
                ranges = (batch.keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
                cuts = np.searchsorted(ranges, np.arange(n_ranges + 1, dtype=np.uint64)).tolist()
                parts = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield _table(
                    COUNT_SCHEMA,
                    [row["batch"]] * n_ranges,
                    range(n_ranges),
                    [p.stop - p.start for p in parts],
                    [_pack(np.diff(batch.keys[p], prepend=np.uint64(0))) for p in parts],
                    *([_pack(c[p].astype(np.uint32)) for p in parts] for c in (target, background)),
                )

    return count


def _range_totals(rows: pa.Table) -> pa.Table:
    """For every batch the counts of its keys over all batches, and how many different words the hash range has."""
    sizes = rows["n"].to_pylist()
    cuts = np.cumsum(sizes)[:-1]
    steps = np.split(_unpack(rows["keys"].to_pylist(), sizes, np.uint64), cuts)
    keys = np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps])
    distinct, places = np.unique(keys, return_inverse=True)
    totals = []
    for name in ("target", "background"):
        sums = np.bincount(places, _unpack(rows[name].to_pylist(), sizes, np.uint32), len(distinct)).astype(np.int64)
        totals.append([_pack(t) for t in np.split(sums[places], cuts)])
    vocabulary = [int(np.count_nonzero(distinct & np.uint64(1) == 0))] * len(sizes)
    columns = rows["batch"].to_pylist(), rows["range"].to_pylist(), sizes, vocabulary
    return pa.Table.from_batches([_table(TOTAL_SCHEMA, *columns, *totals)])


def repeats(entries: np.ndarray) -> np.ndarray:
    """How often each element occurs among ``entries``."""
    _, place, counts = np.unique(entries, return_inverse=True, return_counts=True)
    return counts[place]


def _scorer(target_words: int, all_words: int):
    """Scores of a batch of texts by the total counts of its keys; both models weigh as much as the target corpus."""

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        batch, totals = Batch(rows.to_pylist()[0]), totals.sort_by("range")
        vocabulary = sum(totals["vocabulary"].to_pylist())
        own_words = repeats(batch.doc * len(batch.keys) + batch.words)
        own_pairs = repeats(batch.doc[batch.after] * len(batch.keys) + batch.pairs)
        means = []
        for name, weight, counted in (
            ("target", 1.0, batch.in_target[batch.doc]),
            ("background", target_words / max(all_words, 1), np.ones(len(batch.doc), bool)),
        ):
            counts = _unpack(totals[name].to_pylist(), totals["n"].to_pylist(), np.int64)
            seen = (counts[batch.words] - own_words * counted) * weight
            together = (counts[batch.pairs] - own_pairs * counted[batch.after]) * weight
            # The first word of a text is judged by its own frequency, which also smooths the pairs.
            likely = (seen + 1) / (target_words + vocabulary)
            likely[batch.after] = (likely[batch.after] * PRIOR_WEIGHT + together) / (PRIOR_WEIGHT + seen[batch.after - 1])
            losses = np.bincount(batch.doc, -np.log(likely), len(batch.lengths))
            means.append(losses / np.maximum(batch.lengths, 1))
        return pa.Table.from_batches([_table(SCORE_SCHEMA, batch.doc_ids, batch.lengths, *means, means[0] - means[1])])

    return score


def marked_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, text, in_target)`` per row of ``docs``. Only a target of more than ``BROADCAST_IDS`` makes the texts move."""
    ids = target.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    chosen = sent_if_small(ids.withColumn("in_target", F.lit(True)), BROADCAST_IDS)
    return docs.select("doc_id", utf8("text").alias("text")).join(chosen, "doc_id", "left")


def encode_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The encoded batches of all texts, written once, so that a batch is the same wherever it is read.

    Texts that had to be shuffled to find the target are as large as the corpus
    and are not read again, so Spark is asked to drop their shuffle files as soon
    as the batches are written.
    """
    conf = docs.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        encoded = marked_texts(docs, target).mapInArrow(_encode, BATCH_SCHEMA)
        return materialize(encoded.withColumn("batch", F.monotonically_increasing_id()))
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Mean loss per word of every document under both models, and the difference; the lower, the closer to the target.

    ``target`` lists the doc_ids of the target corpus. Texts that are null or
    have no words get zeros. With an empty target, both models are uniform.
    """
    encoded = encode_texts(docs, target)
    words = encoded.agg(F.sum("target_words"), F.sum("all_words")).first()
    target_words, all_words = (n or 0 for n in words)
    counts = encoded.mapInArrow(_batch_counts(all_words // WORDS_PER_RANGE + 1), COUNT_SCHEMA)
    totals = counts.groupBy("range").applyInArrow(_range_totals, TOTAL_SCHEMA)
    score = _scorer(target_words, all_words)
    return encoded.groupBy("batch").cogroup(totals.groupBy("batch")).applyInArrow(score, SCORE_SCHEMA)
