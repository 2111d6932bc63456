"""Quality classifier: a byte-level convolutional network in numpy.

A document is cut into overlapping chunks that cover all of it. Learned
filters slide over the bytes of each chunk, and each filter keeps its largest
answer there. The mean and the smallest of these answers over the chunks give
one probability that the document is good.

The network learns from at most ``TRAINING_TEXTS`` labelled documents. Of those
longer than ``TRAINING_BYTES`` it sees chunks spread evenly over the whole text,
so training has a fixed cost; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import slices, utf8

FILTERS = 16
FILTER_BYTES = 5
CHUNK = 512
STRIDE = CHUNK - FILTER_BYTES + 1  # neighbouring chunks share the bytes of a filter, so none is cut
CHUNKS_AT_ONCE = 64

TRAINING_TEXTS = 4_000
TRAINING_BYTES = 16_384
STEPS = 600
BATCH_TEXTS = 32
LEARNING_RATE = 0.01
FOLDS = 5
GOOD_FROM = 0.3


def cut_chunks(text: bytes) -> np.ndarray:
    """The overlapping chunks of a text, one per row; the last is filled up with zero bytes, and an empty text is one chunk."""
    n = max(1, -(-(len(text) - FILTER_BYTES + 1) // STRIDE))
    data = np.zeros((n - 1) * STRIDE + CHUNK, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)[: len(data)]
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STRIDE]


@dataclass
class ByteNetwork:
    """Filter weights by place and byte, and the weights that combine pooled answers."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """The answer of every filter at every place of the chunks."""
        places = CHUNK - FILTER_BYTES + 1
        out = self.filters[0][chunks[:, :places]]
        for i in range(1, FILTER_BYTES):
            out += self.filters[i][chunks[:, i : i + places]]
        return out

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        parts = (chunks[i : i + CHUNKS_AT_ONCE] for i in range(0, len(chunks), CHUNKS_AT_ONCE))
        return np.concatenate([self.answers(part).max(axis=1) for part in parts])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text to be good."""
        cut = [cut_chunks(t) for t in texts]
        firsts = np.cumsum([0, *map(len, cut)])[:-1]
        pooled = np.tanh(self.pooled(np.concatenate(cut)))
        counts = np.array([[len(c)] for c in cut])
        mean, least = np.add.reduceat(pooled, firsts) / counts, np.minimum.reduceat(pooled, firsts)
        return 1 / (1 + np.exp(-(np.hstack([mean, least]) @ self.weights + self.bias)))


def training_parts(text: Column) -> Column:
    """A text in one part, or if it is long, ``TRAINING_BYTES`` of it in chunks at even distances from start to end."""
    size, last = F.length(text), TRAINING_BYTES // CHUNK - 1
    starts = F.transform(F.sequence(F.lit(0), F.lit(last)), lambda i: F.floor(i.cast("long") * (size - CHUNK) / last).cast("int"))
    return F.when(size <= TRAINING_BYTES, F.array(text)).otherwise(
        F.transform(starts, lambda start: F.substring(text, start + 1, F.lit(CHUNK)))
    )


def train(texts: list[list[bytes]], good: np.ndarray, seed: int = 5) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on the logistic loss; without both kinds of text it scores all alike.

    Each text is given in parts.
    """
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.15, (FILTER_BYTES, 256, FILTERS)).astype(np.float32)
    net = ByteNetwork(filters, np.zeros(2 * FILTERS, np.float32), 0.0)
    if len(set(good.tolist())) < 2:
        net.bias = 2.0 if not len(good) or good[0] else -2.0
        return net
    net.weights = random.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
    cut = [np.concatenate([cut_chunks(part) for part in parts]) for parts in texts]
    balance = len(good) / 2 / np.array([np.sum(good == 0), np.sum(good == 1)])  # both kinds count alike
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (net.filters, net.weights, np.zeros(1, np.float32))]
    for step in range(1, STEPS + 1):
        batch = random.integers(0, len(texts), BATCH_TEXTS)
        chunks = np.concatenate([cut[i] for i in batch])
        counts = np.array([len(cut[i]) for i in batch])
        firsts, owner = np.cumsum([0, *counts])[:-1], np.repeat(np.arange(len(batch)), counts)
        best = np.empty((len(chunks), FILTERS), np.int64)
        top = np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), CHUNKS_AT_ONCE):
            answers = net.answers(chunks[i : i + CHUNKS_AT_ONCE])
            best[i : i + CHUNKS_AT_ONCE] = answers.argmax(axis=1)
            top[i : i + CHUNKS_AT_ONCE] = answers.max(axis=1)
        top = np.tanh(top)
        mean, least = np.add.reduceat(top, firsts) / counts[:, None], np.minimum.reduceat(top, firsts)
        features = np.hstack([mean, least])
        error = 1 / (1 + np.exp(-(features @ net.weights + net.bias))) - good[batch]
        error *= balance[good[batch].astype(int)] / len(batch)
        back = error[owner, None] * net.weights[:FILTERS] / counts[owner, None]
        back += error[owner, None] * net.weights[FILTERS:] * (top == least[owner])
        back *= 1 - top**2
        slope = np.zeros_like(net.filters)
        row, column = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
        for i in range(FILTER_BYTES):
            np.add.at(slope[i], (chunks[row, best + i], column), back)
        rate = LEARNING_RATE * (1 - step / STEPS) / (1 - 0.9**step) * np.sqrt(1 - 0.999**step)
        slopes = [slope, features.T @ error, np.array([error.sum()])]
        moves = []
        for (first, second), g in zip(moments, slopes, strict=True):
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            moves.append(rate * first / (np.sqrt(second) + 1e-8))
        net.filters -= moves[0]
        net.weights -= moves[1]
        net.bias -= float(moves[2][0])
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def fit_classifier(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on a sample of the labelled documents outside the held-out fold, chosen by the hash of their id."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = (
        known.select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_TEXTS)
    )
    # At most TRAINING_TEXTS rows of two numbers.
    sample = docs.select("doc_id", training_parts(utf8("text")).alias("parts")).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return train([[bytes(part) for part in r["parts"]] for r in sample], np.array([r["quality"] for r in sample], np.float32))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per row of ``docs``; a null text is scored as an empty one."""
    net = fit_classifier(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = net.score(part["text"].to_pylist()).astype(float)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", utf8("text").alias("text")).mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
