"""Quality rules: an isolation forest over per-document rule statistics.

Every document gets counts that simple quality rules look at: words, symbols,
repeated lines, repeated word runs and capitals. Two fixed base
rules reject very short and highly repetitive texts. The rest is judged by an
isolation forest: trees split the statistics at random, and a document that
random splits isolate after few steps is unusual. The score above which a
document is rejected is calibrated on all labelled rows.

The forest is fitted on ``TREES * SAMPLE`` documents, the size that fixes its
trees; statistics, calibration and scores cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import row_key, slices, utf8, window_hashes
from marketframe.session import materialize

TREES = 100
SAMPLE = 64
DEPTH = 8
SCORE_STEPS = 1000
MAX_FALSE_REJECTS = 0.005

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
STATISTICS_SCHEMA = "document_key string, doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def repeated_words(text: bytes, width: int = 3) -> int:
    """Words covered by a run of ``width`` words that occurs at least twice in ``text``."""
    runs = window_hashes(text, width)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(runs) + width - 1, bool)
    for starts in (order[1:][same], order[:-1][same]):
        for k in range(width):
            covered[starts + k] = True
    return int(np.count_nonzero(covered))


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    joined = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(np.count_nonzero((joined & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(text),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        counts = np.array([count_text(t) for t in part["text"].to_pylist()], np.int64)
        columns = [part["document_key"], part["doc_id"], *(pa.array(c) for c in counts.T)]
        yield pa.RecordBatch.from_arrays(columns, ["document_key", "doc_id", *COUNTS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the counts, and whether a base rule rejects it.

    A null text counts as one without words. Rows with a null or repeated
    doc_id each get their own row.
    """
    counted = docs.select(row_key(), "doc_id", utf8("text").alias("text")).mapInArrow(_count_batches, STATISTICS_SCHEMA)
    return counted.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )


@dataclass
class IsolationForest:
    """Complete binary trees in heap order: the split column and value of each inner node, the path length of each leaf."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1: 2 to the minus mean path length over its expectation."""
        if not len(self.columns):
            return np.zeros(len(rows))
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, length in zip(self.columns, self.values, self.lengths, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, column[node]] >= value[node])
            total += length[node - len(column)]
        return 2.0 ** (-total / len(self.columns) / average_path(SAMPLE))


def average_path(n: int) -> float:
    """Expected steps of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_forest(rows: np.ndarray, seed: int = 11) -> IsolationForest:
    """Grow ``TREES`` trees, each on ``SAMPLE`` rows drawn from ``rows``; no rows give a forest that scores 0."""
    if not len(rows):
        return IsolationForest(np.empty((0, 0), int), np.empty((0, 0)), np.empty((0, 0)))
    random, inner = np.random.default_rng(seed), 2**DEPTH - 1
    columns = np.zeros((TREES, inner), np.int64)
    values = np.full((TREES, inner), np.inf)
    lengths = np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        stack = [(0, 0, rows[random.integers(0, len(rows), SAMPLE)])]
        while stack:
            node, depth, part = stack.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            open_columns = np.flatnonzero(high > low)
            if depth == DEPTH or not len(open_columns):
                # An unsplit node sends every row left, down to its leftmost leaf.
                leaf = (node + 1) * 2 ** (DEPTH - depth) - 1
                lengths[tree, leaf - inner] = depth + average_path(len(part))
                continue
            c = random.choice(open_columns)
            v = random.uniform(low[c], high[c])
            columns[tree, node], values[tree, node] = c, v if v > low[c] else high[c]
            right = part[:, c] >= values[tree, node]
            stack += [(2 * node + 1, depth + 1, part[~right]), (2 * node + 2, depth + 1, part[right])]
    return IsolationForest(columns, values, lengths)


def shares(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on, from rows of ``COUNTS``: word length, symbols per word, and the share of capitals.

    Repetition is left to the base rules: its rare large values would take
    up the random splits.
    """
    column = dict(zip(COUNTS, np.maximum(counts, 0).astype(float).T, strict=True))
    words, chars = np.maximum(column["n_words"], 1), np.maximum(column["word_chars"], 1)
    return np.column_stack([chars / words, column["n_symbols"] / words, column["n_capitals"] / chars])


def _scorer(forest: IsolationForest):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in COUNTS])
            scores = np.round(forest.score(shares(counts)), 6)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    return score


def calibrate(scored: DataFrame, labels: DataFrame, max_false_rejects: float = MAX_FALSE_REJECTS) -> float:
    """The lowest anomaly score at which at most ``max_false_rejects`` of the good labelled documents are rejected.

    Counts labelled documents in ``SCORE_STEPS`` score steps, so the summary
    that reaches the driver has a fixed size. A step is only rejected while
    most labelled documents in and above it are bad; without such a step, or
    without labels, no score is rejected.
    """
    step = F.floor(F.col("anomaly") * SCORE_STEPS).alias("step")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = (
        scored.where(~F.col("base_failed"))
        .select("doc_id", step)
        .join(known, "doc_id")
        .groupBy("step")
        .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    all_good = sum(r["good"] for r in rows)
    good = bad = 0
    threshold = float("inf")
    for r in sorted(rows, key=lambda r: -r["step"]):
        good, bad = good + r["good"], bad + r["n"] - r["good"]
        if good > max_false_rejects * all_good:
            break
        if bad > good:
            threshold = r["step"] / SCORE_STEPS
    return threshold


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics of every document with its anomaly score and whether it is kept.

    ``labels`` has doc_id and quality (1 good, 0 bad); it may be empty, and
    then only the base rules reject. An empty ``docs`` gives no rows.
    """
    statistics = materialize(rule_statistics(docs))
    passed = statistics.where(~F.col("base_failed"))
    # The smallest hashes make the sample. Reading no more than a share that holds four times
    # as many keeps what tasks send to the driver from growing with their number.
    wanted, mark = TREES * SAMPLE, F.xxhash64("doc_id", *COUNTS)
    last = min(2**63 - 1, int(2**64 * 4 * wanted / max(passed.count(), 1)) - 2**63)
    sample = passed.where(mark <= last).orderBy(mark).limit(wanted).select(*COUNTS).collect()
    forest = fit_forest(shares(np.array(sample, np.int64).reshape(-1, len(COUNTS))))
    scored = statistics.mapInArrow(_scorer(forest), STATISTICS_SCHEMA + ", base_failed boolean, anomaly double")
    threshold = calibrate(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(threshold)))
