"""Near-duplicate detection with HyperMinHash sketches.

The distinct five-word shingles of a text are dealt into buckets by hash, and
each bucket keeps only a compressed register of its smallest hash: the number
of leading zeros and a few bits after them. Runs of registers form bands.
Texts that agree in a whole band belong to one group, together with all that
are joined to them by further bands, so every near duplicate of a text is in
its group. Inside a group, the registers estimate the Jaccard similarity,
corrected for registers that agree by chance; pairs that pass are confirmed on
the full shingle sets, unless earlier links already join their texts.

Texts with equal shingle sets are one class from the start, so a text with
thousands of copies is compared and linked once. Groups of more than
``BLOCK_TEXTS`` classes are compared block by block, each pair of blocks by a
task of its own: no task ever holds a whole large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import mix, row_key, slices, utf8, window_hashes
from marketframe.operators.components import connected_components
from marketframe.session import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
BANDS = 48  # a pair with a similarity of 0.8 shares none with a chance of 5e-7
BAND_ROWS = 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
ESTIMATE_MARGIN = 5  # standard errors below the threshold at which an estimate rules a pair out
BLOCK_TEXTS = 1_000

SKETCH_SCHEMA = "document_key string, doc_id long, n_shingles long, set_key binary, registers binary"

#: Gives each bucket an order of its own over all hashes, for sets that leave it empty.
_SALTS = np.random.default_rng(20240609).integers(0, 2**64, (REGISTERS, 1), np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text, A-Z in lower case; a shorter text is one shingle."""
    lowered = text.lower()
    found = window_hashes(lowered, SHINGLE_WORDS)
    if not len(found) and (words := len(lowered.split())):
        found = window_hashes(lowered, words)
    return np.unique(found)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compressed registers of a set of 64-bit hashes; all are 0 for an empty set.

    An empty bucket takes the smallest of all hashes in an order of its own, so
    that registers of two sets agree as often as the sets are similar, and
    independently of each other even in sets of few hashes.
    """
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    least = np.full(REGISTERS, 1 << 32, np.int64)
    np.minimum.at(least, bucket.astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64))
    empty = np.flatnonzero(least == 1 << 32)
    if len(hashes) and len(empty):
        least[empty] = (mix(hashes ^ _SALTS[empty]) >> np.uint64(32)).min(axis=1)
    # frexp gives the position of the leading one bit; the bits after it are the mantissa.
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(float))
    mantissa = ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return np.where(least == 1 << 32, 0, ((33 - exponent) << MANTISSA_BITS) + mantissa).astype("<u2")


@lru_cache(4096)
def chance_agreement(log_a: int, log_b: int) -> float:
    """Probability that a register of two unrelated sets agrees, for sets of 2**(log/2) hashes per register."""
    zeros = np.arange(1, 34)[:, None]
    low = (2.0**-zeros) * (1 + np.arange(2**MANTISSA_BITS) / 2**MANTISSA_BITS)
    high = low + 2.0**-zeros / 2**MANTISSA_BITS
    a, b = (2.0 ** (log / 2) for log in (log_a, log_b))
    return float(np.sum((np.exp(-a * low) - np.exp(-a * high)) * (np.exp(-b * low) - np.exp(-b * high))))


def estimates(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to many, corrected for registers that agree by chance."""
    log = round(2 * np.log2(size / REGISTERS))
    logs = np.round(2 * np.log2(sizes / REGISTERS)).astype(int)
    chance = {k: chance_agreement(*sorted((log, k))) for k in set(logs.tolist())}
    lucky = np.array([chance[k] for k in logs.tolist()])
    return (np.count_nonzero(others == registers, axis=1) / REGISTERS - lucky) / (1 - lucky)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = [shingles(t) for t in part["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                part["document_key"],
                part["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
            ],
            ["document_key", "doc_id", "n_shingles", "set_key", "registers"],
        )


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have a Jaccard similarity of at least ``percent``."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def spanning_links(
    ids: list, blocks: np.ndarray, registers: np.ndarray, texts: list[bytes], percent: int
) -> list[tuple]:
    """Confirmed links that join all near duplicates among ``texts``, directly or by way of others.

    With texts of two blocks, only pairs across the blocks are compared; the
    pairs inside a block belong to another task.
    """
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    least, apart = percent / 100, len(set(blocks.tolist())) > 1
    occupied = REGISTERS * (1 - np.exp(-sizes / REGISTERS))
    limit = least - ESTIMATE_MARGIN * np.sqrt(least * (1 - least) / np.maximum(occupied, 1))
    joined, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        fits = np.minimum(sizes[rest], sizes[i]) >= least * np.maximum(sizes[rest], sizes[i]) - 1e-9
        fits &= joined[rest] != joined[i]
        if apart:
            fits &= blocks[rest] != blocks[i]
        near = np.flatnonzero(fits) + i + 1
        if len(near):
            likely = estimates(registers[i], sizes[i], registers[near], sizes[near])
            order = np.argsort(-likely)
            near = near[order][likely[order] >= np.minimum(limit[i], limit[near[order]])]
        for j in near.tolist():
            if joined[i] != joined[j] and similar(sets[i], sets[j], percent):
                links.append((ids[i], ids[j]))
                joined[joined == joined[j]] = joined[i]
    return links


def _link_groups(percent: int):
    """Links inside each candidate group among the rows of a task."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        ids, texts = rows["a"].to_pylist(), rows["text"].to_pylist()
        blocks = rows["block"].to_numpy()
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        groups = rows["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        links = [
            found
            for start, end in zip(cuts, cuts[1:], strict=False)
            for found in spanning_links(ids[start:end], blocks[start:end], registers[start:end], texts[start:end], percent)
        ]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return link


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``(a, group)``: classes joined by common bands, directly or by way of others; lone classes are left out."""
    width = 2 * BAND_ROWS
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)))
    members = classes.select("a", F.explode(keys).alias("band"))
    first = members.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    edges = members.join(first.select("band", "b"), "band").where("a != b").select("a", "b")
    return connected_components(edges, "a", "b").select(F.col("vertex").alias("a"), F.col("component").alias("group"))


def near_duplicate_links(classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between classes; they join two classes exactly when a chain of near duplicates does."""
    groups = materialize(candidate_groups(classes))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    bins = groups.count() // BLOCK_TEXTS + 1
    large = F.col("size") > BLOCK_TEXTS
    n_blocks = F.when(large, F.ceil(F.col("size") / BLOCK_TEXTS)).otherwise(F.lit(1))
    placed = (
        groups.join(sizes, "group")
        .withColumn("n_blocks", n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("a"), F.col("n_blocks")))
        # Small groups share a task; a large one gets a task for each pair of its blocks.
        .withColumn("task", F.when(large, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), F.lit(bins))))
        .join(classes.select("a", "least.document_key", "registers"), "a")
        .join(texts.select("document_key", "text").dropDuplicates(["document_key"]), "document_key")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .select(
            "task",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *("group", "block", "a", "registers", "text"),
        )
    )
    return placed.groupBy("task", "low", "high").applyInArrow(_link_groups(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per row of ``docs``: the size of its shingle set, the smallest doc_id it is linked with, and whether it is that one.

    Links are pairs whose shingle sets have a Jaccard similarity of at least
    ``percent``, and they chain. Below 80 percent, bands miss more pairs. Null and wordless texts have no
    shingles and stay alone. Different texts that share a doc_id, or have none,
    are linked each for itself, and only one document of a component is kept:
    that with the smallest doc_id, one without only where all lack it.
    """
    texts = docs.select(row_key(), "doc_id", utf8("text").alias("text"))
    sketches = materialize(texts.mapInArrow(_sketches, SKETCH_SCHEMA))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document_key")
    classes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(F.min(order).alias("least"), F.first("registers").alias("registers"))
        .withColumn("a", F.monotonically_increasing_id())
    )
    linked = materialize(connected_components(near_duplicate_links(classes, texts, percent), "a", "b"))
    members = linked.join(classes.select(F.col("a").alias("vertex"), "least"), "vertex")
    shared = materialize(members.groupBy("component").agg(F.min("least").alias("shared")))
    joined = linked.join(shared, "component").select(F.col("vertex").alias("a"), "shared")
    stays = classes.join(joined, "a", "left").select("set_key", F.coalesce("shared", "least").alias("stays"))
    alone = F.col("stays").isNull()
    return sketches.join(materialize(stays), "set_key", "left").select(
        "document_key",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
        (alone | (F.col("document_key") == F.col("stays.document_key"))).alias("kept"),
    )
