"""Seeded permutations and exact samples that do not depend on partitioning.

A permutation is fixed by content: identical rows (copies) are first
collapsed to one row with a multiplicity, combined map-side so a group of
copies holding a large share of the table never lands whole in one task. Each
distinct row gets a seeded 64-bit hash; rows are ordered by (hash bucket,
hash, row values). Positions come from prefix sums: bucket totals, counted
map-side from the input into a table of at most ``buckets`` rows, give each
bucket's offset, and a window within a
bucket gives each row's range of positions. Copies then expand to their
positions, large copy groups in chunks spread over tasks.

The same seed gives the same positions under any partitioning or file
split, and the first ``n`` positions of a permutation form a sample that
contains every smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import materialize

# Copies beyond this many per distinct row expand in separately scheduled chunks.
CHUNK = 100_000
# Hash buckets of a permutation. Bucket totals and offsets form a table of at
# most this many rows (about 1 MB when broadcast); each bucket, one window
# partition, holds about 1/65,536 of the rows: some 15 million at a trillion.
BUCKETS = 1 << 16


def _row_hash(cols: list[str], seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _distinct_with_counts(df: DataFrame, seed: int, buckets: int) -> DataFrame:
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    h = _row_hash(cols, seed)
    return distinct.select("*", h.alias("_h")).select("*", F.pmod(F.col("_h"), F.lit(buckets)).alias("_b"))


def _bucket_offsets(df: DataFrame, seed: int, buckets: int) -> DataFrame:
    """Rows before each bucket, counted straight from the input (copies hash alike, so they share a bucket).

    The count combines map-side into at most ``buckets`` rows; the running
    sum over that small table runs in one task by design.
    """
    b = F.pmod(_row_hash(df.columns, seed), F.lit(buckets)).alias("_b")
    totals = df.groupBy(b).agg(F.count(F.lit(1)).alias("_bn"))
    running = F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("_b", "_bn", F.coalesce(running, F.lit(0)).alias("_off"))


def _with_ranges(occ: DataFrame, offsets: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("_b").orderBy("_h", *cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = occ.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    end = F.col("_off") + F.sum("_m").over(w)
    return ranged.select(*cols, "_m", "_h", end.alias("_end")).select(
        *cols, "_m", "_h", (F.col("_end") - F.col("_m") + 1).alias("_start"), "_end"
    )


def _expand(ranged: DataFrame, cols: list[str], last: F.Column | None = None) -> DataFrame:
    """One row per position of each distinct row, up to ``last`` when given."""
    stop = F.col("_end") if last is None else F.least(F.col("_end"), last)
    small = ranged.where(F.col("_m") <= CHUNK).select(
        *cols, F.explode(F.sequence(F.col("_start"), stop)).alias("position")
    )
    chunks = ranged.where(F.col("_m") > CHUNK).select(
        *cols,
        "_h",
        "_start",
        stop.alias("_stop"),
        F.explode(F.sequence(F.lit(0), F.floor((stop - F.col("_start")) / CHUNK).cast("long"))).alias("_c"),
    )
    spread = chunks.repartition("_h", "_c")
    lo = F.col("_start") + F.col("_c") * CHUNK
    big = spread.select(*cols, F.explode(F.sequence(lo, F.least(lo + CHUNK - 1, F.col("_stop")))).alias("position"))
    return small.unionByName(big)


def shuffle_rows(df: DataFrame, seed: int, buckets: int = BUCKETS) -> DataFrame:
    """Every row occurrence with ``position`` 1..N in a seeded random order."""
    cols = df.columns
    occ = _distinct_with_counts(df, seed, buckets)
    ranged = _with_ranges(occ, _bucket_offsets(df, seed, buckets), cols)
    return _expand(ranged, cols)


def sample_exact(df: DataFrame, n: int, seed: int, buckets: int = BUCKETS) -> DataFrame:
    """Exactly ``min(n, N)`` row occurrences: the first ``n`` positions of the seeded permutation.

    Offsets grow with the bucket number, so the rows of all buckets up to the
    last needed one hold the sample. The others are dropped as they are read,
    and only about ``n`` rows are grouped and ranked.
    """
    cols = df.columns
    offsets = materialize(_bucket_offsets(df, seed, buckets).where(F.col("_off") < F.lit(n)))
    last = offsets.agg(F.max("_b")).first()[0]
    needed = df.where(F.pmod(_row_hash(cols, seed), F.lit(buckets)) <= F.lit(-1 if last is None else last))
    occ = _distinct_with_counts(needed, seed, buckets)
    ranged = _with_ranges(occ, offsets, cols).where(F.col("_start") <= F.lit(n))
    return _expand(ranged, cols, F.lit(n).cast("long")).select(*cols)


def build_scaled_dataset(
    feed: DataFrame,
    n_any: int,
    period: tuple[str, str] | None = ("2009-01-01", "2018-12-31"),
    n_period: int | None = None,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """A seeded sample from a favoured period plus an independent sample of the whole feed, reshuffled.

    Returns the rows in shuffled order with their ``position``.
    """
    parts = [sample_exact(feed, n_any, seed * 3 + 1, buckets)]
    if period is not None and n_period:
        in_period = feed.where(F.col("trade_date").between(F.lit(period[0]).cast("date"), F.lit(period[1]).cast("date")))
        parts.insert(0, sample_exact(in_period, n_period, seed * 3 + 2, buckets))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return shuffle_rows(combined, seed * 3 + 3, buckets)
