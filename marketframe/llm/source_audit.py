"""Compares how the sources of each language use words, moving the words' texts late.

Each task counts its terms and writes the counts to shared storage under a
64-bit digest, so all grouping and joining has a fixed width however long the
terms are. Their texts are written once per task and language, and read again
for frequent digests only: the smallest and the largest text of a digest show
whether terms share it. If so, a new seed splits them. The report is joined
with the texts of the terms that it names in the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.text import blocks, sent_if_small, utf8
from marketframe.session import materialize, scratch_path

COUNTED_TERMS = 600_000
BROADCAST_TERMS = 1_000_000  # of two fixed-width columns
SCALE = 1_000_000_000  # shares are whole billionths
SMOOTHING = 5  # added to each count, so that no share is 0

COUNTS_SCHEMA = "lang string, source string, term string, digest long, n long"

#: UTF-8 bytes: letters from A to Z in lower case, other letters and all bytes of other characters unchanged, the rest as white space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256))


def seeded_digest(term: bytes, seed: int) -> int:
    """A 64-bit digest of a term; other seeds give unrelated digests."""
    return int.from_bytes(blake2b(term, digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little", signed=True)


def count_terms(docs: DataFrame, seed: int, digest: Callable[[bytes, int], int] = seeded_digest) -> DataFrame:
    """Counts of each task, in two kinds of rows.

    Rows with a ``term`` give the number ``n`` of documents of the language
    that have it. Rows with a ``source`` give its occurrences there, under its
    digest alone.
    """

    def made(occurrences: dict[tuple[str, str], Counter], documents: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        digests = {term: digest(term, seed) for n in documents.values() for term in n}
        groups = [(lang, None, n) for lang, n in documents.items()]
        groups += [(lang, source, n) for (lang, source), n in occurrences.items()]
        for lang, source, n in groups:
            terms = [t.decode("utf-8", "replace") for t in n] if source is None else [None] * len(n)
            columns = [
                pa.array([lang] * len(n), pa.string()),
                pa.array([source] * len(n), pa.string()),
                pa.array(terms, pa.string()),
                pa.array(np.fromiter(map(digests.__getitem__, n), np.int64, len(n))),
                pa.array(np.fromiter(n.values(), np.int64, len(n))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "digest", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                seen = set()
                for block in blocks(text.as_py().translate(_LETTERS)):
                    terms = block.split()
                    occurrences[lang, source].update(terms)
                    seen.update(terms)
                documents[lang].update(seen)
            if sum(map(len, occurrences.values())) > COUNTED_TERMS:
                yield from made(occurrences, documents)
                occurrences.clear()
                documents.clear()
        yield from made(occurrences, documents)

    texts = docs.select("lang", "source", utf8("text").alias("text"))
    return texts.mapInArrow(count, COUNTS_SCHEMA)


def _kept_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """The digests of each language's frequent terms, with the smallest and largest text of each."""
    texts = counted.where("term is not null")
    frequent = texts.groupBy("lang", "digest").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
    found = texts.join(sent_if_small(materialize(frequent.drop("n")), BROADCAST_TERMS), ["lang", "digest"])
    return materialize(found.groupBy("lang", "digest").agg(F.min("term").alias("item"), F.max("term").alias("last_item")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; exact for totals of any size."""
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.call_function("div", part, whole) + 1


def _gaps(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Per two sources of a language: the sum of the absolute differences of their shares over all kept terms.

    Most terms are missing in most sources, where the share is ``absent``. So
    the sum starts as if every term were missing in one of the two sources, and
    only terms that both have are joined to correct it.
    """
    one = groups.select("lang", "terms", *[F.col(c).alias(f"{c}_a") for c in ("source", "absent", "present")])
    two = groups.select("lang", *[F.col(c).alias(f"{c}_b") for c in ("source", "absent", "present")])
    pairs = one.join(two, "lang").where("source_a != source_b")

    levels = shares.groupBy("lang", F.col("source").alias("source_a"), "share").agg(F.count(F.lit(1)).alias("n"))
    alone = F.col("n") * F.abs(F.col("share") - F.col("absent_b"))
    alone = levels.join(two, "lang").where("source_a != source_b").select("lang", "source_a", "source_b", alone.alias("value"))

    def gap(x: str, y: str) -> Column:
        return F.abs(F.col(x) - F.col(y))

    a = shares.select("lang", "digest", *[F.col(c).alias(f"{c}_a") for c in ("source", "share", "absent")])
    b = shares.select("lang", "digest", *[F.col(c).alias(f"{c}_b") for c in ("source", "share", "absent")])
    correction = gap("share_a", "share_b") - gap("share_a", "absent_b") - gap("absent_a", "share_b") + gap("absent_a", "absent_b")
    common = a.join(b, ["lang", "digest"]).where("source_a < source_b").select("lang", "source_a", "source_b", correction.alias("value"))

    keys = ["lang", "source_a", "source_b"]
    one_way = alone.unionAll(common).groupBy(*keys).agg(F.sum("value").alias("value"))
    turned = F.struct(F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"))
    both_ways = one_way.select("lang", F.explode(F.array(F.struct("source_a", "source_b"), turned)).alias("pair"), "value")
    both_ways = both_ways.groupBy("lang", "pair.source_a", "pair.source_b").agg(F.sum("value").alias("value"))
    missing = (F.col("terms") - F.col("present_a") - F.col("present_b")) * gap("absent_a", "absent_b")
    return pairs.join(both_ways, keys, "left").select(
        "lang",
        F.col("source_a").alias("source"),
        F.col("source_b").alias("item"),
        (F.coalesce("value", F.lit(0)) + F.coalesce(missing, F.lit(0))).alias("value"),
    )


def audit_sources(
    docs: DataFrame, min_docs: int = 30, top: int = 50, digest: Callable[[bytes, int], int] = seeded_digest
) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms from the whole language.

    A term is a maximal run of letters A-Z and a-z and characters beyond ASCII,
    with A-Z in lower case. A language keeps the terms of at least ``min_docs``
    of its documents. Per source, a kept term's share counts it in billionths
    of all kept terms there, with ``SMOOTHING`` added to each count.

    Rows of part ``pair`` name every other source of the language, with the
    summed absolute differences of the shares (0 without kept terms). Rows of
    part ``term`` name the ``top`` terms that the source uses more than the
    whole language does, with the difference. ``rank`` counts from 1 within a
    source and part, from the largest value on, equal values by item. A null
    text, lang or source counts as empty; repeated rows count repeatedly; an
    empty table gives no rows.
    """
    spark, named = docs.sparkSession, [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    docs, seed = docs.select(*named, "text"), 0
    while True:
        path = scratch_path(spark, "terms")
        count_terms(docs, seed, digest).write.parquet(path)
        counted = spark.read.parquet(path)
        kept = _kept_terms(counted, min_docs)
        if kept.where("item != last_item").isEmpty():
            break
        seed += 1

    counts = counted.where("source is not null").join(sent_if_small(kept.select("lang", "digest"), BROADCAST_TERMS), ["lang", "digest"])
    used = materialize(counts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")))
    in_lang = materialize(used.groupBy("lang", "digest").agg(F.sum("n").alias("lang_n")))
    totals = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    in_source = used.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("present"), F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, "lang", "left").join(in_source, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_total", "present", "total"])
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = materialize(groups.withColumn("absent", absent))

    shares = materialize(
        used.join(groups, ["lang", "source"])
        .join(in_lang, ["lang", "digest"])
        .select(
            "lang",
            "source",
            "digest",
            "absent",
            _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        )
    )
    order = F.col("value").desc()
    source = Window.partitionBy("lang", "source")
    gaps = _gaps(groups, shares).withColumn("rank", F.row_number().over(source.orderBy(order, "item")))

    # All terms that tie for the last place stay until their texts decide.
    leading = (
        shares.withColumn("value", F.col("share") - F.col("lang_share"))
        .where("value > 0")
        .withColumn("place", F.rank().over(source.orderBy(order)))
        .where(F.col("place") <= top)
    )
    terms = leading.join(kept, ["lang", "digest"]).withColumn("rank", F.row_number().over(source.orderBy(order, "item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        gaps.withColumn("part", F.lit("pair"))
        .select(*columns)
        .unionAll(terms.where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(*columns))
    )
