"""Groups the spelling variants of the words of a corpus, by asymmetric q-chunks.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. The shorter word is cut into two disjoint chunks, its halves; one
edit leaves one of them whole, and the other word has it as a gram at the same
place or one place further. So words only meet where a chunk and a positional
gram agree within a shift of one, and each meeting is verified.

Half a word alone, such as a common ending, is shared by very many words. The
edit also spares one of the two quarters of the half that it hits, so a chunk
is matched together with that quarter. This finds the same pairs, and the words
that meet differ in a quarter of their letters at most.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import blocks, utf8
from marketframe.session import materialize

COUNTED_WORDS = 400_000
SHORT_WORD = 60

#: Latin-1 bytes: letters from A to Z in lower case, other letters unchanged, the rest as white space.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256)
)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            # Characters outside Latin-1 become question marks, which separate words as well.
            letters = text.as_py().decode("utf-8", "replace").encode("latin-1", "replace").translate(_LETTERS)
            for block in blocks(letters):
                counts.update(block.split())
            if len(counts) > COUNTED_WORDS:
                yield made()
                counts.clear()
    yield made()


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` letters and ``min_count`` occurrences in all texts, with their number ``n``.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z in lower case. A null text has no words.
    """
    words = docs.select(utf8("text").alias("text")).mapInArrow(_counted, "word string, n long")
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _signatures(longer_by: int) -> Column:
    """Hashes of what an edit in each quarter spares of a word that is ``longer_by`` letters longer than the chunked one."""
    size = F.length("word") - longer_by
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(size / 4), half, half + F.floor((size - half) / 2), size]
    return F.array(
        *[
            F.xxhash64(
                size,
                F.lit(quarter),
                F.substring("word", F.lit(1), cuts[quarter].cast("int")),
                F.substring("word", (cuts[quarter + 1] + 1 + longer_by).cast("int"), F.length("word")),
            )
            for quarter in range(4)
        ]
    )


def _equal_start(shorter: Column, longer: Column) -> Column:
    """How many letters two words have in common from the start on, in time that grows with their length."""
    equal = F.zip_with(F.split(shorter, ""), F.split(longer, ""), lambda x, y: x == y)
    difference = F.array_position(equal, False)
    return F.when(difference == 0, F.length(shorter)).otherwise(difference - 1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, once each, as (a, n_a, b, n_b); ``words`` holds distinct words and their ``n``."""
    chunks = words.select(F.explode(_signatures(0)).alias("signature"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = words.select("word", "n", F.explode(F.concat(_signatures(0), _signatures(1))).alias("signature"))
    met = chunks.join(grams.withColumnsRenamed({"word": "b", "n": "n_b"}), "signature")
    # Words of equal length meet in both directions; of these, one is enough.
    met = met.where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    a, b = F.col("a"), F.col("b")
    equal = _equal_start(a, b) + _equal_start(F.reverse(a), F.reverse(b))
    # Spark's edit distance is fast on short words, but its time grows with the square of the length.
    one_edit = F.when(F.length(b) <= SHORT_WORD, F.levenshtein(a, b, 1) == 1).otherwise(equal >= F.length(b) - 1)
    return met.where(one_edit).select("a", "n_a", "b", "n_b").distinct()


def follow_links(links: DataFrame) -> DataFrame:
    """The last word of each chain of ``links`` (word, root), which must not form rings.

    Each round doubles the length of chain that a link spans, so a few rounds do.
    """
    links = materialize(links)
    while True:
        onward = links.withColumnsRenamed({"root": "further", "word": "root"})
        moved = materialize(links.join(onward, "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Per word of ``count_words``: the more frequent spelling it probably stands for, and how often each occurs.

    ``form`` is the near word that occurs most often (of equally frequent
    ones, the smallest), if it occurs at least ``ratio`` times as often as the
    word itself, else null; ``form_n`` is its number. ``root`` follows forms to
    the last, and is the word itself where there is none. ``n_near`` counts all
    near words. An empty table or one without words gives no rows.
    """
    words = materialize(count_words(docs, min_length, min_count))
    pairs = near_words(words)
    each = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("minus_n"), F.col("b").alias("form")).alias("near"))
    other = pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("minus_n"), F.col("a").alias("form")).alias("near"))
    best = each.unionAll(other).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    has_form = -F.col("near.minus_n") >= ratio * F.col("n")
    formed = materialize(
        words.join(best, "word", "left").select(
            "word",
            F.when(has_form, F.col("near.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("near.minus_n")).alias("form_n"),
        )
    )
    roots = follow_links(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
