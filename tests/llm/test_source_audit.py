"""The comparison of sources against exact sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from marketframe.llm.source_audit import audit_sources, seeded_digest

DOCUMENTS = "doc_id long, text string, lang string, source string, term string, digest long"


def expected(rows: list[tuple], min_docs: int, top: int) -> Counter:
    lower = {i: i + 32 for i in range(65, 91)}
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(lower) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = Counter()
    for lang, frequency in documents.items():
        kept = [t for t, n in frequency.items() if n >= min_docs]
        sources = [s for name, s in counts if name == lang]

        def shares(n: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            gaps = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s)
            over = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            out.update((lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(gaps, 1))
            out.update((lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(over[:top], 1))
    return out


def documents() -> list[tuple]:
    chance = random.Random(3)
    words = ["the", "The", "über", "ÜBER", "a-b", "x1y", "東京", "don't", "naïve", *(f"word{c}" for c in "abcdefghij")]
    rows = [(None, None, None, None, "clash", 1), (1, "", "en", None, None, None), (2, "alone", "xx", "s1", None, None)]
    for i in range(120):
        text = " ".join(chance.choices(words, range(len(words), 0, -1), k=chance.randint(1, 30)))
        rows.append((i, text, chance.choice(["en", "de", None]), chance.choice(["s1", "s1", "s2", "s3", ""]), None, None))
    rows += [rows[-1]] * 40  # repeated rows
    return [*rows, (999, "long tail " * 100_000, "en", "s2", None, None)]


def test_audit_equals_exact_sums(spark):
    rows = documents()
    got = audit_sources(spark.createDataFrame(rows, DOCUMENTS), min_docs=10, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(rows, 10, 4)


def test_terms_that_share_a_digest_are_split(spark):
    def clashing(term: bytes, seed: int) -> int:
        return len(term) if seed == 0 else seeded_digest(term, seed)

    rows = documents()
    got = audit_sources(spark.createDataFrame(rows, DOCUMENTS), min_docs=10, top=4, digest=clashing)
    assert Counter(map(tuple, got.collect())) == expected(rows, 10, 4)


def test_without_kept_terms_all_sources_are_alike(spark):
    rows = [(1, "one", "en", "s1", None, None), (2, "two", "en", "s2", None, None)]
    got = audit_sources(spark.createDataFrame(rows, DOCUMENTS)).orderBy("source").collect()
    assert list(map(tuple, got)) == [("en", "s1", "pair", "s2", 0, 1), ("en", "s2", "pair", "s1", 0, 1)]
    assert audit_sources(spark.createDataFrame([], DOCUMENTS)).collect() == []
