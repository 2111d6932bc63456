"""Spelling groups against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

from marketframe.llm.spelling import follow_links, group_spellings, near_words

DOCUMENTS = "doc_id long, text string, word string, n long"


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def expected(texts: list[str | None]) -> set[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {w: [o for o in words if near(w, o)] for w in words}
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in found.items() if others}
    forms = {w: o for w, o in best.items() if words[o] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(found[word]), words.get(form)))
    return rows


def test_groups_equal_a_comparison_of_all_words(spark):
    chance = random.Random(5)
    texts: list[str | None] = [None, "", "...", "a", "Straße STRASSE éclair Éclair ÷×÷×÷ 東京abcde東京"] * 3
    for _ in range(60):  # invented words of few letters, so that many are near, with chains of ever more frequent forms
        word = "".join(chance.choices("abé", k=chance.randint(4, 9)))
        for times in (3, 6, 12, 25):
            texts.append(" ".join([word if times % 2 else word.upper()] * times))
            at = chance.randrange(len(word))
            word = chance.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]])
    texts.append("endless" * 30_000 + " " + ("common " * 200_000))
    rows = [(i // 2, t, "clash", 1) for i, t in enumerate(texts)]
    got = [tuple(r) for r in group_spellings(spark.createDataFrame(rows, DOCUMENTS)).collect()]
    want = expected(texts)
    assert len(got) == len(want)
    assert set(got) == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_each_pair_of_very_long_words_is_found_once(spark):
    word = "abcdefgh" * 20_000
    words = [(word, 5), (word + "h", 7), (word[1:], 9), (word[:70_000] + "z" + word[70_001:], 3), (word[:9], 4)]
    got = near_words(spark.createDataFrame(words, "word string, n long")).collect()
    assert sorted(sorted((r["n_a"], r["n_b"])) for r in got) == [[3, 5], [5, 7], [5, 9]]


def test_no_words_give_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], DOCUMENTS)).collect() == []
    assert group_spellings(spark.createDataFrame([(1, None, None, None)], DOCUMENTS)).collect() == []


def test_links_lead_to_the_last_word_of_a_long_chain(spark):
    links = [(f"w{i:02}", f"w{i + 1:02}") for i in range(40)] + [("other", "w07")]
    got = {r["word"]: r["root"] for r in follow_links(spark.createDataFrame(links, "word string, root string")).collect()}
    assert got == {word: "w40" for word, _ in links}
