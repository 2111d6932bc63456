"""Best-two-fit packing: nothing is lost, nothing overlaps, and little room is left."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketframe.llm.two_fit import fill_sequences, pack_documents_tightly, pack_tightly

DOCUMENTS = "doc_id long, text string, length long, salt long"


def sequences(sizes: dict[int, int], capacity: int) -> list[Counter]:
    """The lengths in each sequence, one by one, after checking that all documents are placed once and without gaps."""
    places, ranks = defaultdict(list), defaultdict(list)
    for p in fill_sequences(sizes, capacity):
        for rank in range(p.first_rank, p.end_rank):
            sequence, copy = divmod(rank - p.first_rank, p.copies)
            places[p.first_sequence + sequence].append((p.begin + copy * p.length, p.length))
            ranks[p.length].append(rank)
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in sizes.items() if n}
    for filled in places.values():
        end = 0
        for begin, length in sorted(filled):
            assert begin == end
            end += length
        assert end <= capacity
    return [Counter(length for _, length in places[s]) for s in sorted(places)]


def test_the_smallest_document_gives_way_to_two_that_fit_more_tightly():
    # Greedy filling takes 6 and 3 and leaves 1; then 2 and 2 take the place of 3.
    assert sequences({6: 1, 3: 1, 2: 2}, 10) == [Counter({6: 1, 2: 2}), Counter({3: 1})]
    # A single document stays, and one document is never taken twice.
    assert sequences({7: 1, 5: 1, 4: 1}, 8) == [Counter({7: 1}), Counter({5: 1}), Counter({4: 1})]
    assert sequences({6: 1, 3: 1, 2: 1}, 10) == [Counter({6: 1, 3: 1}), Counter({2: 1})]


@pytest.mark.parametrize("seed", range(6))
def test_random_lengths_leave_little_room(seed):
    chance = random.Random(seed)
    sizes = Counter(min(512, int(chance.expovariate(1 / 90)) + 1) for _ in range(3000))
    packed = sequences(dict(sizes), 512)
    assert len(packed) <= -(-sum(k * n for k, n in sizes.items()) // 512) + 2


def test_no_documents_need_no_sequences():
    assert fill_sequences({}) == []


def test_written_sequences_hold_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    chance = random.Random(2)
    texts: list[str | None] = [None, "", "same text", "same text", "Ünïcode 東京 <|endoftext|>", "very long " * 40_000]
    texts += [" ".join(chance.choices(["market", "frames", "42", "it's"], k=chance.randint(1, 90))) for _ in range(300)]
    rows = [(i // 2, t, -1, -1) for i, t in enumerate(texts)]  # two documents share each id
    got = pack_documents_tightly(spark.createDataFrame(rows, DOCUMENTS), model, end_id=0, capacity=64).collect()

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            cut = ids[start : start + 64]
            want[doc_id, piece, start, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want

    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
    assert sum(end <= 32 for end in ends.values()) <= 1  # two half-empty sequences would have been one


def test_one_frequent_length_is_ranked_in_several_groups(spark):
    pieces = spark.range(50_000).selectExpr("id AS doc_id", "3L AS length")
    got = pack_tightly(pieces, capacity=7)
    assert got.select("sequence_id", "offset").distinct().count() == 50_000
    assert got.selectExpr("max(sequence_id)", "max(offset)").first()[:] == (24_999, 3)
