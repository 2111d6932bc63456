"""Corpus operators against brute force on small rows, odd ones included. All texts, keys and pages are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import byte_bpe, byte_cnn, exact_dedup, lm_scoring, near_dedup, packing, quality_rules, secret_scan
from marketframe.llm import span_dedup, warc
from marketframe.llm.text import window_hashes
from tests.helpers import splitting_small_partitions

SCHEMA = "doc_id long, text string, range int, found string"  # the last two clash with names used inside operators
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("alpha beta gamma delta épsilon zeta eta theta iota kappa".split()) + str(pick.randrange(60)) for _ in range(n))


BASE = prose(1, 400)
TEXTS = {
    1: BASE,
    2: BASE,
    3: "".join(c.upper() if c.isascii() else c for c in BASE),
    4: BASE.replace("alpha1 ", "omega ", 1),
    5: prose(2, 300) + "\n" + " ".join(BASE.split()[50:120]) + "\n" + prose(3, 80),
    6: None,
    7: "",
    8: " \n\t ",
    9: "one two three",
    10: "one two three",
    11: "Long " * 30_000,
    12: prose(4, 60) + ' api_key = "abcDEF123456" password=token : abcdefgh ' + "AKIA" + "Q" * 16 + " " + "0af3" * 8,
    13: "Secret:short token='" + "x" * 40 + "' é ß <|endoftext|> \x00 it's 12345",
    14: prose(5, 2_000),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, v, 1, "x") for k, v in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and rows without an id."""
    return spark.createDataFrame([(1, BASE, 1, "x")] * 2 + [(None, BASE, 1, "x"), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (14, 1), (11, 0), (None, 1), (5, None)], "doc_id long, quality int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return WORD.findall(text or "")


def test_window_hashes_name_word_sequences(monkeypatch):
    text = ("a b c a  b\nc " * 50).encode()
    whole = window_hashes(text, 3)
    assert len(set(whole.tolist())) == 3 and whole[0] == whole[3] == window_hashes(b"a b c", 3)[0]
    monkeypatch.setattr("marketframe.llm.text.BLOCK_BYTES", 10)
    assert (window_hashes(text, 3) == whole).all()
    assert len(window_hashes(b"", 1)) == len(window_hashes(b"a b", 3)) == 0


def test_quality_rules(docs, odd, none, labels):
    found = by_id(quality_rules.judge_quality(docs, labels))
    assert found.keys() == TEXTS.keys()
    for key, text in TEXTS.items():
        w = words(text)
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = {r for r in runs if runs.count(r) > 1} if len(w) < 5_000 else set(runs)
        repeated = len({i + k for i, r in enumerate(runs) if r in often for k in range(3)})
        row = found[key]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(w), sum(map(len, w)), repeated)
        assert row["base_failed"] == (len(w) < 50 or 100 * repeated > 50 * len(w))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.judge_quality(odd, labels).count() == 4
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_isolation_forest_finds_the_stranger():
    rows = np.random.default_rng(1).normal(0, 1, (2_000, 3))
    forest = quality_rules.fit_forest(rows)
    assert forest.score(np.array([[9.0, -9.0, 9.0]]))[0] > np.quantile(forest.score(rows), 0.999)


def test_byte_bpe_equals_the_tokenizer_library(docs, odd, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks)
    decoded = by_id(byte_bpe.decode_documents(encoded, ranks))
    for key, text in TEXTS.items():
        assert decoded[key]["ids"] == known.encode_ordinary(text or "")
        assert bytes(decoded[key]["decoded"]) == (text or "").encode()
    assert byte_bpe.round_trip_digests(odd, ranks).count() == 4
    assert byte_bpe.round_trip_digests(none, ranks).count() == 0


def test_merges_replay_in_rank_order_with_arbitrary_ranks():
    import tiktoken

    pick = random.Random(7)
    tokens = [bytes([b]) for b in range(256)]
    while len(tokens) < 700:  # many merges whose rank is lower than that of their parts
        made = b"".join(pick.choice(b"abc").to_bytes() for _ in range(pick.randrange(2, 7)))
        tokens += [made] * (made not in tokens)
    ranks = {t: i for i, t in enumerate(tokens[:256] + pick.sample(tokens[256:], len(tokens) - 256))}
    known = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    pieces = ["".join(pick.choice("abcd") for _ in range(pick.randrange(1, 40))) for _ in range(300)]
    pieces += ["a" * 5_000, "ab" * 3_000, "", "c"]
    replayed = byte_bpe.replay_merges([p.encode() for p in pieces], byte_bpe.MergeTable.of(ranks))
    assert [np.frombuffer(ids, "<i4").tolist() for ids in replayed] == [known.encode_ordinary(p) for p in pieces]


def test_repeated_spans_are_removed(docs, odd, none, monkeypatch):
    monkeypatch.setattr(span_dedup, "BATCH_BYTES", 1_000)
    found, first = by_id(span_dedup.remove_repeated_spans(docs)), {}
    for key, text in sorted(TEXTS.items()):
        w, gone = words(text), set()
        for i in range(len(w) - 12):
            if first.setdefault(tuple(w[i : i + 13]), key) < key:
                gone.update(range(i, i + 13))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone).encode()
        assert (found[key]["n_removed"], bytes(found[key]["kept_text"])) == (len(gone), kept)
    assert found[2]["n_removed"] == 400 and found[5]["n_removed"] == 70
    assert {r["n_removed"] for r in span_dedup.remove_repeated_spans(odd).collect()} == {0}
    assert span_dedup.remove_repeated_spans(none).count() == 0


def test_language_model_prefers_the_target(spark, none):
    rows = [(i, prose(100 + i, 80).replace("alpha", "target" if i % 2 else "other")) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None), (None, "x")], "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id")
    scores = {r["doc_id"]: r["loss_difference"] for r in lm_scoring.score_documents(docs, target).collect()}
    assert np.mean([scores[i] for i in range(41, 60, 2)]) < np.mean([scores[i] for i in range(40, 60, 2)])
    assert scores[60] == 0.0
    assert lm_scoring.score_documents(none, target).count() == 0


def test_language_model_counts_every_word_and_pair_exactly(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BATCH_BYTES", 2_000)
    monkeypatch.setattr(lm_scoring, "WORDS_PER_RANGE", 100)
    # Made-up texts; the last one has so many different words that a table of fixed size would mix their counts.
    texts = [prose(i, 5 + 9 * i) for i in range(12)] + ["", " ".join(f"w{i * i % 1_000_003}" for i in range(400_000))]
    rows = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").repartition(3)
    target = {0, 3, 5, 8}
    found = lm_scoring.score_documents(rows, spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()
    split = [(i, words(t)) for i, t in [*enumerate(texts), (3, texts[3])]]
    grams = lambda w: Counter(w) + Counter(zip(w, w[1:], strict=False))
    every, ours = Counter(), Counter()
    for i, w in split:
        every.update(grams(w))
        ours.update(grams(w) if i in target else {})
    n_ours, n_all = (sum(len(w) for i, w in split if i in chosen) for chosen in (target, range(99)))
    vocabulary = len({x for _, w in split for x in w})
    expected = []
    for i, w in split:
        losses = []
        for counts, weight, counted in ((ours, 1, i in target), (every, n_ours / n_all, True)):
            own = grams(w) if counted else Counter()
            rest = lambda gram, c=counts, o=own, k=weight: (c[gram] - o[gram]) * k
            likely = [(rest(x) + 1) / (n_ours + vocabulary) for x in w]
            likely[1:] = [(16 * p + rest((a, b))) / (16 + rest(a)) for p, a, b in zip(likely[1:], w, w[1:], strict=False)]
            losses.append(-sum(map(math.log, likely)) / max(len(w), 1))
        expected.append((i, len(w), *losses, losses[0] - losses[1]))
    for row, wanted in zip(sorted(found), sorted(expected), strict=True):
        assert tuple(row) == pytest.approx(wanted, abs=1e-9)


def test_texts_are_tokenized_alike_by_the_short_way():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        table = packing.WordTokens(file.read())
    tokenizer = table.tokenizer
    chars = map(chr, [*range(0x180), *range(0x2000, 0x2030), 0x300, 0x3A3, 0x661, 0x4E00])
    texts = [form.replace("_", c) for c in chars for form in ("_", "a_B", "1_2", "'_", "__", "É_é", " x _\ty\n")]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    got = table.encode(pa.array([t.encode() for t in texts], pa.binary()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want
    # Accented words and common punctuation do without the slower whole tokenizer.
    text = "L’Été – «Straße» “it’s” 42½ Łódź"
    table.clear()
    table.tokenizer = None
    (ids,) = table.encode(pa.array([text.encode()], pa.binary()))
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, odd, none):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    known = Tokenizer.from_str(text)
    known.encode_special_tokens = True
    rows = packing.pack_documents(docs, text, end_id=2).orderBy("doc_id", "start").collect()
    at = dict.fromkeys(TEXTS, 0)
    ids = {k: np.array([*known.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in TEXTS.items()}
    sequences: dict[int, list] = {}
    for r in rows:
        own = ids[r["doc_id"]]
        assert (r["start"], r["doc_tokens"]) == (at[r["doc_id"]], len(own))
        at[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert at == {k: len(i) for k, i in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert packing.pack_documents(odd, text, end_id=2).where("start = 0").count() == 4
    assert packing.pack_documents(none, text, end_id=2).count() == 0


def test_piece_lengths_cover_documents():
    for tokens in range(0, 9_000, 7):
        pieces = packing.piece_lengths(tokens)
        assert sum(n for n, _ in pieces) == tokens and all(n * k <= 4096 for n, k in pieces)


def test_byte_network_learns_on_held_out_texts(spark, none):
    texts = [prose(i, 60 + i % 50) if i % 3 else " ".join(w + "$$$" for w in prose(i, 60).split()) for i in range(300)]
    rows = spark.createDataFrame([*enumerate(texts), (300, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = by_id(byte_cnn.classify_quality(rows, labels))
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i]["held_out"] for i in held)
    assert np.mean([found[i]["predicted"] == (i % 3 > 0) for i in held]) > 0.9
    assert 0 <= found[300]["score"] <= 1
    assert byte_cnn.classify_quality(none, labels).count() == 0


def test_classifier_learns_from_long_texts_alone(spark):
    bad = lambda seed: " ".join(random.Random(seed).choices(["WIN $$$", "click!!", "#1 FREE", ">>>"], k=4_000))
    texts = [prose(i, 3_000) if i % 2 else bad(i) for i in range(60)]
    assert min(map(len, texts)) > byte_cnn.TRAINING_BYTES
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = by_id(byte_cnn.classify_quality(rows, labels))
    held = [i for i in range(60) if found[i]["held_out"]]
    assert {i % 2 for i in held} == {0, 1}
    assert min(found[i]["score"] for i in held if i % 2) > max(found[i]["score"] for i in held if i % 2 == 0)


def test_training_parts_reach_from_start_to_end(spark):
    texts = [b"", b"short", bytes(range(256)) * 64, bytes(i * 7 % 251 for i in range(100_003))]
    frame = spark.createDataFrame([(t,) for t in texts], "t binary")
    parts = [[bytes(p) for p in r[0]] for r in frame.select(byte_cnn.training_parts(F.col("t"))).collect()]
    assert parts[:3] == [[t] for t in texts[:3]]
    assert len(parts[3]) == 32 and {len(p) for p in parts[3]} == {512}
    assert texts[3].startswith(parts[3][0]) and texts[3].endswith(parts[3][-1])


def test_chunks_cover_whole_texts():
    for n in (0, 1, 4, 5, 511, 512, 513, 5_000):
        text = bytes(1 + i % 250 for i in range(n))
        chunks = byte_cnn.cut_chunks(text)
        assert b"".join(bytes(c[: byte_cnn.STRIDE]) for c in chunks[:-1]) + bytes(chunks[-1]).rstrip(b"\0") == text


def test_near_duplicates_equal_brute_force(spark, none, odd, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)  # makes groups of several blocks
    rows, pick = list(TEXTS.items()), random.Random(3)
    for i in range(60):
        w = BASE.split()
        for _ in range(pick.randrange(9)):
            w[pick.randrange(len(w))] = f"new{pick.randrange(9)}"
        rows.append((100 + i, " ".join(w)))
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    sets = {}
    for key, text in rows:
        w = words(lower(text))
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    least = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if least[a] < least[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[b], changed = least[a], True
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    for key, s in sets.items():
        assert (found[key]["n_shingles"], found[key]["component_id"]) == (len(s), least[key]), key
    assert [r["component_id"] for r in near_dedup.near_duplicates(odd.where("text is not null")).collect()] == [1, 1, 1]
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_of_short_texts_share_a_band():
    for n in range(10, 16):
        for seed in range(500):
            w = prose(1_000 * n + seed, n + 1).encode()
            a, b = (near_dedup.sketch(near_dedup.shingles(t)) for t in (w, w.rsplit(b" ", 1)[0]))
            assert (a == b).reshape(-1, near_dedup.BAND_ROWS).all(axis=1).any(), w


def test_pipeline_keeps_different_texts_without_an_id_or_with_a_shared_one(spark):
    good = [prose(30 + i, 80) for i in range(4)]
    rows = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (7, good[3]), (None, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = corpus_pipeline.keep_documents(docs, quality_rules.judge_quality(docs, labels).where("kept"))
    assert sorted(r["text"] for r in kept.collect()) == sorted([*good, good[3]])
    assert sorted(r["text"] for r in corpus_pipeline.drop_exact_copies(spark, kept, "").collect()) == sorted(good)


def test_pipeline_drops_near_copies_from_80_percent(spark):
    w = prose(21, 104).split()
    changed = [*w[:50], "other", *w[51:80], "more", *w[81:]]  # 90 of 110 shingles are common
    docs = spark.createDataFrame([(1, " ".join(w)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert near_dedup.near_duplicates(docs, percent=85).where("kept").count() == 2


def test_near_copies_are_linked_by_text_where_documents_share_an_id(spark):
    w = prose(22, 200)
    rows = [(1, w + " end"), (5, w), (5, prose(23, 200)), (None, w + " other"), (None, prose(24, 200)), (None, prose(25, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r["text"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == sorted([w + " end", *(prose(n, 200) for n in (23, 24, 25))])


def test_a_text_of_very_many_documents_is_split_over_tasks(spark):
    few = F.concat(F.lit("text "), F.col("id").cast("string"))
    docs = spark.range(20_000).repartition(8).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(few).alias("text"))
    with splitting_small_partitions(spark):
        found = exact_dedup.exact_duplicates(docs)
        assert found.where("kept").count() == 13_334
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_secrets_equal_plain_search(docs, odd, none):
    found = {r["doc"]["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    for key, text in TEXTS.items():
        expected = [
            (m.start(), kind, m.end())
            for kind, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.least
        ]
        assert [tuple(s) for s in found[key]["found"]] == sorted(expected)
    assert len(found[12]["found"]) == 3
    masked = by_id(secret_scan.mask_secrets(docs))
    assert "abcDEF123456" not in masked[12]["text"] and masked[12]["text"].count("[secret]") == 3
    assert masked[14]["text"] == TEXTS[14] and masked[6]["text"] is None
    assert secret_scan.secret_report(odd).count() == 4 and secret_scan.secret_report(none).count() == 0


def test_very_long_key_headers_do_not_exhaust_the_stack(spark):
    # Made-up headers without keys; only the last one is whole.
    texts = ["-----BEGIN " + "WORD " * 1_000_000 + "private key-----", "-----BEGIN " + "WORD " * 50_000 + "PRIVATE KEY-----"]
    rows = spark.createDataFrame([*enumerate(texts), (2, "-----BEGIN PRIVATE KEY-----")], "doc_id long, text string")
    found = {r["doc"]["doc_id"]: [tuple(s) for s in r["found"]] for r in secret_scan.find_secrets(rows).collect()}
    kind = next(i for i, rule in enumerate(secret_scan.RULES) if rule.kind == "private_key")
    assert found == {0: [], 1: [(0, kind, len(texts[1]))], 2: [(0, kind, 27)]}


def test_trigram_clauses():
    clauses = secret_scan.trigram_clauses
    assert clauses("ab(cd|ef)") == [frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})]
    assert clauses("x?abc+") == [frozenset({"abc"})] and clauses("[0-9]+") == [frozenset()]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" + "x" * 900 + "\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(1, "http://a", long), (2, "http://b", long), (3, None, "short"), (4, "a b\r\nc", "short"), (5, "u", None)]
    rows += [(6, "big", prose(9, 20_000)), (6, "big", prose(9, 20_000)), (None, "n", "y" * 2_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=1_000)
    found = warc.read_pages(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(rows) and all(r["complete"] for r in found)
    digests = {i: hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in rows}
    assert all(r["payload_digest"] == digests[r["page_id"]] for r in found)
    assert [(r["page_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit"] == [(1, 2)]
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_pages(spark, str(tmp_path / "b")).count() == 0


def test_exact_duplicates(docs, odd, none, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CHUNK_BITS", 6)
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert {k: r["keep_id"] for k, r in found.items() if r["group_size"] > 1} == {1: 3, 2: 3, 3: 3, 6: 7, 7: 7, 9: 10, 10: 10}
    assert found[1]["text_sha256"] == hashlib.sha256(BASE.lower().encode()).hexdigest()
    assert [r["kept"] for r in exact_dedup.exact_duplicates(odd).orderBy("kept").collect()] == [False, False, True, True]
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_rank_file_lines(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"ab") + b" 7\n")
    assert byte_bpe.read_ranks(str(path)) == {b"ab": 7}
