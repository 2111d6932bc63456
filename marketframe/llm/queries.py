"""The corpus operators applied to the tables of a folder, each as a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.byte_bpe import read_ranks, round_trip_digests
from marketframe.llm.byte_cnn import classify_quality
from marketframe.llm.exact_dedup import exact_duplicates
from marketframe.llm.lm_scoring import score_documents
from marketframe.llm.near_dedup import near_duplicates
from marketframe.llm.packing import pack_documents
from marketframe.llm.quality_rules import judge_quality
from marketframe.llm.secret_scan import secret_report
from marketframe.llm.source_audit import audit_sources
from marketframe.llm.span_dedup import remove_repeated_spans
from marketframe.llm.two_fit import pack_documents_tightly
from marketframe.llm.warc import read_pages, write_archives
from marketframe.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, anomaly score and verdict of every document."""
    judged = judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("document_key")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    first = ["doc_id", *counts, "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 50,256-token byte-level vocabulary and decoded again."""
    return round_trip_digests(table(spark, folder, "documents"), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4,096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(table(spark, folder, "documents"), file.read(), end_id=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared scratch folder and read back."""
    path = scratch_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return read_pages(spark, path)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(table(spark, folder, "documents")).drop("document_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"), percent=85).drop("document_key")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in its text."""
    return secret_report(table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words and more that earlier documents have."""
    return remove_repeated_spans(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged against the documents labelled as good and not toxic."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return score_documents(table(spark, folder, "documents"), good)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document to be labelled good."""
    return classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def tight_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenized and packed into as few sequences of 2,048 tokens as best-two-fit needs."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents_tightly(table(spark, folder, "documents"), file.read(), end_id=0)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return audit_sources(table(spark, folder, "documents"))
