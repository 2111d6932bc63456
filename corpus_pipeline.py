"""Prepare the documents of a folder for training a language model, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. The last
stage returns where each piece of each document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.exact_dedup import exact_duplicates
from marketframe.llm.near_dedup import near_duplicates
from marketframe.llm.packing import pack_documents
from marketframe.llm.quality_rules import judge_quality
from marketframe.llm.queries import table, tokenizer_file
from marketframe.llm.secret_scan import mask_secrets
from marketframe.llm.text import keep_documents, row_key
from marketframe.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_documents(docs, judge_quality(docs, table(spark, folder, "labels")).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; repeated rows of it count once."""
    kept = keep_documents(docs, exact_duplicates(docs).where("kept"))
    return kept.withColumn("document_key", row_key()).dropDuplicates(["document_key"]).drop("document_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near duplicates, which share 80 percent of their shingles or more."""
    return keep_documents(docs, near_duplicates(docs, percent=80).where("kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and the place there of every piece of every document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read(), end_id=2)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
