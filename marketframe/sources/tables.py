"""Typed scans of the three raw inputs.

Each reader declares its schema, so no file is sampled for inference and
the Parquet scan only reads the columns a query selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas


def read_bar_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivered price records: one row per received bar, repeats and corrections included."""
    return spark.read.schema(schemas.BAR_FEED).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The raw company listing file, one row per ticker, with its file position in ``row_order``."""
    return spark.read.schema(schemas.LISTINGS).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the mixed text drops, with file name and 1-based line number."""
    return spark.read.schema(schemas.FEED_LINES).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def load_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three inputs of a folder holding ``bar_feed``, ``listings`` and ``feed_lines``."""
    return {
        "bar_feed": read_bar_feed(spark, table_path(folder, "bar_feed")),
        "listings": read_listings(spark, table_path(folder, "listings")),
        "feed_lines": read_feed_lines(spark, table_path(folder, "feed_lines")),
    }
