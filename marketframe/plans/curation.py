"""Curation jobs: the curated bar table, upserts in batches and the parsed text drops.

A table kept by upserts is a plain Parquet folder, partitioned by trade year,
to which every batch appends its latest record per ticker and day. Readers take
the latest record per ticker and day over the whole table, or over the years
they need. A batch that is merged again after a failure appends records that
are there already, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketframe.operators.bars import KEY, complete_records, curated_bars, latest_per_key, malformed_bar_rows
from marketframe.schemas import BAR_COLUMNS, BAR_STORE, BAR_VALUES
from marketframe.sources.feed_text import classify_lines, company_rows, price_rows, rejected_lines
from marketframe.sources.files import point_table, write_sorted_csv, write_table
from marketframe.sources.tables import read_feed_lines


def load_curated_bars(feed: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Quarantine the feed's incomplete records and write the curated table, partitioned by trade year.

    ``output_path`` and ``quarantine_path`` must be new folders; the jobs
    give each run its own folder and point the table at the newest, so a
    rerun replaces what the table shows and gives the same rows. Returns the
    curated table as written.
    """
    write_table(malformed_bar_rows(feed), quarantine_path)
    curated = curated_bars(feed).withColumn("trade_year", F.year("trade_date")).hint("rebalance", "trade_year")
    write_table(curated, output_path, partition_by=["trade_year"])
    return feed.sparkSession.read.parquet(output_path).select(*BAR_COLUMNS)


def export_sorted_series(bars: DataFrame, path: str) -> None:
    """Write each ticker's daily series as CSV, files and rows ordered by ticker then date."""
    cols = ["ticker", "trade_date", "open", "close", "low", "high", "volume"]
    write_sorted_csv(bars.select(*cols), path, ["ticker", "trade_date"], header=False)


def arrival_batch(batch_days: int) -> F.Column:
    """Arrival batch of a record: whole ``batch_days`` periods of ``received_at`` since the epoch."""
    return F.floor(F.unix_seconds(F.col("received_at")) / F.lit(batch_days * 86_400)).cast("long")


def arrived_in_batch(batch_id: int, batch_days: int) -> F.Column:
    """``received_at`` inside one arrival batch, as a range the Parquet scan can use to skip row groups."""
    span = batch_days * 86_400
    lo = F.timestamp_seconds(F.lit(batch_id * span))
    hi = F.timestamp_seconds(F.lit((batch_id + 1) * span))
    return (F.col("received_at") >= lo) & (F.col("received_at") < hi)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of one batch to a Parquet folder, marked with its ``batch_id``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The distinct rows of all batches appended to ``path``; a batch that was written again adds none."""
    return spark.read.parquet(path).drop("batch_id").distinct()


def merge_batch(records: DataFrame, table_path: str, batch_id: int) -> None:
    """Upsert one batch of accepted records into the keyed table: its latest record per ticker and day is appended."""
    latest = latest_per_key(records, KEY, "received_at", BAR_VALUES)
    columns = [*BAR_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"), F.year("trade_date").alias("trade_year")]
    by_year = latest.select(*columns).hint("rebalance", "trade_year")
    by_year.write.mode("append").partitionBy("trade_year").parquet(table_path)


def read_merged_bars(spark: SparkSession, table_path: str, years: Iterable[int] | None = None) -> DataFrame:
    """The current keyed table, or its part in the trade ``years``: the latest record per ticker and day."""
    stored = spark.read.schema(BAR_STORE).parquet(table_path)
    if years is not None:
        stored = stored.where(F.col("trade_year").isin(*years))
    return latest_per_key(stored, KEY, "received_at", BAR_VALUES).select(*BAR_COLUMNS)


def trade_years(records: DataFrame) -> list[int]:
    """The calendar years of the records' trade dates."""
    return sorted(r["y"] for r in records.select(F.year("trade_date").alias("y")).distinct().collect())


def last_merged_batch(spark: SparkSession, table_path: str) -> int | None:
    """The last batch that added records to a keyed table; none for a new table."""
    try:
        return spark.read.schema(BAR_STORE).parquet(table_path).agg(F.max("batch_id")).first()[0]
    except AnalysisException:  # the folder does not exist yet
        return None


def bar_upsert_merge(
    spark: SparkSession,
    feed: DataFrame,
    table_path: str,
    quarantine_path: str,
    batch_days: int = 1826,
) -> DataFrame:
    """Apply the feed as upserts in batches of ascending arrival time, resuming from the last merged batch.

    The last merged batch is merged again, since it may have been interrupted,
    or records may have arrived in its time span since. Incomplete records go
    to the quarantine. Returns the current table.
    """
    batch_ids = sorted(r["b"] for r in feed.select(arrival_batch(batch_days).alias("b")).distinct().collect())
    last = last_merged_batch(spark, table_path)
    for b in batch_ids:
        if last is None or b >= last:
            batch = feed.where(arrived_in_batch(b, batch_days))
            append_batch(malformed_bar_rows(batch), quarantine_path, b)
            merge_batch(complete_records(batch), table_path, b)
    return read_merged_bars(spark, table_path)


def split_feed_drops(
    spark: SparkSession, lines_path: str, prices_path: str, companies_path: str, quarantine_path: str
) -> None:
    """Register the drop folder as an external table, then write typed bars, company rows and rejects."""
    point_table(spark, "feed_lines", lines_path)
    classified = classify_lines(read_feed_lines(spark, lines_path))
    write_table(price_rows(classified), prices_path)
    write_table(company_rows(classified), companies_path)
    write_table(rejected_lines(classified), quarantine_path)
