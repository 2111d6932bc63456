"""Structured Streaming jobs that keep curated tables and reports current.

The feed is read as a stream; no record is dropped for lateness. Each
micro-batch (``foreachBatch``) does three things:

1. records missing a value the job needs go to the quarantine;
2. the other records are merged into a keyed bar table;
3. the keys the batch touched (tickers, days or years) are recomputed from
   the table with the same batch operators the reports use, and appended to
   the job's results, of which the latest per key counts.

Source progress lives in the streaming checkpoint, so a restarted query
resumes after the last committed batch. A batch replayed after a failure
appends the same rows again, which changes nothing. Late records and
corrections therefore change results exactly as they would in a batch run over
the same feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions import all_not_null, any_null
from marketframe.operators.bars import arrival_lag_days, latest_per_key
from marketframe.operators.sectors import sector_daily_quote
from marketframe.plans.curation import append_batch, merge_batch, read_merged_bars, trade_years
from marketframe.plans.reports import sector_year_report, summarise_tickers
from marketframe.schemas import BAR_FEED, FEED_LINES
from marketframe.sources.feed_text import classify_lines, company_rows, price_rows, rejected_lines


def stream_source(path: str, pattern: str | None) -> str:
    """Where a stream looks for files. A plain name becomes a pattern, since a stream's source must be a folder or a pattern."""
    if not pattern:
        return path
    if not set(pattern) & set("*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return f"{path.rstrip('/')}/{pattern}"


def read_feed_stream(
    spark: SparkSession, path: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The price feed as a stream of Parquet files arriving in folder ``path``, or in what ``file_pattern`` matches there: files or folders of files."""
    reader = spark.readStream.schema(BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path, file_pattern))


def read_lines_stream(
    spark: SparkSession, path: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw drop lines as a stream of Parquet files arriving in folder ``path``, or in what ``file_pattern`` matches there: files or folders of files."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path, file_pattern))


def read_results(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result table of a stream: per key, the entry of the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return latest_per_key(log, keys, "batch_id", values).select(*keys, *values)


def _run(query_df: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = query_df.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def maintain_from_store(
    feed_stream: DataFrame,
    root: str,
    required: Sequence[str],
    touched: Callable[[DataFrame], DataFrame],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
    once: bool = True,
    within_year: bool = True,
) -> StreamingQuery:
    """Run the quarantine / merge / recompute cycle for every micro-batch.

    ``touched(accepted)`` returns the keys a batch changes; ``recompute(store,
    keys)`` returns the result rows for those keys from the resolved store.
    With ``within_year``, a result depends only on bars of the trade years the
    batch touches, and only these are read.
    Folders under ``root``: ``store``, ``quarantine``, ``result`` and ``checkpoint``.
    """
    spark = feed_stream.sparkSession
    needed = ["trade_date", *required]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where(any_null(needed)), f"{root}/quarantine", batch_id)
        accepted = batch.where(all_not_null(needed))
        merge_batch(accepted, f"{root}/store", batch_id)
        keys = touched(accepted).distinct()
        store = read_merged_bars(spark, f"{root}/store", trade_years(accepted) if within_year else None)
        append_batch(recompute(store, keys), f"{root}/result", batch_id)
        batch.unpersist()

    return _run(feed_stream, apply, f"{root}/checkpoint", once)


def stream_bar_upsert(feed_stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the curated bar table (complete records, latest per ticker and day) current from a feed stream."""
    needed = ["trade_date", "open", "close", "low", "high", "volume"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where(any_null(needed)), f"{root}/quarantine", batch_id)
        merge_batch(batch.where(all_not_null(needed)), f"{root}/store", batch_id)
        batch.unpersist()

    return _run(feed_stream, apply, f"{root}/checkpoint", once)


def read_upserted_bars(spark: SparkSession, root: str) -> DataFrame:
    """The curated bar table kept by ``stream_bar_upsert``."""
    return read_merged_bars(spark, f"{root}/store")


def stream_ticker_summary(feed_stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the per-ticker summary current; a batch recomputes only the tickers it touched."""
    def recompute(store: DataFrame, keys: DataFrame) -> DataFrame:
        return summarise_tickers(store.join(keys, "ticker", "left_semi"))

    return maintain_from_store(
        feed_stream,
        root,
        ("open", "close", "low", "high"),
        lambda b: b.select("ticker"),
        recompute,
        once,
        within_year=False,
    )


def stream_sector_daily_quote(feed_stream: DataFrame, companies: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep per-sector daily close sums current; a batch recomputes only the days it touched."""
    def recompute(store: DataFrame, keys: DataFrame) -> DataFrame:
        return sector_daily_quote(store.join(keys, "trade_date", "left_semi"), companies)

    return maintain_from_store(feed_stream, root, ("close",), lambda b: b.select("trade_date"), recompute, once)


def stream_sector_year_report(
    feed_stream: DataFrame,
    listings: DataFrame,
    root: str,
    start: str = "2009-01-01",
    end: str = "2018-12-31",
    once: bool = True,
) -> StreamingQuery:
    """Keep the sector-year report current; a batch recomputes only the years it touched."""
    def recompute(store: DataFrame, keys: DataFrame) -> DataFrame:
        years = keys.select("year")
        bars = store.join(years, F.year(store["trade_date"]) == years["year"], "left_semi")
        return sector_year_report(bars, listings, start, end)

    return maintain_from_store(
        feed_stream,
        root,
        ("close", "volume"),
        lambda b: b.select(F.year("trade_date").alias("year")),
        recompute,
        once,
    )


def stream_arrival_lag_histogram(feed_stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Running count of records per arrival lag in days, kept in the streaming state store.

    The query emits changed counts (update mode); each batch's changes are
    appended to the results and the latest count per lag wins.
    """
    counts = arrival_lag_days(feed_stream).groupBy("lag_days").agg(F.count(F.lit(1)).alias("records"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{root}/result", batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_feed_quarantine(lines_stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Validate drop lines as they arrive: price rows, company rows and rejects go to their own tables."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        append_batch(price_rows(classified), f"{root}/prices", batch_id)
        append_batch(company_rows(classified), f"{root}/companies", batch_id)
        append_batch(rejected_lines(classified), f"{root}/quarantine", batch_id)
        classified.unpersist()

    return _run(lines_stream, apply, f"{root}/checkpoint", once)
