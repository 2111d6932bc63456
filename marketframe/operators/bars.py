"""Price-feed curation: resolving repeated deliveries, quarantine and profiles.

The feed resends bars: exact repeats, corrections with a later
``received_at`` and, for heavily traded trusts, many running snapshots per
day. Every report works on *current bars*: records carrying the values the
report needs, reduced to the latest arrival per (ticker, trade_date).

The reduction is a hash aggregate keyed by (ticker, trade_date) with one
``max_by(column, received_at)`` per value column. Every buffer is fixed-width,
so Spark combines map-side before the shuffle: a ticker sending thousands of
snapshots per day ships one record per day and task, and the fine-grained key
spreads even a ticker that holds a large share of all rows over many tasks.
After this step a ticker holds at most one row per calendar day, which bounds
every later per-ticker window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import all_not_null, any_null, days_between
from marketframe.schemas import BAR_COLUMNS, BAR_VALUES, REQUIRED_BAR_VALUES

KEY = ["ticker", "trade_date"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the largest ``order_by``.

    Rows tied on ``order_by`` within a key must be identical, as copies of the
    same delivery are.
    """
    return df.groupBy(*keys).agg(
        *[F.max_by(c, order_by).alias(c) for c in columns],
        F.max(order_by).alias(order_by),
    )


def current_bars(
    feed: DataFrame,
    required: Sequence[str] = REQUIRED_BAR_VALUES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Latest record per (ticker, trade_date) among records with ``trade_date`` and every ``required`` value.

    Records missing a required value are dropped *before* the latest is
    chosen, so an older complete record wins over a newer incomplete one.
    ``columns`` limits the value columns carried (all by default); asking only
    for what a report reads lets the scan prune the rest.
    """
    carried = list(columns) if columns is not None else [c for c in BAR_VALUES if c in feed.columns]
    kept = feed.where(all_not_null(["trade_date", *required]))
    out = latest_per_key(kept, KEY, "received_at", carried)
    return out.select("ticker", "trade_date", *carried, "received_at")


def curated_bars(feed: DataFrame) -> DataFrame:
    """The curated bar table: complete records only, the latest per (ticker, trade_date), feed columns."""
    return current_bars(feed, REQUIRED_BAR_VALUES).select(*BAR_COLUMNS)


def complete_records(feed: DataFrame) -> DataFrame:
    """Records with a trade date and every value a report needs, repeats kept."""
    return feed.where(all_not_null(["trade_date", *REQUIRED_BAR_VALUES]))


def dedup_bars(feed: DataFrame) -> DataFrame:
    """The last-arrived record per (ticker, trade_date), values as they are, nulls included."""
    return current_bars(feed, required=()).select(*BAR_COLUMNS)


def malformed_bar_rows(feed: DataFrame, required: Sequence[str] = REQUIRED_BAR_VALUES) -> DataFrame:
    """Records lacking ``trade_date`` or a required value (repeats kept); the quarantine of curation."""
    return feed.where(any_null(["trade_date", *required]))


def filter_date_range(df: DataFrame, start: str = "2009-01-01", end: str = "2018-12-31") -> DataFrame:
    """Rows whose ``trade_date`` lies in ``[start, end]``; a plain range, so it reaches the Parquet scan."""
    return df.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per column in one pass: rows ``(column_name, null_count)``."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def bar_consistency_check(feed: DataFrame) -> DataFrame:
    """One row per record and broken price/volume rule; a rule involving a null is not broken."""
    price_cols = ["open", "close", "low", "high"]
    rules = {
        "low_above_high": F.col("low") > F.col("high"),
        "open_outside_range": (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")),
        "close_outside_range": (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
        "non_positive_price": F.greatest(*[F.coalesce(F.col(c) <= 0, F.lit(False)) for c in price_cols]),
        "negative_volume": F.col("volume") < 0,
    }
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    )
    return feed.select("ticker", "trade_date", "received_at", F.explode(broken).alias("rule"))


def duplicate_bar_keys(feed: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once: record count, distinct versions and arrival span.

    Versions are the distinct value combinations; grouping keys treat nulls as
    equal, which is the rule wanted. Both steps are hash aggregates that
    combine map-side, however many copies a key has.
    """
    per_version = (
        feed.where(F.col("trade_date").isNotNull())
        .groupBy("ticker", "trade_date", *BAR_VALUES)
        .agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
    )
    return (
        per_version.groupBy("ticker", "trade_date")
        .agg(
            F.sum("n").cast("bigint").alias("n_records"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.min("lo").alias("first_received"),
            F.max("hi").alias("last_received"),
        )
        .where(F.col("n_records") >= 2)
    )


def arrival_lag_days(feed: DataFrame) -> DataFrame:
    """Rows with a ``lag_days`` column: UTC calendar date of arrival minus trade date."""
    return feed.where(F.col("trade_date").isNotNull()).select(
        days_between(F.to_date(F.col("received_at")), "trade_date").alias("lag_days")
    )


def arrival_lag_histogram(feed: DataFrame) -> DataFrame:
    """Records per arrival lag in days (repeats included)."""
    return arrival_lag_days(feed).groupBy("lag_days").agg(F.count(F.lit(1)).alias("records"))


def unlisted_tickers(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed tickers with no listing row (exact match): record count and trade-date span."""
    per_ticker = feed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_ticker.join(listings.select("ticker"), "ticker", "left_anti")
