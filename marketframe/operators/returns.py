"""Per-ticker extremes, endpoint closes, period returns and volumes over current bars.

Each is one hash aggregate: ``min_by``/``max_by`` on ``trade_date`` read a
group's first and last close without joining back to the bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import date_parts, pct_change

def period_keys(period: str) -> list[F.Column]:
    """Grouping columns of a period: none for all time, the year, or year and month."""
    keys = {"all": [], "year": ["year"], "month": ["year", "month"]}[period]
    parts = dict(zip(("year", "month"), date_parts("trade_date"), strict=True))
    return [parts[k].alias(k) for k in keys]


def ticker_extremes(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last trading day, highest high and lowest low."""
    return bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def endpoint_closes(bars: DataFrame, period: str = "all") -> DataFrame:
    """Per ticker (and period): first and last trading day with the close on each."""
    return bars.groupBy("ticker", *period_keys(period)).agg(
        F.min("trade_date").alias("first_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def period_return(bars: DataFrame, period: str = "all") -> DataFrame:
    """Per ticker and period (``all``, ``year`` or ``month``): change from first to last close.

    A period with one bar gives 0; a zero first close gives null.
    """
    keys = {"all": ["ticker"], "year": ["ticker", "year"], "month": ["ticker", "year", "month"]}[period]
    ends = endpoint_closes(bars, period)
    return ends.select(*keys, "first_date", "last_date", pct_change("first_close", "last_close").alias("change_pct"))


def ticker_year_stats(bars: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ticker and year: first and last day and close, change, total volume and bar count, in one aggregate.

    ``keys`` are further grouping columns.
    """
    agg = bars.groupBy(*keys, "ticker", F.year("trade_date").alias("year")).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return agg.select(
        *keys,
        "ticker",
        "year",
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        pct_change("first_close", "last_close").alias("change_pct"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        "n_days",
    )


def ticker_year_volume(bars: DataFrame) -> DataFrame:
    """Total traded volume (exact 64-bit sum) and number of bars per ticker and year."""
    return bars.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def ticker_max_drawdown(bars: DataFrame) -> DataFrame:
    """Per ticker: the largest fall of the close from a running peak, in percent, with peak and trough days.

    ``drawdown_pct`` is ``(trough - peak) / peak * 100`` (0 when the close
    never fell below an earlier peak); the earliest trough wins a tie, and
    the peak is the latest day before it with the peak close. The running
    peak is one window per ticker over current bars, which hold one row per
    calendar day, so a partition is bounded by the calendar.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = bars.select(
        "ticker",
        "trade_date",
        "close",
        F.max("close").over(w).alias("peak"),
        F.max_by("trade_date", F.struct("close", "trade_date")).over(w).alias("peak_date"),
    )
    dd = peaks.select("*", pct_change("peak", "close").alias("dd"))
    key = F.struct(F.col("dd"), F.col("trade_date"))
    worst = dd.where(F.col("dd").isNotNull()).groupBy("ticker").agg(F.min(F.struct(key.alias("k"), "peak_date")).alias("w"))
    return worst.select(
        "ticker",
        F.col("w.k.dd").alias("drawdown_pct"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.k.trade_date").alias("trough_date"),
    )
