"""Daily bars over the market's calendar: bars of longer periods, and days on which a ticker has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("week", "month", "quarter", "year")


def resample_bars(bars: DataFrame, period: str = "week") -> DataFrame:
    """Per ticker and calendar period with a daily bar: open, high, low, close, total volume and number of days.

    ``period`` is week (Monday to Sunday, across the turn of a year too),
    month, quarter or year; ``period_start`` is its first calendar day.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    return bars.groupBy("ticker", F.trunc("trade_date", period).alias("period_start")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def market_days(days: DataFrame) -> DataFrame:
    """All dates in ``days``, numbered in order, each with the market days before and after it.

    The table is bounded by the calendar, not by the data: about 250 rows a year.
    """
    order = Window.orderBy("trade_date")
    return days.select("trade_date").distinct().select(
        "trade_date",
        F.row_number().over(order).alias("day_no"),
        F.lag("trade_date").over(order).alias("day_before"),
        F.lead("trade_date").over(order).alias("day_after"),
    )


def trading_gaps(days: DataFrame) -> DataFrame:
    """Per ticker: every maximal stretch of market days without a bar between its first and its last.

    ``days`` holds (ticker, trade_date) once for each bar. A market day is a
    date on which any ticker has a bar. The market's calendar is sent to all
    machines, and one window per ticker compares neighbouring bars.
    """
    numbered = days.select("ticker", "trade_date").join(F.broadcast(market_days(days)), "trade_date")
    bars = Window.partitionBy("ticker").orderBy("trade_date")
    return numbered.select(
        "ticker",
        F.lag("day_after").over(bars).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_no") - F.lag("day_no").over(bars) - 1).cast("bigint").alias("n_days"),
    ).where(F.col("n_days") > 0)
