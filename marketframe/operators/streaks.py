"""Daily directions, runs of equal direction and the longest rising streak.

A run is a maximal set of a ticker's bars with the same direction on
consecutive *calendar* days: a weekend, a holiday or a change of direction
ends it. Runs are found with one window partitioned by ticker and ordered by
date (a run starts where the direction changes or the previous bar is not the
day before), and a running sum of those starts numbers the runs. Everything
after the window groups by ticker or (ticker, run), which the window's
exchange already satisfies, so the whole chain costs one shuffle of current
bars. Current bars hold one row per ticker and day, so a window partition is
bounded by the calendar however many records the feed delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import daily_direction, days_between, up_run_length

# Streak ranking key: run length first, then run end (latest wins a tie),
# packed into one long so the aggregate keeps a fixed-width hash buffer.
_DAY_ZERO = "0001-01-01"
_SLOTS = 10_000_000


def with_direction(bars: DataFrame) -> DataFrame:
    """Adds ``direction``: 1 rising, 0 flat, -1 falling, comparing close with the same day's open."""
    return bars.withColumn("direction", daily_direction("open", "close"))


def run_keys(bars: DataFrame) -> DataFrame:
    """Adds ``run_id``, equal on the bars of one run within a ticker (needs ``direction``)."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev_direction = F.lag("direction").over(w)
    prev_date = F.lag("trade_date").over(w)
    starts = (
        prev_date.isNull()
        | (prev_direction != F.col("direction"))
        | (days_between("trade_date", prev_date) != 1)
    )
    return bars.withColumn("run_start", starts.cast("int")).withColumn(
        "run_id", F.sum("run_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def direction_runs(bars: DataFrame, carry: bool = False) -> DataFrame:
    """One row per run: ticker, direction, start_date, end_date and days.

    With ``carry`` the run also keeps its highest high, lowest low and first
    and last close, so per-ticker totals can be folded from runs alone.
    """
    keyed = run_keys(with_direction(bars))
    extra = []
    if carry:
        extra = [
            F.max("high").alias("max_high"),
            F.min("low").alias("min_low"),
            F.min_by("close", "trade_date").alias("first_close"),
            F.max_by("close", "trade_date").alias("last_close"),
        ]
    return keyed.groupBy("ticker", "run_id").agg(
        F.max("direction").alias("direction"),
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    )


def streak_key(runs_direction: str = "direction", days: str = "days", end_date: str = "end_date") -> F.Column:
    """Ranking key of a rising run (null for other runs): longer first, then later end."""
    return F.when(
        F.col(runs_direction) == 1,
        F.col(days).cast("long") * _SLOTS + days_between(end_date, F.lit(_DAY_ZERO).cast("date")),
    )


def streak_from_key(key: F.Column) -> tuple[F.Column, F.Column]:
    """(streak_days, streak_year) from the best key of a ticker; 0 and null when it never rose."""
    days = F.coalesce((key / _SLOTS).cast("long"), F.lit(0)).cast("int")
    year = F.year(F.date_add(F.lit(_DAY_ZERO).cast("date"), (key % _SLOTS).cast("int"))).cast("int")
    return days, year


def longest_up_streak(bars: DataFrame) -> DataFrame:
    """Per ticker: longest rising run and the year it ended; the latest run wins a tie."""
    best = direction_runs(bars).groupBy("ticker").agg(F.max(streak_key()).alias("k"))
    days, year = streak_from_key(F.col("k"))
    return best.select("ticker", days.alias("streak_days"), year.alias("streak_year"))


def ticker_year_streaks(bars: DataFrame) -> DataFrame:
    """Per ticker and year with a bar: the longest rising run ending that year, 0 if none.

    A run crossing New Year belongs to the year of its last day; the years a
    ticker has bars in are those its runs span.
    """
    runs = direction_runs(bars)
    spanned = runs.select(
        "ticker",
        "direction",
        "days",
        "end_date",
        F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year"),
    )
    ending_here = F.when(F.year("end_date") == F.col("year"), up_run_length("direction", "days"))
    return spanned.groupBy("ticker", "year").agg(F.coalesce(F.max(ending_here), F.lit(0)).cast("int").alias("streak_days"))
