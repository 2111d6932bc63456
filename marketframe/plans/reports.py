"""The three headline reports as DataFrame plans.

* ``ticker_summary``: per ticker over its whole history.
* ``sector_year_report``: per sector and year in a range.
* similar-company reports: pairs of companies that moved alike every month of a year
  (see ``marketframe.operators.similarity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import pct_change, plain_decimal_text
from marketframe.operators.bars import current_bars, filter_date_range
from marketframe.operators.cleaning import clean_company_table
from marketframe.operators.sectors import sector_ticker_years, sector_year_maxima, sector_year_summary
from marketframe.operators.streaks import direction_runs, streak_from_key, streak_key
from marketframe.schemas import PERCENT
from marketframe.session import materialize

TICKER_SUMMARY_COLUMNS = [
    "ticker", "first_date", "last_date", "change_pct", "max_high", "min_low", "streak_days", "streak_year",
]
SECTOR_YEAR_COLUMNS = [
    "sector", "year", "change_pct", "top_gainer", "top_gain_pct", "top_volume_ticker", "top_volume",
]


def summarise_tickers(bars: DataFrame) -> DataFrame:
    """Fold current bars (open, close, low, high) into one summary row per ticker.

    Runs carry their extremes and endpoint closes, so a second aggregate over
    runs yields dates, change, extremes and the longest rising run together.
    Both aggregates reuse the window's partitioning by ticker.
    """
    runs = direction_runs(bars, carry=True)
    folded = runs.groupBy("ticker").agg(
        F.min("start_date").alias("first_date"),
        F.max("end_date").alias("last_date"),
        F.min_by("first_close", "start_date").alias("first_close"),
        F.max_by("last_close", "end_date").alias("last_close"),
        F.max("max_high").alias("max_high"),
        F.min("min_low").alias("min_low"),
        F.max(streak_key()).alias("k"),
    )
    days, year = streak_from_key(F.col("k"))
    return folded.select(
        "ticker",
        "first_date",
        "last_date",
        pct_change("first_close", "last_close").alias("change_pct"),
        "max_high",
        "min_low",
        days.alias("streak_days"),
        year.alias("streak_year"),
    )


def ticker_summary(feed: DataFrame) -> DataFrame:
    """Per ticker: first and last day, percentage change, extreme prices and longest rising run.

    Order for output: ``last_date`` descending, then ``ticker``.
    """
    bars = current_bars(feed, required=("open", "close", "low", "high"), columns=("open", "close", "low", "high"))
    return summarise_tickers(bars)


def _range_bars(feed: DataFrame, start: str | None, end: str | None) -> DataFrame:
    bars = current_bars(feed, required=("close", "volume"), columns=("close", "volume"))
    if start is not None or end is not None:
        bars = filter_date_range(bars, start or "0001-01-01", end or "9999-12-31")
    return bars


def sector_year_report(
    feed: DataFrame,
    listings: DataFrame,
    start: str | None = "2009-01-01",
    end: str | None = "2018-12-31",
    ties: str = "first",
) -> DataFrame:
    """Per sector and year: the sector's change, its best gainer and its most traded ticker.

    ``ties="first"`` keeps the smallest tied ticker; ``ties="all"`` keeps one
    row per combination of tied gainer and tied volume leader. ``start`` and
    ``end`` bound the trade dates (``None`` for no bound).
    """
    if ties == "first":
        bars = _range_bars(feed, start, end)
        ticker_years = sector_ticker_years(bars, clean_company_table(listings))
        return sector_year_summary(ticker_years).select(*SECTOR_YEAR_COLUMNS)
    if ties != "all":
        raise ValueError("ties must be 'first' or 'all'")
    bars = _range_bars(feed, start, end)
    ticker_years = materialize(sector_ticker_years(bars, clean_company_table(listings)))
    head = sector_year_summary(ticker_years).select("sector", "year", "change_pct")
    maxima = sector_year_maxima(ticker_years)
    tagged = ticker_years.join(maxima, ["sector", "year"])
    gainers = tagged.where(F.col("change_pct") == F.col("max_change")).select(
        "sector", "year", F.col("ticker").alias("top_gainer"), F.col("change_pct").alias("top_gain_pct")
    )
    volumes = tagged.where(F.col("total_volume") == F.col("max_volume")).select(
        "sector", "year", F.col("ticker").alias("top_volume_ticker"), F.col("total_volume").alias("top_volume")
    )
    return (
        head.join(gainers, ["sector", "year"], "left")
        .join(volumes, ["sector", "year"], "left")
        .select(
            "sector",
            "year",
            "change_pct",
            "top_gainer",
            F.col("top_gain_pct").cast(PERCENT),
            "top_volume_ticker",
            F.col("top_volume").cast("bigint"),
        )
    )


def sector_year_report_lines(report: DataFrame) -> DataFrame:
    """The report as tab-separated lines: percentages with 6 decimals, nulls as empty fields."""
    fields = [
        F.col("sector"),
        F.col("year").cast("string"),
        plain_decimal_text("change_pct", 6),
        F.coalesce(F.col("top_gainer"), F.lit("")),
        plain_decimal_text("top_gain_pct", 6),
        F.coalesce(F.col("top_volume_ticker"), F.lit("")),
        F.coalesce(F.col("top_volume").cast("string"), F.lit("")),
    ]
    return report.select("sector", "year", F.concat_ws("\t", *fields).alias("line"))
