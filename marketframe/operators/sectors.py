"""Sector reports: daily quotes, yearly and monthly changes, leaders and breadth.

A sector's daily quote is the sum of its tickers' closes on that day. Its
change over a period runs from the quote on the sector's first trading day
of the period to the quote on its last, so the two sums may cover different
tickers. Leaders use each ticker's own first and last close of the year.

Ticker-level aggregates are computed before the company join, so the join
sees one row per ticker and year instead of one per bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import daily_direction, pct_change
from marketframe.operators.returns import ticker_year_stats
from marketframe.schemas import PERCENT
from marketframe.session import materialize

QUOTE = "decimal(28,5)"
# Sector quotes enter the percentage change as decimal(22,5): 17 integer digits.
QUOTE_DIVISION_PRECISION = 22


def attach_company(df: DataFrame, companies: DataFrame, cols: tuple[str, ...] = ("sector",)) -> DataFrame:
    """Inner equi-join on ticker adding company columns; tickers without a company drop out.

    The company table is a dimension; the planner broadcasts it when its
    size estimate is small and adaptive execution converts the join at run
    time once the real size is known, else it stays a shuffle join.
    """
    return df.join(companies.select("ticker", *cols), "ticker", "inner")


def sector_daily_quote(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and trading day: the sum of closes (exact) and how many bars were summed."""
    return (
        attach_company(bars.select("ticker", "trade_date", "close"), companies)
        .groupBy("sector", "trade_date")
        .agg(F.sum("close").cast(QUOTE).alias("quote"), F.count(F.lit(1)).alias("n_tickers"))
    )


def sector_year_bounds(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and year: first and last day with any bar.

    Repeated records change neither, so feed records are aggregated as they
    are, without finding the current one of each day.
    """
    ends = {"first_date": F.min, "last_date": F.max}
    per_ticker = records.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        *[end("trade_date").alias(name) for name, end in ends.items()]
    )
    listed = attach_company(per_ticker, companies)
    return listed.groupBy("sector", "year").agg(*[end(name).alias(name) for name, end in ends.items()])


def _period_keys(period: str):
    keys = [F.year("trade_date").alias("year")]
    if period == "month":
        keys.append(F.month("trade_date").alias("month"))
    return keys


def sector_period_change(quotes: DataFrame, period: str = "year") -> DataFrame:
    """Change of a sector's quote from its first to its last trading day of each year or month."""
    keys = _period_keys(period)
    names = ["year"] + (["month"] if period == "month" else [])
    agg = quotes.groupBy("sector", *keys).agg(
        F.min_by("quote", "trade_date").alias("first_quote"),
        F.max_by("quote", "trade_date").alias("last_quote"),
    )
    return agg.select(
        "sector", *names, "first_quote", "last_quote", pct_change("first_quote", "last_quote", QUOTE_DIVISION_PRECISION).alias("change_pct")
    )


def sector_ticker_years(bars: DataFrame, companies: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ticker and year (and ``keys``): change, total volume and sector (aggregated before the join)."""
    return attach_company(ticker_year_stats(bars, keys), companies)


def _leader(value: str, gain: bool) -> F.Column:
    """Smallest ticker among those with the largest ``value``; null values never lead."""
    key = F.struct((-F.col(value)).alias("neg"), F.col("ticker").alias("ticker"), F.col(value).alias("value"))
    return F.min(F.when(F.col(value).isNotNull(), key))


def sector_leaders(ticker_years: DataFrame) -> DataFrame:
    """Per sector and year: the top gainer and the top volume ticker, ties to the smallest ticker."""
    agg = ticker_years.groupBy("sector", "year").agg(
        _leader("change_pct", True).alias("g"), _leader("total_volume", False).alias("v")
    )
    return agg.select(
        "sector",
        "year",
        F.col("g.ticker").alias("top_gainer"),
        F.col("g.value").cast(PERCENT).alias("top_gain_pct"),
        F.col("v.ticker").alias("top_volume_ticker"),
        F.col("v.value").cast("bigint").alias("top_volume"),
    )


def sector_year_summary(ticker_years: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per sector and year (and ``keys``): first and last quote, change, top gainer and top volume ticker, in one pass.

    The sector's first trading day of a year is the earliest first day of its
    tickers, and the tickers trading on it are exactly those whose first day
    it is; so the first quote is the sum of those tickers' first closes (and
    likewise for the last day). Ticker-years are first combined per (sector,
    year, first day, last day), which leaves at most a calendar's worth of
    rows per sector and year however many tickers it has; a window over those
    rows finds the sector's days, and the final aggregate reuses its
    partitioning. The feed is therefore scanned and resolved once.
    """
    combos = ticker_years.groupBy(*keys, "sector", "year", "first_date", "last_date").agg(
        F.sum("first_close").alias("q0"),
        F.sum("last_close").alias("q1"),
        _leader("change_pct", True).alias("g"),
        _leader("total_volume", False).alias("v"),
    )
    w = Window.partitionBy(*keys, "sector", "year")
    combos = combos.withColumn("d0", F.min("first_date").over(w)).withColumn("d1", F.max("last_date").over(w))
    agg = combos.groupBy(*keys, "sector", "year").agg(
        F.sum(F.when(F.col("first_date") == F.col("d0"), F.col("q0"))).cast(QUOTE).alias("first_quote"),
        F.sum(F.when(F.col("last_date") == F.col("d1"), F.col("q1"))).cast(QUOTE).alias("last_quote"),
        F.min("g").alias("g"),
        F.min("v").alias("v"),
    )
    return agg.select(
        *keys,
        "sector",
        "year",
        "first_quote",
        "last_quote",
        pct_change("first_quote", "last_quote", QUOTE_DIVISION_PRECISION).alias("change_pct"),
        F.col("g.ticker").alias("top_gainer"),
        F.col("g.value").cast(PERCENT).alias("top_gain_pct"),
        F.col("v.ticker").alias("top_volume_ticker"),
        F.col("v.value").cast("bigint").alias("top_volume"),
    )


def sector_top_gainer(ticker_years: DataFrame) -> DataFrame:
    """Per sector and year: the ticker with the largest non-null yearly change, even when all fell."""
    return sector_leaders(ticker_years).select("sector", "year", "top_gainer", "top_gain_pct")


def sector_top_volume(ticker_years: DataFrame) -> DataFrame:
    """Per sector and year: the ticker with the largest total volume (ties, zeros included: smallest ticker)."""
    return sector_leaders(ticker_years).select("sector", "year", "top_volume_ticker", "top_volume")


def sector_year_maxima(ticker_years: DataFrame) -> DataFrame:
    """Largest non-null change and largest total volume per sector and year."""
    return ticker_years.groupBy("sector", "year").agg(
        F.max("change_pct").alias("max_change"), F.max("total_volume").alias("max_volume")
    )


def sector_year_leaders_all_ties(ticker_years: DataFrame) -> DataFrame:
    """Every ticker tied for the largest change (``gain``) or largest volume (``volume``), with its value."""
    ticker_years = materialize(ticker_years)
    tagged = ticker_years.join(sector_year_maxima(ticker_years), ["sector", "year"])
    gains = tagged.where(F.col("change_pct") == F.col("max_change")).select(
        "sector", "year", F.lit("gain").alias("leader_kind"), "ticker", F.col("change_pct").cast("decimal(38,5)").alias("value")
    )
    volumes = tagged.where(F.col("total_volume") == F.col("max_volume")).select(
        "sector", "year", F.lit("volume").alias("leader_kind"), "ticker", F.col("total_volume").cast("decimal(38,5)").alias("value")
    )
    return gains.unionByName(volumes)


def sector_year_top_gainers_k(ticker_years: DataFrame, k: int = 5, slices: int = 64) -> DataFrame:
    """Per sector and year: the ``k`` best yearly changes, ranked by change then ticker.

    Ranking runs in two rounds so no window partition holds a whole sector:
    first the top ``k`` within each (sector, year, hash slice of the ticker),
    then the top ``k`` among those ``slices * k`` candidates per sector-year.
    """
    order = [F.col("change_pct").desc(), F.col("ticker")]
    present = ticker_years.where(F.col("change_pct").isNotNull()).select("sector", "year", "ticker", "change_pct")
    sliced = present.withColumn("slice", F.pmod(F.xxhash64("ticker"), F.lit(slices)))
    local = Window.partitionBy("sector", "year", "slice").orderBy(*order)
    candidates = sliced.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k).drop("r", "slice")
    overall = Window.partitionBy("sector", "year").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(overall))
    return ranked.where(F.col("rank") <= k).select("sector", "year", F.col("rank").cast("int"), "ticker", "change_pct")


def daily_sector_breadth(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and trading day: how many tickers rose, stayed flat or fell against their own open."""
    d = daily_direction("open", "close")
    return (
        attach_company(bars.select("ticker", "trade_date", d.alias("direction")), companies)
        .groupBy("sector", "trade_date")
        .agg(
            F.count_if(F.col("direction") == 1).alias("n_up"),
            F.count_if(F.col("direction") == 0).alias("n_flat"),
            F.count_if(F.col("direction") == -1).alias("n_down"),
        )
    )


def approx_sector_year_distinct_tickers(records: DataFrame, companies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sector and year: HyperLogLog++ estimate of distinct tickers trading (relative error ``rsd``).

    Feed records are counted as they are, since repeats do not change a set.
    """
    return (
        attach_company(records.select("ticker", "trade_date"), companies)
        .groupBy("sector", F.year("trade_date").alias("year"))
        .agg(F.approx_count_distinct("ticker", rsd).alias("n_tickers_approx"))
    )


def approx_sector_year_change_quantiles(ticker_years: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector and year: approximate quartiles of tickers' yearly changes (rank error about 1/accuracy)."""
    present = ticker_years.where(F.col("change_pct").isNotNull())
    q = F.percentile_approx("change_pct", [0.25, 0.5, 0.75], accuracy)
    agg = present.groupBy("sector", "year").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "sector",
        "year",
        F.col("q")[0].cast(PERCENT).alias("q25"),
        F.col("q")[1].cast(PERCENT).alias("q50"),
        F.col("q")[2].cast(PERCENT).alias("q75"),
        "n",
    )


def sector_rolling_change(quotes: DataFrame, days: int = 20) -> DataFrame:
    """Per sector and trading day: change of the quote over the sector's previous ``days`` trading days.

    ``base_quote`` is the quote ``days`` of the sector's own trading days
    earlier; the change is null until the sector has that many earlier days.
    One window per sector over daily quotes, whose size the calendar bounds.
    """
    w = Window.partitionBy("sector").orderBy("trade_date")
    base = F.lag("quote", days).over(w)
    return quotes.select("sector", "trade_date", "quote", base.alias("base_quote")).select(
        "sector",
        "trade_date",
        "quote",
        "base_quote",
        pct_change("base_quote", "quote", QUOTE_DIVISION_PRECISION).alias("change_pct"),
    )
