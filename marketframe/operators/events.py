"""Unusual days of a ticker: isolated price spikes, and how prices move around heavy trading."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import round_places
from marketframe.operators.sectors import attach_company
from marketframe.operators.studies import daily_changes
from marketframe.schemas import PERCENT
from marketframe.session import materialize


def price_spikes(bars: DataFrame, factor: float = 2) -> DataFrame:
    """Bars whose close is more than ``factor`` times both neighbours' closes, or less than its fraction of both.

    The neighbours are the ticker's nearest bars before and after with a close
    above 0, however far away; a bar without both is no spike. A spike
    ``at_year_edge`` is the ticker's first or last bar of a calendar year, and
    so sets its yearly change.
    """
    days = Window.partitionBy("ticker").orderBy("trade_date")
    back = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    positive = F.when(F.col("close") > 0, F.col("close"))
    year = F.year("trade_date")
    # Looking forward is looking back in reverse order: both frames grow row by row, so a long history stays linear.
    seen = bars.select(
        "ticker",
        "trade_date",
        "close",
        F.last(positive, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_close"),
        F.last(positive, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("next_close"),
        (~F.lag(year).over(days).eqNullSafe(year) | ~F.lag(year).over(back).eqNullSafe(year)).alias("at_year_edge"),
    ).where("prev_close is not null and next_close is not null")
    times = F.lit(Decimal(str(factor)))
    high = F.col("close") > times * F.greatest("prev_close", "next_close")
    low = times * F.col("close") < F.least("prev_close", "next_close")
    return seen.withColumn("kind", F.when(high, "high").when(low, "low")).where(F.col("kind").isNotNull()).select(
        "ticker", "trade_date", "kind", "prev_close", "close", "next_close", "at_year_edge"
    )


def volume_spike_study(
    bars: DataFrame, companies: DataFrame, times: float = 3, past_bars: int = 20, reach: int = 5
) -> DataFrame:
    """Per sector and offset in bars from a day of heavy trading: the mean change in excess of the sector's other tickers.

    A day counts as heavy when its volume is at least ``times`` the mean of the
    ticker's ``past_bars`` bars before it, which must all exist and not all be
    0. Offsets run from ``-reach`` to ``reach``; each heavy day counts, also where
    they overlap. Changes are in percent; ``bars`` holds closes above 0.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    past = order.rowsBetween(-past_bars, -1)
    total = F.sum("volume").over(past)
    heavy = (F.count("volume").over(past) == past_bars) & (total > 0) & (F.col("volume") * past_bars >= times * total)
    marked = bars.select("ticker", "trade_date", "volume", "close", heavy.alias("heavy"))
    near = F.array_compact(F.array(*[F.when(F.lag("heavy", o).over(order), F.lit(o)) for o in range(-reach, reach + 1)]))
    change = (F.col("close").cast("double") / F.lag("close").over(order).cast("double") - 1) * 100
    moves = marked.select("ticker", "trade_date", change.alias("change"), near.alias("offsets")).where("change is not null")
    moves = materialize(attach_company(moves, companies))
    sectors = moves.groupBy("sector", "trade_date").agg(F.sum("change").alias("total"), F.count(F.lit(1)).alias("n"))
    others = (F.col("total") - F.col("change")) / (F.col("n") - 1)
    return (
        moves.where(F.size("offsets") > 0)
        .join(sectors.where("n > 1"), ["sector", "trade_date"])
        .select("sector", F.explode("offsets").alias("day_offset"), (F.col("change") - others).alias("excess"))
        .groupBy("sector", "day_offset")
        .agg(F.count(F.lit(1)).alias("n_events"), round_places(F.avg("excess"), 5).cast(PERCENT).alias("mean_excess_pct"))
    )


def suggest_missing_sectors(bars: DataFrame, companies: DataFrame, min_days: int = 60) -> DataFrame:
    """Per ticker without a company row: the sector whose mean daily change its own follows most closely.

    Sectors count with at least ``min_days`` common days on which neither
    side's changes are all equal. Of correlations within 1e-9 of the highest,
    the smallest sector name is taken; without any, all values are null.
    """
    changes = materialize(daily_changes(bars).join(companies.select("ticker", "sector"), "ticker", "left"))
    sectors = changes.where("sector is not null").groupBy("sector", "trade_date").agg(F.avg("change").alias("sector_change"))
    varies = (F.min("change") < F.max("change")) & (F.min("sector_change") < F.max("sector_change"))
    spread = F.stddev_pop("change") * F.stddev_pop("sector_change")
    correlation = F.when(varies, F.try_divide(F.covar_pop("change", "sector_change"), spread))
    compared = (
        changes.where("sector is null")
        .drop("sector")
        .join(sectors, "trade_date")
        .groupBy("ticker", "sector")
        .agg(F.count(F.lit(1)).alias("n_days"), correlation.alias("correlation"))
        .where((F.col("n_days") >= min_days) & F.col("correlation").isNotNull())
    )
    best = F.max("correlation").over(Window.partitionBy("ticker"))
    closest = (
        compared.withColumn("best", best)
        .where("correlation >= best - 1e-9")
        .groupBy("ticker")
        .agg(F.min(F.struct("sector", "correlation", "n_days")).alias("closest"))
    )
    unlisted = bars.select("ticker").distinct().join(companies, "ticker", "left_anti")
    return unlisted.join(closest, "ticker", "left").select(
        "ticker", F.col("closest.sector").alias("suggested_sector"), "closest.correlation", "closest.n_days"
    )
