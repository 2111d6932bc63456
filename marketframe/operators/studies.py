"""Studies of how prices move together and on: momentum groups, sector betas and indexes, and yearly exchange figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import pct_change, round_places
from marketframe.operators.sectors import attach_company
from marketframe.schemas import PERCENT
from marketframe.session import materialize


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Add the exact ``rank`` of every row in its ``group``, from 1, and the ``group_size``.

    ``order`` must be total within a group. Rows are range-partitioned by group
    and order, so each task holds one stretch of the ranking, however large a
    group is; its ranks continue from the sizes of the stretches before it.
    """
    stretches = materialize(df.repartitionByRange(F.col(group), *order).withColumn("stretch", F.spark_partition_id()))
    sizes = stretches.groupBy(group, "stretch").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        group,
        "stretch",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
        F.sum("size").over(Window.partitionBy(group)).alias("group_size"),
    )
    place = F.row_number().over(Window.partitionBy(group, "stretch").orderBy(*order))
    ranked = stretches.withColumn("place", place).join(sizes, [group, "stretch"])
    return ranked.withColumn("rank", F.col("earlier") + F.col("place")).drop("stretch", "earlier", "place")


def momentum_backtest(bars: DataFrame, groups: int = 5, past_months: int = 12) -> DataFrame:
    """Per month and momentum group: the mean change of the past months and that of the following month.

    Tickers are ranked by the change of their month's last close over
    ``past_months``, the strongest first, equal ones by ticker, and dealt into
    ``groups``. A ticker takes part in months for which it has all three
    closes and both changes. Means are unweighted, rounded half up to 5 places.
    """
    month = (F.year("trade_date") * 12 + F.month("trade_date")).alias("month")
    closes = bars.groupBy("ticker", month).agg(F.max_by("close", "trade_date").alias("close"))
    months = Window.partitionBy("ticker").orderBy("month")

    def close_after(n: int) -> Column:
        return F.first("close").over(months.rangeBetween(n, n))

    changes = closes.select(
        "ticker",
        "month",
        pct_change(close_after(-past_months), "close").alias("past"),
        pct_change("close", close_after(1)).alias("next"),
    ).dropna()
    ranked = rank_in_groups(changes, "month", [F.col("past").desc(), F.col("ticker")])
    group_no = (1 + F.floor(groups * (F.col("rank") - 1) / F.col("group_size"))).cast("int")
    # The exact sum keeps 16 decimals when divided, so the final rounding sees on which side of a half it lies.
    mean = [
        round_places(F.sum(c).cast("decimal(22,5)") / F.count(F.lit(1)).cast("decimal(10,0)"), 5).cast(PERCENT).alias(f"mean_{c}_pct")
        for c in ("past", "next")
    ]
    first_day = F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"), F.lit(1))
    means = ranked.groupBy("month", group_no.alias("group_no")).agg(F.count(F.lit(1)).alias("n_tickers"), *mean)
    return means.select(first_day.alias("month_start"), "group_no", "n_tickers", "mean_past_pct", "mean_next_pct")


def daily_changes(bars: DataFrame) -> DataFrame:
    """Per ticker and day: the close over the close of its previous bar, minus 1; days without one, or after a 0, drop out."""
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    change = F.try_divide(F.col("close").cast("double"), previous.cast("double")) - 1
    return bars.select("ticker", "trade_date", change.alias("change")).where(F.col("change").isNotNull())


def ticker_sector_beta(bars: DataFrame, companies: DataFrame, min_days: int = 20) -> DataFrame:
    """Per ticker and year with at least ``min_days`` changes: beta and correlation against the sector's daily changes.

    A sector's daily change is the unweighted mean over its tickers. ``beta``
    is null where the sector's changes are all equal, ``correlation`` also
    where the ticker's are. The changes are written once, since they feed both
    the sector means and the comparison with them.
    """
    changes = materialize(attach_company(daily_changes(bars), companies))
    sectors = changes.groupBy("sector", "trade_date").agg(F.avg("change").alias("sector_change"))
    compared = changes.join(sectors, ["sector", "trade_date"])
    varies = {c: F.min(c) < F.max(c) for c in ("change", "sector_change")}
    together = F.covar_pop("change", "sector_change")
    spread = F.stddev_pop("change") * F.stddev_pop("sector_change")
    return (
        compared.groupBy("ticker", F.year("trade_date").alias("year"), "sector")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.when(varies["sector_change"], F.try_divide(together, F.var_pop("sector_change"))).alias("beta"),
            F.when(varies["sector_change"] & varies["change"], F.try_divide(together, spread)).alias("correlation"),
        )
        .where(F.col("n_days") >= min_days)
    )


def sector_chained_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and trading day: a price index, 100 at its start, that tickers entering or leaving do not move.

    Each day's step compares the closes of the tickers that have an earlier bar
    with their previous closes. ``bars`` holds closes above 0. The running
    product covers one row per sector and day, which the calendar bounds.
    """
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    compared = attach_company(bars.select("ticker", "trade_date", "close", previous.alias("previous")), companies)
    steps = compared.groupBy("sector", "trade_date").agg(
        F.sum(F.when(F.col("previous").isNotNull(), F.col("close"))).cast("double").alias("now"),
        F.sum("previous").cast("double").alias("before"),
        F.count("previous").alias("n_tickers"),
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.product(F.coalesce(F.col("now") / F.col("before"), F.lit(1.0))).over(so_far)
    return steps.select("sector", "trade_date", level.alias("level"), "n_tickers")


def exchange_year_report(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and year: tickers that traded, came and went, their volume and the median of their changes.

    ``exchanges`` holds (ticker, exchange); bars of other tickers drop out. The
    median is exact: the middle rows of a ranking of which no task holds a
    whole exchange.
    """
    years = bars.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        pct_change(F.min_by("close", "trade_date"), F.max_by("close", "trade_date")).alias("change"),
        F.sum("volume").alias("volume"),
    )
    ever = Window.partitionBy("ticker")
    spans = years.select("*", F.min("year").over(ever).alias("first"), F.max("year").over(ever).alias("last"))
    market = F.struct("exchange", "year").alias("market")
    listed = materialize(spans.join(exchanges, "ticker").select(market, "ticker", "year", "change", "volume", "first", "last"))
    totals = listed.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count_if(F.col("first") == F.col("year")).alias("n_first"),
        F.count_if(F.col("last") == F.col("year")).alias("n_last"),
        F.sum("volume").alias("total_volume"),
    )
    known = listed.where("change is not null").select("market", "ticker", "change")
    ranked = rank_in_groups(known, "market", [F.col("change"), F.col("ticker")])
    middle = ranked.where("2 * rank between group_size and group_size + 2")
    mean = F.sum("change").cast("decimal(22,5)") / F.count(F.lit(1)).cast("decimal(10,0)")
    medians = middle.groupBy("market").agg(round_places(mean, 5).cast(PERCENT).alias("median_change_pct"))
    return totals.join(medians, "market", "left").select(
        "market.exchange", "market.year", "n_tickers", "n_first", "n_last", "total_volume", "median_change_pct"
    )
