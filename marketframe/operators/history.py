"""What was known when: the versions of every daily bar, and reports as they were first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import all_not_null
from marketframe.operators.bars import KEY, filter_date_range
from marketframe.operators.sectors import sector_ticker_years, sector_year_summary
from marketframe.schemas import BAR_VALUES


def bar_version_history(feed: DataFrame) -> DataFrame:
    """Every version of each ticker's daily bar, with the time span in which it was current.

    In order of arrival, neighbouring records with equal values (null equals
    null) are one version; values that return after a change are a new one.
    ``valid_to`` is the next version's ``valid_from``, null for the current
    one. The windows hold the deliveries of one ticker and day, and share one
    exchange.
    """
    arrivals = Window.partitionBy(*KEY).orderBy("received_at")
    values = F.struct(*BAR_VALUES)
    changed = ~values.eqNullSafe(F.lag(values).over(arrivals)) | (F.row_number().over(arrivals) == 1)
    versions = feed.where(F.col("trade_date").isNotNull()).withColumn("changed", changed).where("changed")
    return versions.select(
        *KEY,
        F.row_number().over(arrivals).alias("version_no"),
        *BAR_VALUES,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrivals).alias("valid_to"),
    )


def bars_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The bars that were current at ``moment`` (a timestamp), from a version history."""
    at = F.lit(moment).cast("timestamp")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).select(*KEY, *BAR_VALUES)


def sector_report_restatements(
    feed: DataFrame, companies: DataFrame, start: str = "2009-01-01", end: str = "2018-12-31"
) -> DataFrame:
    """Each line of the sector-year report as published at its year's end beside the current one.

    A bar counts for one year only, so the published report rests on the
    records that arrived before the 1 January (UTC) after their trade date.
    One aggregate resolves both states of every bar, so the feed is read once,
    and both reports run side by side, told apart by ``published``.
    """
    year_end = F.timestamp_seconds(F.unix_date(F.make_date(F.year("trade_date") + 1, F.lit(1), F.lit(1))) * 86_400)
    records = filter_date_range(feed.where(all_not_null(["trade_date", "close", "volume"])), start, end)
    in_time = F.when(F.col("received_at") < year_end, F.col("received_at"))
    states = records.withColumn("in_time", in_time).groupBy(*KEY).agg(
        *[F.max_by(c, "received_at").alias(c) for c in ("close", "volume")],
        *[F.max_by(c, "in_time").alias(f"published_{c}") for c in ("close", "volume")],
    )
    published = F.struct(F.lit(True).alias("published"), F.col("published_close").alias("close"), F.col("published_volume").alias("volume"))
    current = F.struct(F.lit(False).alias("published"), "close", "volume")
    bars = states.select(*KEY, F.explode(F.array(current, published)).alias("state")).select(*KEY, "state.*")
    ticker_years = sector_ticker_years(bars.where(F.col("close").isNotNull()), companies, ["published"])
    report = sector_year_summary(ticker_years, ["published"])

    columns = ["change_pct", "top_gainer", "top_volume_ticker"]
    both = report.groupBy("sector", "year").agg(
        *[F.max(F.when(F.col("published"), F.col(c))).alias(f"published_{c}") for c in columns],
        *[F.max(F.when(~F.col("published"), F.col(c))).alias(c) for c in columns],
    )
    differs = [~F.col(c).eqNullSafe(F.col(f"published_{c}")) for c in columns]
    return both.select(
        "sector", "year", *[name for c in columns for name in (f"published_{c}", c)], (differs[0] | differs[1] | differs[2]).alias("restated")
    )
