"""The market reports straight from raw text drops that mix price and company lines.

Lines are parsed once. Their order, by file name and then by line, stands for
the order of arrival: the last valid price line of a ticker and day is its
current bar, and the last complete line of a ticker describes its company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.bars import current_bars, filter_date_range, latest_per_key
from marketframe.operators.cleaning import clean_repeated_listings
from marketframe.operators.sectors import sector_ticker_years, sector_year_summary
from marketframe.operators.similarity import company_month_change, company_vectors, pair_month_detail
from marketframe.operators.similarity import similar_vector_pairs, ticker_month_changes
from marketframe.operators.studies import exchange_year_report
from marketframe.plans.reports import SECTOR_YEAR_COLUMNS, summarise_tickers
from marketframe.schemas import STOCKS
from marketframe.session import materialize
from marketframe.sources.feed_text import bars_in_line_order, classify_lines, listings_in_line_order, rejected_lines
from marketframe.sources.files import write_csv, write_table
from marketframe.sources.tables import read_feed_lines


def text_company_table(lines: DataFrame) -> DataFrame:
    """The cleaned company table of raw text lines, one row per ticker."""
    return clean_repeated_listings(listings_in_line_order(classify_lines(lines)))


def write_text_companies(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Write the company table of raw text drops as CSV files without header, and read them back."""
    write_csv(text_company_table(read_feed_lines(spark, lines_path)), output)
    return spark.read.schema(STOCKS).option("escape", '"').csv(output)


def text_market_reports(
    spark: SparkSession,
    lines_path: str,
    output: str,
    start: str = "2009-01-01",
    end: str = "2018-12-31",
    year: int = 2017,
) -> DataFrame:
    """Write all reports of raw text drops below the new folder ``output``; return the sector-year report.

    The folders are ``quarantine`` (lines that are neither prices nor
    companies), ``companies``, ``ticker_summary``, ``similar_companies`` (of
    ``year``) and ``sector_year_report`` (from ``start`` to ``end``).
    """
    parsed = materialize(classify_lines(read_feed_lines(spark, lines_path)).drop("norm", "fields"))
    write_table(rejected_lines(parsed), f"{output}/quarantine")
    write_table(clean_repeated_listings(listings_in_line_order(parsed)), f"{output}/companies")
    companies = spark.read.parquet(f"{output}/companies")
    bars = materialize(current_bars(bars_in_line_order(parsed)))

    summary = summarise_tickers(bars.select("ticker", "trade_date", "open", "close", "low", "high"))
    write_table(summary, f"{output}/ticker_summary", order_by=[F.col("last_date").desc(), "ticker"])
    monthly = company_month_change(ticker_month_changes(bars, year), companies)
    similar = pair_month_detail(similar_vector_pairs(company_vectors(monthly))).drop("year")
    write_table(similar, f"{output}/similar_companies", order_by=["pair_label", "month"])
    report = sector_year_summary(sector_ticker_years(filter_date_range(bars, start, end), companies))
    write_table(report.select(*SECTOR_YEAR_COLUMNS), f"{output}/sector_year_report", order_by=["sector", "year"])
    return spark.read.parquet(f"{output}/sector_year_report")


def exchange_report_with_text(feed: DataFrame, listings: DataFrame, lines: DataFrame) -> DataFrame:
    """The yearly figures of each exchange over the price feed and the raw text drops together.

    Where both have a bar for a ticker and day, the feed's counts. A ticker
    belongs to the exchange of its listing, or else to that of the last company
    line that names one.
    """
    parsed = materialize(classify_lines(lines).drop("norm", "fields"))
    bars = [
        current_bars(feed, ("close", "volume"), ("close", "volume")).withColumn("from_feed", F.lit(True)),
        current_bars(bars_in_line_order(parsed), columns=("close", "volume")).withColumn("from_feed", F.lit(False)),
    ]
    both = bars[0].drop("received_at").unionByName(bars[1].drop("received_at"))
    merged = latest_per_key(both, ["ticker", "trade_date"], "from_feed", ["close", "volume"])
    named = [
        rows.where("exchange is not null").groupBy("ticker").agg(F.max_by("exchange", "row_order").alias(name))
        for rows, name in ((listings, "listed"), (listings_in_line_order(parsed), "told"))
    ]
    exchanges = named[0].join(named[1], "ticker", "full").select("ticker", F.coalesce("listed", "told").alias("exchange"))
    return exchange_year_report(merged, exchanges)
