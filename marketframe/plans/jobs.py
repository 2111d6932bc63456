"""Command-line jobs: read inputs from given locations, write outputs to given locations.

Each job reads its inputs with the typed readers and never changes or
deletes anything. Each run writes a new ``run-<time>-<id>`` folder under its
output location and returns it; report tables are re-pointed at the newest
run, so a rerun replaces what they show and gives the same rows::

    python -m marketframe.plans.jobs ticker-summary --prices P --output O
    python -m marketframe.plans.jobs sector-year-report --prices P --companies L --output O
    python -m marketframe.plans.jobs similar-companies --prices P --companies L --output O
    python -m marketframe.plans.jobs curate-bars --prices P --output O
    python -m marketframe.plans.jobs clean-companies --companies L --output O [--header]
    python -m marketframe.plans.jobs bar-history --prices P --output O
    python -m marketframe.plans.jobs restatements --prices P --companies L --output O
    python -m marketframe.plans.jobs text-companies --lines D --output O
    python -m marketframe.plans.jobs text-reports --lines D --output O
    python -m marketframe.plans.jobs split-drops --lines D --output O
    python -m marketframe.plans.jobs scaled-dataset --prices P --output O --n-any N [--n-period M]
    python -m marketframe.plans.jobs export-series --prices P --output O
    python -m marketframe.plans.jobs shuffle-rows --prices P --output O [--seed S]

Report tables are external tables over their run folders, written in
report order.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import sampling
from marketframe.operators.bars import bar_consistency_check, curated_bars
from marketframe.operators.cleaning import clean_company_table
from marketframe.operators.history import bar_version_history, sector_report_restatements
from marketframe.operators.similarity import company_month_change, company_vectors, pair_lines, pair_month_detail
from marketframe.operators.similarity import similar_vector_pairs, ticker_month_changes
from marketframe.plans import curation, reports
from marketframe.plans.text_reports import text_market_reports, write_text_companies
from marketframe.schemas import STOCKS
from marketframe.session import build_session
from marketframe.sources.files import (
    feed_in_file_order,
    listings_in_file_order,
    new_run_folder,
    point_table,
    read_prices_csv,
    read_raw_csv,
    read_stocks_csv,
    save_report_table,
    write_csv,
    write_table,
    write_text_report,
)
from marketframe.sources.tables import read_bar_feed, read_listings


def read_prices(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The price feed: CSV where ``path`` ends in .csv, else Parquet."""
    if path.endswith(".csv"):
        return feed_in_file_order(read_prices_csv(spark, path, header))
    return read_bar_feed(spark, path)


def read_companies(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The company listings: CSV where ``path`` ends in .csv, else Parquet. A raw file with a header may name missing values."""
    if header:
        return read_raw_csv(spark, path, schema=STOCKS)
    if path.endswith(".csv"):
        return listings_in_file_order(read_stocks_csv(spark, path))
    return read_listings(spark, path)


def run_ticker_summary(spark: SparkSession, prices: str, output: str, table: str = "ticker_summary") -> str:
    """Per-ticker summary, stored ordered by last date descending, then ticker."""
    run = new_run_folder(output)
    report = reports.ticker_summary(read_prices(spark, prices))
    save_report_table(report, table, run, [F.col("last_date").desc(), F.col("ticker")])
    return run


def run_sector_year_report(
    spark: SparkSession, prices: str, companies: str, output: str, ties: str = "first", table: str = "sector_year_report",
    start: str = "2009-01-01", end: str = "2018-12-31",
) -> str:
    """Sector-year report over a date range, stored ordered by sector and year (and leaders with all ties)."""
    run = new_run_folder(output)
    report = reports.sector_year_report(read_prices(spark, prices), read_companies(spark, companies), start, end, ties)
    order = ["sector", "year"] + (["top_gainer", "top_volume_ticker"] if ties == "all" else [])
    save_report_table(report, table, run, order)
    return run


def run_sector_year_text(
    spark: SparkSession, prices: str, companies: str, output: str, start: str = "2009-01-01", end: str = "2018-12-31"
) -> str:
    """The sector-year report as one tab-separated text file, ordered by sector and year."""
    run = new_run_folder(output)
    report = reports.sector_year_report(read_prices(spark, prices), read_companies(spark, companies), start, end)
    write_text_report(reports.sector_year_report_lines(report), run, ["sector", "year"])
    return run


def run_similar_companies(
    spark: SparkSession, prices: str, companies: str, output: str, year: int = 2017, table: str = "similar_companies",
    threshold: float = 1, min_months: int = 6,
) -> str:
    """Similar pairs of a year, one row per pair and month, plus readable lines under the run's ``lines``."""
    run = new_run_folder(output)
    feed, listings = read_prices(spark, prices), read_companies(spark, companies)
    monthly = company_month_change(ticker_month_changes(feed, year), clean_company_table(listings))
    pairs = similar_vector_pairs(company_vectors(monthly), threshold, min_months)
    detail = pair_month_detail(pairs).drop("year")
    save_report_table(detail, table, f"{run}/months", ["pair_label", "month"])
    write_text_report(pair_lines(pairs), f"{run}/lines", ["name_a", "name_b"], single_file=False)
    return run


def run_curate_bars(spark: SparkSession, prices: str, output: str, table: str = "curated_bars") -> str:
    """Curated bar table (partitioned by trade year), its quarantine and the consistency flags."""
    run = new_run_folder(output)
    feed = read_prices(spark, prices)
    curation.load_curated_bars(feed, f"{run}/bars", f"{run}/quarantine")
    write_table(bar_consistency_check(feed), f"{run}/flagged")
    point_table(spark, table, f"{run}/bars")
    return run


def run_clean_companies(spark: SparkSession, companies: str, output: str, header: bool = False) -> str:
    """Cleaned company table as headerless CSV, from the listings or from a raw file with a ``header``."""
    run = new_run_folder(output)
    write_csv(clean_company_table(read_companies(spark, companies, header)), run, header=False)
    return run


def run_bar_history(spark: SparkSession, prices: str, output: str, table: str = "bar_versions") -> str:
    """Every version of every daily bar, with the time span in which it was current."""
    run = new_run_folder(output)
    save_report_table(bar_version_history(read_prices(spark, prices)), table, run)
    return run


def run_restatements(
    spark: SparkSession, prices: str, companies: str, output: str, table: str = "sector_report_restatements",
    start: str = "2009-01-01", end: str = "2018-12-31",
) -> str:
    """The sector-year report as first published beside the current one, stored ordered by sector and year."""
    run = new_run_folder(output)
    cleaned = clean_company_table(read_companies(spark, companies))
    save_report_table(sector_report_restatements(read_prices(spark, prices), cleaned, start, end), table, run, ["sector", "year"])
    return run


def run_text_companies(spark: SparkSession, lines: str, output: str) -> str:
    """The cleaned company table of raw text drops as headerless CSV."""
    run = new_run_folder(output)
    write_text_companies(spark, lines, run)
    return run


def run_text_reports(
    spark: SparkSession, lines: str, output: str, start: str = "2009-01-01", end: str = "2018-12-31", year: int = 2017
) -> str:
    """All market reports straight from raw text drops, each in its own folder of the run."""
    run = new_run_folder(output)
    text_market_reports(spark, lines, run, start, end, year)
    return run


def run_split_drops(spark: SparkSession, lines: str, output: str) -> str:
    """Typed bars, company rows and rejected lines of the raw text drops."""
    run = new_run_folder(output)
    curation.split_feed_drops(spark, lines, f"{run}/prices", f"{run}/companies", f"{run}/quarantine")
    return run


def run_scaled_dataset(
    spark: SparkSession, prices: str, output: str, n_any: int, n_period: int | None = None,
    start: str = "2009-01-01", end: str = "2018-12-31", seed: int = 0,
) -> str:
    """A shuffled, seeded input of a chosen size as headerless CSV in shuffled order."""
    run = new_run_folder(output)
    feed = read_prices(spark, prices)
    out = sampling.build_scaled_dataset(feed, n_any, (start, end), n_period, seed)
    ordered = out.repartitionByRange("position").sortWithinPartitions("position").drop("position")
    write_csv(ordered, run, header=False)
    return run


def run_export_series(spark: SparkSession, prices: str, output: str) -> str:
    """Each ticker's curated daily series as CSV files ordered by ticker, then date."""
    run = new_run_folder(output)
    curation.export_sorted_series(curated_bars(read_prices(spark, prices)), run)
    return run


def run_shuffle_rows(spark: SparkSession, prices: str, output: str, seed: int = 0) -> str:
    """The feed in a seeded random order, written as Parquet in position order."""
    run = new_run_folder(output)
    shuffled = sampling.shuffle_rows(read_prices(spark, prices), seed)
    shuffled.repartitionByRange("position").sortWithinPartitions("position").write.parquet(run)
    return run


def main(argv: list[str] | None = None) -> None:
    """Run the job named by the first argument and print the run folder it wrote."""
    parser = argparse.ArgumentParser(prog="marketframe")
    parser.add_argument("job")
    parser.add_argument("--prices")
    parser.add_argument("--companies")
    parser.add_argument("--lines")
    parser.add_argument("--output", required=True)
    parser.add_argument("--header", action="store_true", help="the company file is a raw CSV file with a header line")
    parser.add_argument("--ties", default="first")
    parser.add_argument("--year", type=int, default=2017)
    parser.add_argument("--threshold", default="1", help="largest gap in points between similar companies")
    parser.add_argument("--min-months", type=int, default=6)
    parser.add_argument("--start", default="2009-01-01", help="first day of the sector report or favoured period")
    parser.add_argument("--end", default="2018-12-31", help="last day of the sector report or favoured period")
    parser.add_argument("--n-any", type=int, default=0)
    parser.add_argument("--n-period", type=int)
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session sets none")
    a = parser.parse_args(argv)
    spark = build_session(f"marketframe-{a.job}")
    if a.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", a.checkpoint_dir)
    jobs = {
        "ticker-summary": lambda: run_ticker_summary(spark, a.prices, a.output),
        "sector-year-report": lambda: run_sector_year_report(spark, a.prices, a.companies, a.output, a.ties, start=a.start, end=a.end),
        "sector-year-text": lambda: run_sector_year_text(spark, a.prices, a.companies, a.output, a.start, a.end),
        "similar-companies": lambda: run_similar_companies(spark, a.prices, a.companies, a.output, a.year, threshold=a.threshold, min_months=a.min_months),
        "curate-bars": lambda: run_curate_bars(spark, a.prices, a.output),
        "clean-companies": lambda: run_clean_companies(spark, a.companies, a.output, a.header),
        "bar-history": lambda: run_bar_history(spark, a.prices, a.output),
        "restatements": lambda: run_restatements(spark, a.prices, a.companies, a.output, start=a.start, end=a.end),
        "text-companies": lambda: run_text_companies(spark, a.lines, a.output),
        "text-reports": lambda: run_text_reports(spark, a.lines, a.output, a.start, a.end, a.year),
        "split-drops": lambda: run_split_drops(spark, a.lines, a.output),
        "export-series": lambda: run_export_series(spark, a.prices, a.output),
        "shuffle-rows": lambda: run_shuffle_rows(spark, a.prices, a.output, a.seed),
        "scaled-dataset": lambda: run_scaled_dataset(spark, a.prices, a.output, a.n_any, a.n_period, a.start, a.end, a.seed),
    }
    print(jobs[a.job]())


if __name__ == "__main__":
    main()
