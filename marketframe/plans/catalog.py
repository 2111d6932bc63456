"""Every query of the library as a function of (session, folder).

The folder holds ``bar_feed.parquet``, ``listings.parquet`` and
``feed_lines.parquet``. Each function reads what it needs with the typed
readers and returns the result DataFrame; parameters keep their documented
defaults. Jobs that write outputs use scratch folders under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import cleaning as C
from marketframe.operators import events as E
from marketframe.operators import history as H
from marketframe.operators import periods as P
from marketframe.operators import returns as R
from marketframe.operators import sampling as S
from marketframe.operators import sectors as X
from marketframe.operators import similarity as M
from marketframe.operators import streaks as W
from marketframe.operators import studies as D
from marketframe.plans import curation, reports, text_reports
from marketframe.schemas import BAR_COLUMNS, LISTING_COLUMNS
from marketframe.session import scratch_path
from marketframe.sources import feed_text
from marketframe.sources.files import drop_malformed, write_table
from marketframe.sources.tables import read_bar_feed, read_feed_lines, read_listings, table_path
from marketframe.streaming import maintained as ST

SIMILARITY_YEAR = 2017


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of a query, by query name, from the ``sql`` folder beside this module.

    The SQL reads views named after the tables (``bar_feed``, ``listings``,
    ``feed_lines``); tests compare each query with it.
    """
    folder = resources.files("marketframe.plans").joinpath("sql")
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_bar_feed(spark, table_path(folder, "bar_feed"))


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_listings(spark, table_path(folder, "listings"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_lines(spark, table_path(folder, "feed_lines"))


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_company_table(_listings(spark, folder))


# Company-table profiling and cleaning


def listing_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every listing column."""
    return B.null_profile(_listings(spark, folder), LISTING_COLUMNS)


def bar_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every feed column over all records, repeats included."""
    return B.null_profile(_feed(spark, folder), BAR_COLUMNS)


def listing_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per company name as stored: how many of its rows carry ticker, exchange, sector and industry."""
    return C.listing_non_null_counts(_listings(spark, folder))


def partial_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with a sector on some but not all of their listing rows."""
    return C.partial_companies(_listings(spark, folder))


def partial_company_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row of a partially filled company, unchanged."""
    return C.rows_of_partial_companies(_listings(spark, folder))


def impute_company_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """All listing rows after copying a partial company's last complete row's sector and industry onto its rows."""
    return C.impute_from_group(_listings(spark, folder))


def drop_incomplete_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with every column filled, without repair."""
    return C.drop_incomplete(_listings(spark, folder))


def lookup_company(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Listings of ``name``; by default the name on the first row of the file."""
    listings = _listings(spark, folder)
    if name is None:
        first = listings.orderBy("row_order").select("name").limit(1).collect()
        if not first:
            return listings.limit(0)
        name = first[0]["name"]
    return C.lookup_company(listings, name)


def clean_company_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned company table: repaired, complete rows with commas stripped from names."""
    return C.clean_company_table(_listings(spark, folder))


def conflicting_company_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose rows name more than one sector, with the sorted sectors."""
    return C.conflicting_company_sectors(_listings(spark, folder))


def unlisted_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Feed tickers without a listing: record count and trade-date span."""
    return B.unlisted_tickers(_feed(spark, folder), _listings(spark, folder))


# Feed curation


def filter_date_range(spark: SparkSession, folder: str, start: str = "2009-01-01", end: str = "2018-12-31") -> DataFrame:
    """Feed records of an inclusive trade-date range (2009 to 2018 by default), repeats kept."""
    return B.filter_date_range(_feed(spark, folder), start, end)


def load_curated_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the feed into a new scratch folder (quarantine plus trade-year partitions) and read the curated table back."""
    out = scratch_path(spark, "curated-bars")
    return curation.load_curated_bars(_feed(spark, folder), f"{out}/bars", f"{out}/quarantine")


def export_sorted_series(spark: SparkSession, folder: str) -> DataFrame:
    """Export curated daily series as CSV ordered by ticker and date, and read the files back."""
    out = scratch_path(spark, "sorted-series")
    curation.export_sorted_series(B.curated_bars(_feed(spark, folder)), out)
    schema = "ticker string, trade_date date, open decimal(18,5), close decimal(18,5), low decimal(18,5), high decimal(18,5), volume bigint"
    return spark.read.schema(schema).csv(out)


def bar_upsert_merge(spark: SparkSession, folder: str, batch_days: int = 1826) -> DataFrame:
    """Apply the feed as keyed upserts in arrival batches into a new table and return the current table."""
    out = scratch_path(spark, "bar-upsert")
    return curation.bar_upsert_merge(spark, _feed(spark, folder), f"{out}/table", f"{out}/quarantine", batch_days)


def malformed_bar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records missing a value a report needs (trade date, open, close, low, high or volume)."""
    return B.malformed_bar_rows(_feed(spark, folder))


def duplicate_bar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days delivered more than once: records, distinct versions and arrival span."""
    return B.duplicate_bar_keys(_feed(spark, folder))


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The last-arrived record per ticker and day, values as delivered."""
    return B.dedup_bars(_feed(spark, folder))


def bar_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed record and broken price or volume rule."""
    return B.bar_consistency_check(_feed(spark, folder))


# Raw text drops


def split_feed_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars parsed from the valid price lines of the raw drops."""
    return feed_text.price_rows(feed_text.classify_lines(_lines(spark, folder)))


def split_feed_company_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows parsed from the valid company lines of the raw drops."""
    return feed_text.company_rows(feed_text.classify_lines(_lines(spark, folder)))


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw drop lines that are neither valid price nor company lines, with the reason."""
    return feed_text.rejected_lines(feed_text.classify_lines(_lines(spark, folder)))


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file: lines, price rows, company rows and rejects."""
    return feed_text.feed_file_profile(_lines(spark, folder))


def infer_text_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file and price column: the type its values have, and how many have each."""
    return feed_text.infer_column_types(_lines(spark, folder))


def text_company_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned company table of the raw drops, written as CSV and read back."""
    out = scratch_path(spark, "text-companies")
    return text_reports.write_text_companies(spark, table_path(folder, "feed_lines"), out)


def text_market_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All market reports straight from the raw drops; returns the 2009-2018 sector-year report."""
    return text_reports.text_market_reports(spark, table_path(folder, "feed_lines"), scratch_path(spark, "text-reports"))


# Versions, periods and studies


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each ticker's daily bar with the time span in which it was current."""
    return H.bar_version_history(_feed(spark, folder))


def sector_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the sector-year report as published at its year's end beside the current one."""
    return H.sector_report_restatements(_feed(spark, folder), _companies(spark, folder))


def resample_bars(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    """Weekly bars (or monthly, quarterly, yearly ones) per ticker."""
    return P.resample_bars(B.curated_bars(_feed(spark, folder)), period).select(
        "ticker", "period_start", "open", "high", "low", "close", "volume", "n_days"
    )


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: stretches of market days without a complete bar."""
    return P.trading_gaps(B.complete_records(_feed(spark, folder)).select("ticker", "trade_date").distinct())


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and momentum group: the mean past change and that of the following month."""
    return D.momentum_backtest(B.current_bars(_feed(spark, folder), ("close",), ("close",)))


def ticker_sector_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and year: beta and correlation of its daily changes with its sector's."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    return D.ticker_sector_beta(bars, _companies(spark, folder))


def _positive_closes(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Current bars among the records with a close above 0 and the other named values."""
    return B.current_bars(_feed(spark, folder).where("close > 0"), ("close", *more), ("close", *more))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Isolated price spikes, written to a quarantine table and read back."""
    out = scratch_path(spark, "price-spikes")
    write_table(E.price_spikes(B.current_bars(_feed(spark, folder), ("close",), ("close",))), out)
    return spark.read.parquet(out)


def volume_spike_study(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector: mean excess change from five trading days before to five after a day of heavy trading."""
    return E.volume_spike_study(_positive_closes(spark, folder, "volume"), _companies(spark, folder))


def suggest_missing_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading ticker that the cleaned company table lacks: the sector it follows most closely."""
    return E.suggest_missing_sectors(_positive_closes(spark, folder), _companies(spark, folder))


def sector_chained_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and trading day: a price index that tickers entering or leaving do not move."""
    return D.sector_chained_index(_positive_closes(spark, folder), _companies(spark, folder))


def exchange_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per exchange and year, over feed and text drops: tickers, arrivals and departures, volume and median change."""
    return text_reports.exchange_report_with_text(_feed(spark, folder), _listings(spark, folder), _lines(spark, folder))


# Per-ticker returns and streaks


def ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: first and last day, change, extreme prices and longest rising run with its year."""
    return reports.ticker_summary(_feed(spark, folder))


def ticker_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: first and last trading day, highest high and lowest low."""
    bars = B.current_bars(_feed(spark, folder), ("low", "high"), ("low", "high"))
    return R.ticker_extremes(bars)


def endpoint_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: the close on its first and on its last trading day."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    return R.endpoint_closes(bars).select("ticker", "first_date", "first_close", "last_date", "last_close")


def ticker_total_return(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: percentage change from first to last close."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    return R.period_return(bars, "all").select("ticker", "change_pct")


def ticker_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and year: first and last day and the change between their closes."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    return R.period_return(bars, "year").select("ticker", F.col("year").cast("int"), "first_date", "last_date", "change_pct")


def ticker_month_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and month: change from the month's first to its last close."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    r = R.period_return(bars, "month")
    return r.select("ticker", F.col("year").cast("int"), F.col("month").cast("int"), "change_pct")


def ticker_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: the largest fall of the close from a running peak, with peak and trough days."""
    bars = B.current_bars(_feed(spark, folder), ("close",), ("close",))
    return R.ticker_max_drawdown(bars)


def ticker_year_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and year: total volume and number of bars."""
    bars = B.current_bars(_feed(spark, folder), ("volume",), ("volume",))
    return R.ticker_year_volume(bars).select("ticker", F.col("year").cast("int"), "total_volume", "n_days")


def _direction_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.current_bars(_feed(spark, folder), ("open", "close"), ("open", "close"))


def daily_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Per current bar: 1, 0 or -1 as the close is above, equal to or below the same day's open."""
    return W.with_direction(_direction_bars(spark, folder)).select("ticker", "trade_date", "direction")


def direction_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of equal direction on consecutive calendar days per ticker."""
    return W.direction_runs(_direction_bars(spark, folder)).select("ticker", "direction", "start_date", "end_date", "days")


def longest_up_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: longest rising run and the year it ended."""
    return W.longest_up_streak(_direction_bars(spark, folder))


def ticker_year_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and year: longest rising run ending that year."""
    return W.ticker_year_streaks(_direction_bars(spark, folder)).select("ticker", F.col("year").cast("int"), "streak_days")


# Sector reports


def _sector_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.current_bars(_feed(spark, folder), ("close",), ("close",))


def _closed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records with a trade date and a close, repeats kept."""
    return drop_malformed(_feed(spark, folder), ["trade_date", "close"])


def sector_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year in 2009-2018: change, top gainer and top volume ticker."""
    return reports.sector_year_report(_feed(spark, folder), _listings(spark, folder))


def sector_year_report_all_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The sector-year report with every tied gainer and volume leader combination."""
    return reports.sector_year_report(_feed(spark, folder), _listings(spark, folder), ties="all")


def sector_year_report_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """The sector-year report over every year of the feed."""
    return reports.sector_year_report(_feed(spark, folder), _listings(spark, folder), None, None)


def sector_year_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The sector-year report as tab-separated lines."""
    report = reports.sector_year_report(_feed(spark, folder), _listings(spark, folder))
    return reports.sector_year_report_lines(report)


def sector_daily_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and day: the sum of closes and the number of bars summed."""
    return X.sector_daily_quote(_sector_bars(spark, folder), _companies(spark, folder))


def sector_rolling_change(spark: SparkSession, folder: str, days: int = 20) -> DataFrame:
    """Per sector and day: change of the quote over the previous 20 trading days."""
    quotes = X.sector_daily_quote(_sector_bars(spark, folder), _companies(spark, folder))
    return X.sector_rolling_change(quotes, days)


def sector_year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: first and last day with any bar."""
    return X.sector_year_bounds(_closed_records(spark, folder), _companies(spark, folder))


def sector_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: change of the quote from its first to its last trading day."""
    quotes = X.sector_daily_quote(_sector_bars(spark, folder), _companies(spark, folder))
    return X.sector_period_change(quotes, "year").select(
        "sector", F.col("year").cast("int"), "first_quote", "last_quote", "change_pct"
    )


def sector_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and month: change of the quote from its first to its last trading day."""
    quotes = X.sector_daily_quote(_sector_bars(spark, folder), _companies(spark, folder))
    return X.sector_period_change(quotes, "month").select(
        "sector", F.col("year").cast("int"), F.col("month").cast("int"), "first_quote", "last_quote", "change_pct"
    )


def _ticker_years(spark: SparkSession, folder: str, required=("close", "volume")) -> DataFrame:
    bars = B.current_bars(_feed(spark, folder), required, ("close", "volume"))
    return X.sector_ticker_years(bars, _companies(spark, folder))


def sector_top_gainer(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: the ticker with the largest yearly change."""
    return X.sector_top_gainer(_ticker_years(spark, folder)).select(
        "sector", F.col("year").cast("int"), "top_gainer", "top_gain_pct"
    )


def sector_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: the ticker with the largest total volume."""
    return X.sector_top_volume(_ticker_years(spark, folder)).select(
        "sector", F.col("year").cast("int"), "top_volume_ticker", "top_volume"
    )


def sector_year_leaders_all_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: every ticker tied for the largest change or volume."""
    return X.sector_year_leaders_all_ties(_ticker_years(spark, folder)).select(
        "sector", F.col("year").cast("int"), "leader_kind", "ticker", "value"
    )


def sector_year_top_gainers_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per sector and year: the k largest yearly changes, ranked."""
    return X.sector_year_top_gainers_k(_ticker_years(spark, folder, ("close",)), k).select(
        "sector", F.col("year").cast("int"), "rank", "ticker", "change_pct"
    )


def daily_sector_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and day: tickers that rose, stayed flat or fell against their open."""
    return X.daily_sector_breadth(_direction_bars(spark, folder), _companies(spark, folder))


def approx_sector_year_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: an estimate of distinct tickers trading."""
    return X.approx_sector_year_distinct_tickers(_closed_records(spark, folder), _companies(spark, folder)).select(
        "sector", F.col("year").cast("int"), "n_tickers_approx"
    )


def approx_sector_year_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: approximate quartiles of tickers' yearly changes."""
    return X.approx_sector_year_change_quantiles(_ticker_years(spark, folder, ("close",))).select(
        "sector", F.col("year").cast("int"), "q25", "q50", "q75", "n"
    )


# Similar companies


def _monthly(spark: SparkSession, folder: str, year: int | None = SIMILARITY_YEAR) -> DataFrame:
    return M.company_month_change(M.ticker_month_changes(_feed(spark, folder), year), _companies(spark, folder))


def _pairs(spark: SparkSession, folder: str, year: int | None = SIMILARITY_YEAR) -> DataFrame:
    return M.similar_vector_pairs(M.company_vectors(_monthly(spark, folder, year)))


def company_month_change(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Per company and month of a year: mean of its tickers' monthly changes."""
    return _monthly(spark, folder, year).select("name", F.col("month").cast("int"), "change_pct", "n_tickers")


def month_coverage(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Per company: months of a year with a change, counted and listed."""
    return M.month_coverage(M.company_vectors(_monthly(spark, folder, year))).select("name", "n_months", "months")


def company_month_vectors(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Per company: its twelve monthly changes of a year with gaps."""
    return M.company_vectors(_monthly(spark, folder, year)).select("name", "changes", "n_months")


def month_pair_gaps(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Company pairs within one point in a month, for equal and sufficient month counts."""
    return M.month_pair_gaps(_monthly(spark, folder, year)).select(
        "name_a", "name_b", F.col("month").cast("int"), "gap", "n_months"
    )


def fully_matched_pairs(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Company pairs within one point in every one of their months."""
    return _pairs(spark, folder, year).select("name_a", "name_b", "n_months")


def similar_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Similar company pairs of 2017, one row per pair and month."""
    return M.pair_month_detail(_pairs(spark, folder)).select(
        "pair_label", "month", "name_a", "change_a", "name_b", "change_b"
    )


def similar_company_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Similar company pairs of 2017 with both twelve-month vectors."""
    return _pairs(spark, folder).select("name_a", "changes_a", "name_b", "changes_b")


def similar_company_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Similar company pairs of 2017 as readable text lines."""
    return M.pair_lines(_pairs(spark, folder)).select("name_a", "name_b", "line")


def similar_companies_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Similar company pairs for every year of the feed, with shared month counts."""
    return _pairs(spark, folder, None).select(F.col("year").cast("int"), "name_a", "name_b", "n_months")


def similar_pairs_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each similar pair of a year followed through the next year."""
    return M.similar_pairs_next_year(M.company_vectors(_monthly(spark, folder, None)))


def similar_neighbours(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Per company: its similar companies of a year, sorted."""
    return M.similar_neighbours(_pairs(spark, folder, year)).select("name", "neighbours", "n")


def similar_company_clusters(spark: SparkSession, folder: str, year: int = SIMILARITY_YEAR) -> DataFrame:
    """Per company: the smallest name in its component of the 2017 similarity graph."""
    return M.similar_company_clusters(_pairs(spark, folder, year)).select("name", "cluster", "cluster_size")


def company_return_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """KMeans clusters of companies by their 2017 monthly change vectors."""
    return M.company_return_clusters(M.company_vectors(_monthly(spark, folder)), k).select("name", "cluster", "n_months")


# Sampling


def sample_exact(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """An exact-size seeded sample of feed records, nested across sizes."""
    return S.sample_exact(_feed(spark, folder), n, seed)


def shuffle_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Feed records with their position in a seeded random order."""
    return S.shuffle_rows(_feed(spark, folder), seed).select(*BAR_COLUMNS, "position")


def build_scaled_dataset(
    spark: SparkSession,
    folder: str,
    n_period: int = 2000,
    n_any: int = 500,
    seed: int = 0,
    start: str = "2009-01-01",
    end: str = "2018-12-31",
) -> DataFrame:
    """A seeded sample from a favoured period plus one from the whole feed, in shuffled order."""
    shuffled = S.build_scaled_dataset(_feed(spark, folder), n_any, (start, end), n_period, seed)
    return shuffled.orderBy("position").select(*BAR_COLUMNS)


# Streaming


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ST.read_feed_stream(spark, folder, "bar_feed.parquet")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upsert stream over the feed to completion and return the curated table it keeps."""
    root = scratch_path(spark, "stream-upsert")
    _drain(ST.stream_bar_upsert(_feed_stream(spark, folder), root))
    return ST.read_upserted_bars(spark, root)


def stream_ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the maintained ticker-summary stream to completion and return its table."""
    root = scratch_path(spark, "stream-summary")
    _drain(ST.stream_ticker_summary(_feed_stream(spark, folder), root))
    return ST.read_results(spark, f"{root}/result", ["ticker"]).select(*reports.TICKER_SUMMARY_COLUMNS)


def stream_sector_daily_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Run the maintained sector-quote stream to completion and return its table."""
    root = scratch_path(spark, "stream-quote")
    stream = _feed_stream(spark, folder)
    _drain(ST.stream_sector_daily_quote(stream, _companies(spark, folder), root))
    return ST.read_results(spark, f"{root}/result", ["sector", "trade_date"]).select(
        "sector", "trade_date", "quote", "n_tickers"
    )


def stream_sector_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the maintained sector-year report stream to completion and return its table."""
    root = scratch_path(spark, "stream-sector-year")
    stream = _feed_stream(spark, folder)
    _drain(ST.stream_sector_year_report(stream, _listings(spark, folder), root))
    return ST.read_results(spark, f"{root}/result", ["sector", "year"]).select(*reports.SECTOR_YEAR_COLUMNS)


def stream_arrival_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Run the arrival-lag stream to completion and return the counts per lag."""
    root = scratch_path(spark, "stream-lag")
    _drain(ST.stream_arrival_lag_histogram(_feed_stream(spark, folder), root))
    return ST.read_results(spark, f"{root}/result", ["lag_days"]).select("lag_days", "records")


def stream_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the line-validation stream to completion and return the quarantined lines."""
    root = scratch_path(spark, "stream-lines")
    _drain(ST.stream_feed_quarantine(ST.read_lines_stream(spark, folder, "feed_lines.parquet"), root))
    return curation.read_appended(spark, f"{root}/quarantine").select("file_name", "line_no", "reason", "line")
