"""Company-table profiling and repair.

A company is a group of listing rows with the same name, exactly as stored.
The raw file leaves sector and industry empty on some listings of a company
(typically share classes and warrants); cleaning copies them from the
company's last complete listing row, drops what is still incomplete and
strips commas from names so the table can be written as plain CSV.

Per-company statistics are aggregates (combined map-side), joined back to
the rows by name. A company with a huge number of listings is then one hot
key of a join, which adaptive execution splits, rather than one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import all_not_null, strip_commas
from marketframe.schemas import COMPANY_COLUMNS, LISTING_COLUMNS


def named() -> F.Column:
    """Rows that belong to a company (a null name belongs to none)."""
    return F.col("name").isNotNull()


def listing_non_null_counts(listings: DataFrame) -> DataFrame:
    """Per company name: how many of its rows carry ticker, exchange, sector and industry."""
    return (
        listings.where(named())
        .groupBy("name")
        .agg(*[F.count(c).alias(f"n_{c}") for c in ("ticker", "exchange", "sector", "industry")])
    )


def company_sector_stats(listings: DataFrame) -> DataFrame:
    """Per company: row count, rows with a sector, and the sector and industry of its donor row.

    The donor is the complete row (no null among the five company columns)
    with the highest ``row_order``.
    """
    complete = all_not_null(COMPANY_COLUMNS)
    donor_order = F.when(complete, F.col("row_order"))
    return (
        listings.where(named())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_ticker"),
            F.count("sector").alias("n_sector"),
            F.max_by(F.when(complete, F.col("sector")), donor_order).alias("donor_sector"),
            F.max_by(F.when(complete, F.col("industry")), donor_order).alias("donor_industry"),
            F.max(donor_order).alias("donor_row_order"),
        )
    )


def is_partial() -> F.Column:
    """A company is partial when some, but not all, of its rows give a sector."""
    return (F.col("n_sector") > 0) & (F.col("n_sector") < F.col("n_ticker"))


def partial_companies(listings: DataFrame) -> DataFrame:
    """Companies with a sector on some of their listing rows but not on all."""
    return (
        listings.where(named())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_ticker"), F.count("sector").alias("n_sector"))
        .where(is_partial())
    )


def rows_of_partial_companies(listings: DataFrame) -> DataFrame:
    """Every listing row of a partially filled company, unchanged (a semi-join on name)."""
    return listings.join(partial_companies(listings).select("name"), "name", "left_semi").select(*LISTING_COLUMNS)


def impute_from_group(listings: DataFrame) -> DataFrame:
    """Copy sector and industry from a partial company's donor row onto all its rows.

    The donor's values overwrite existing ones; a partial company without a
    donor, and every other company, is left unchanged. Nothing is dropped.
    """
    fixes = (
        company_sector_stats(listings)
        .where(is_partial() & F.col("donor_row_order").isNotNull())
        .select("name", "donor_sector", "donor_industry")
    )
    joined = listings.join(fixes, "name", "left")
    return joined.select(
        "ticker",
        "exchange",
        "name",
        F.coalesce("donor_sector", "sector").alias("sector"),
        F.when(F.col("donor_sector").isNotNull(), F.col("donor_industry")).otherwise(F.col("industry")).alias("industry"),
        "row_order",
    )


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (all columns by default); empty strings are values."""
    return df.where(all_not_null(columns if columns is not None else df.columns))


def clean_company_table(listings: DataFrame) -> DataFrame:
    """The cleaned company table: repaired, complete rows, commas stripped from names, no ``row_order``."""
    repaired = impute_from_group(listings)
    return drop_incomplete(repaired, COMPANY_COLUMNS).select(
        "ticker", "exchange", strip_commas("name").alias("name"), "sector", "industry"
    )


def clean_repeated_listings(listings: DataFrame) -> DataFrame:
    """The cleaned company table of listings that name tickers repeatedly: the last row left of each ticker stays.

    All rows take part in the repair, repeats included. ``row_order`` may be
    of any orderable type.
    """
    complete = drop_incomplete(impute_from_group(listings), COMPANY_COLUMNS)
    last = complete.groupBy("ticker").agg(
        *[F.max_by(c, "row_order").alias(c) for c in ("exchange", "name", "sector", "industry")]
    )
    return last.withColumn("name", strip_commas("name")).select(*COMPANY_COLUMNS)


def lookup_company(listings: DataFrame, name: str) -> DataFrame:
    """Every listing whose name equals ``name`` exactly."""
    return listings.where(F.col("name") == F.lit(name))


def conflicting_company_sectors(listings: DataFrame) -> DataFrame:
    """Companies naming more than one distinct sector across their rows, with the sorted sectors."""
    return (
        listings.where(named() & F.col("sector").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("sector")).alias("sectors"))
        .select("name", F.size("sectors").cast("bigint").alias("n_sectors"), "sectors")
        .where(F.col("n_sectors") >= 2)
    )
