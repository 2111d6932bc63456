"""Sector-year report and company cleaning on hand-made tables."""

from __future__ import annotations

from marketframe.operators import cleaning
from marketframe.operators.bars import null_profile
from marketframe.plans.reports import sector_year_report
from tests.helpers import bars, dec, listings, tuples

# (ticker, date, close, volume)
SECTOR_BARS = [
    ("A", "2008-12-31", 1, 9),
    ("A", "2017-01-03", 10, 100),
    ("A", "2017-12-29", 15, 100),
    ("A", "2019-01-01", 99, 9),
    ("B", "2017-06-01", 20, 500),
    ("B", "2017-12-29", 40, 500),
    ("C", "2017-01-03", 30, 2_000_000_000),
    ("C", "2017-03-01", 15, 1_000_000_000),
    ("D", "2018-01-02", 10, 0),
    ("D", "2018-12-31", 9, 0),
    ("E", "2018-01-02", 20, 0),
    ("E", "2018-12-31", 18, 0),
    ("Z", "2017-01-03", 7, 7),
]
COMPANIES = [
    (1, "A", "NYSE", "Alpha", "Tech", "Chips"),
    (2, "B", "NYSE", "Beta", "Tech", "Chips"),
    (3, "C", "NYSE", "Gamma", "Tech", "Chips"),
    (4, "D", "NYSE", "Delta", "Energy", "Oil"),
    (5, "E", "NYSE", "Epsilon", "Energy", "Oil"),
]


def sector_inputs(spark):
    rows = [dict(ticker=t, trade_date=dd, open=c, close=c, low=c, high=c, volume=v) for t, dd, c, v in SECTOR_BARS]
    return bars(spark, rows), listings(spark, COMPANIES)


def test_sector_change_uses_the_sector_first_and_last_day(spark):
    feed, lst = sector_inputs(spark)
    got = tuples(sector_year_report(feed, lst), ["sector", "year"])
    assert got == [
        ("Energy", 2018, dec(-10), "D", dec(-10), "D", 0),
        ("Tech", 2017, dec("37.5"), "B", dec(100), "C", 3_000_000_000),
    ]


def test_all_ties_gives_every_combination(spark):
    feed, lst = sector_inputs(spark)
    got = tuples(sector_year_report(feed, lst, ties="all"), ["sector", "year", "top_gainer", "top_volume_ticker"])
    energy = [r for r in got if r[0] == "Energy"]
    assert [(r[3], r[5]) for r in energy] == [("D", "D"), ("D", "E"), ("E", "D"), ("E", "E")]


def test_full_history_keeps_years_outside_the_range(spark):
    feed, lst = sector_inputs(spark)
    years = {(s, y) for s, y, *_ in tuples(sector_year_report(feed, lst, None, None))}
    assert ("Tech", 2008) in years and ("Tech", 2019) in years


# Made-up company file rows for the cleaning rules.
RAW_COMPANIES = [
    (1, "A1", "NYSE", "Acme, Inc.", "Tech", "Chips"),
    (2, "A2", "NYSE", "Acme, Inc.", "Energy", "Oil"),
    (3, "A3", "NYSE", "Acme, Inc.", None, None),
    (4, "B1", "NYSE", "Bolt", None, None),
    (5, "C1", "NYSE", "Core", "Tech", "Chips"),
    (6, "C2", "NYSE", "Core", "Tech", None),
    (7, "D1", "NYSE", "Duo", "Tech", "Chips"),
    (8, "D2", "NYSE", "Duo", "Energy", "Oil"),
    (9, "E1", "NYSE", "Echo", "Tech", None),
    (10, "E2", "NYSE", "Echo", None, None),
]


def test_clean_company_table(spark):
    got = tuples(cleaning.clean_company_table(listings(spark, RAW_COMPANIES)), ["ticker"])
    assert got == [
        ("A1", "NYSE", "Acme Inc.", "Energy", "Oil"),
        ("A2", "NYSE", "Acme Inc.", "Energy", "Oil"),
        ("A3", "NYSE", "Acme Inc.", "Energy", "Oil"),
        ("C1", "NYSE", "Core", "Tech", "Chips"),
        ("D1", "NYSE", "Duo", "Tech", "Chips"),
        ("D2", "NYSE", "Duo", "Energy", "Oil"),
    ]


def test_profiles_of_the_company_file(spark):
    lst = listings(spark, RAW_COMPANIES)
    nulls = dict(tuples(null_profile(lst)))
    assert nulls["sector"] == 3 and nulls["industry"] == 5
    assert sorted(r[0] for r in tuples(cleaning.partial_companies(lst))) == ["Acme, Inc.", "Echo"]
    conflicts = tuples(cleaning.conflicting_company_sectors(lst), ["name"])
    assert conflicts == [("Acme, Inc.", 2, ["Energy", "Tech"]), ("Duo", 2, ["Energy", "Tech"])]
    imputed = dict((r[0], r[3]) for r in tuples(cleaning.impute_from_group(lst)))
    assert imputed["A1"] == "Energy" and imputed["E2"] is None and imputed["B1"] is None
