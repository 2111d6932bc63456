"""Reports straight from raw text drops, on small drops with hand-made results."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from marketframe.plans.text_reports import text_market_reports, write_text_companies
from marketframe.schemas import FEED_LINES
from tests.helpers import d

# Made-up drops: the second file corrects prices and companies of the first.
DROPS = {
    "b.csv": ["A,1,12,1,1,12,5,2017-12-29", 'A,AMEX,"Alpha, Inc.",Energy,Oil', "NA,AMEX,N/A Corp,Tech,Web", "D,AMEX,,Tech,Web"],
    "a.csv": [
        "ticker,open,close,adj_close,low,high,volume,date",
        "A,1,10,1,1,10,5,2017-01-03",
        "A,1,99,1,1,99,5,2017-12-29",
        "B,9,20,x,9,20,7,2017-01-03",
        "B,9,20,x,9,20,7,2017-01-03",
        "NA,2,3,3,2,3,1,2018-06-01",
        "B,9,20,x,9,20,7.0,2017-01-04",
        'A,AMEX,"Alpha, Inc.",Old,Old',
        'B,AMEX,"Alpha, Inc.",NA,null',
        "C,AMEX,Lonely,NaN,Oil",
    ],
}


def drops(spark) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "lines")
    rows = [(name, i, line) for name, lines in DROPS.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, FEED_LINES).repartition(4).write.parquet(path)
    return path


COMPANIES = [
    ("A", "AMEX", "Alpha Inc.", "Energy", "Oil"),
    ("B", "AMEX", "Alpha Inc.", "Energy", "Oil"),
    ("NA", "AMEX", "N/A Corp", "Tech", "Web"),
]


def test_companies_are_repaired_in_line_order(spark):
    got = write_text_companies(spark, drops(spark), os.path.join(tempfile.mkdtemp(prefix="run-"), "out"))
    assert sorted(map(tuple, got.collect())) == COMPANIES


def test_one_parse_feeds_all_reports(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    report = text_market_reports(spark, drops(spark), output)
    assert sorted(map(tuple, report.collect())) == [
        # On the first day A and B closed at 30 together, on the last day A alone at 12.
        ("Energy", 2017, Decimal(-60), "A", Decimal(20), "A", 10),
        ("Tech", 2018, Decimal(0), "NA", Decimal(0), "NA", 1),
    ]
    written = {name: spark.read.parquet(f"{output}/{name}") for name in os.listdir(output)}
    assert sorted(written) == ["companies", "quarantine", "sector_year_report", "similar_companies", "ticker_summary"]
    assert sorted(map(tuple, written["companies"].collect())) == COMPANIES
    rejects = written["quarantine"].select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("a.csv", 1, "header"), ("a.csv", 7, "bad_value")]
    summary = {r["ticker"]: r for r in written["ticker_summary"].collect()}
    assert (summary["A"]["last_date"], summary["A"]["change_pct"], summary["A"]["max_high"]) == (d("2017-12-29"), Decimal(20), Decimal(12))
    assert written["similar_companies"].count() == 0
