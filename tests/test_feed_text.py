"""Raw drop lines: normalisation, quoted fields, typed values and reject reasons."""

from __future__ import annotations

from decimal import Decimal

from marketframe.schemas import FEED_LINES
from marketframe.sources.feed_text import classify_lines, company_rows, feed_file_profile, price_rows, rejected_lines
from tests.helpers import d, tuples

# Made-up drop lines: valid and broken price and company lines.
LINES = [
    "﻿ticker,open,close,adj_close,low,high,volume,date",
    "AAA,1.5,2.25,N/A,1,3,100,2017-01-03",
    "  AAA , 1.123456 ,2e1,2,1,3, 350 ,2017-1-4\r",
    'BBB,AMEX,"Bee, Inc.",Tech,',
    'CCC,AMEX,"Say ""hi"" Co",Energy,Oil',
    "",
    "   ",
    "AAA,1,2,3,4,5,6",
    "AAA,1,2,3,4,5,6,2017-13-01",
    "AAA,1,2,3,4,5,6,2017/01/05",
    "AAA,abc,2,3,4,5,6,2017-01-05",
    "AAA,1,2,3,4,5,6.5,2017-01-05",
    ",AMEX,Nobody,Tech,Oil",
    "AAA,1,2,3,4,5,6,2017-02-29",
    "AAA,1,2,3,4,5,6,2017-02-28,extra",
]


def lines(spark):
    return spark.createDataFrame([("drop-1.csv", i + 1, s) for i, s in enumerate(LINES)], FEED_LINES)


def test_price_lines(spark):
    got = tuples(price_rows(classify_lines(lines(spark))), ["line_no"])
    assert got == [
        ("drop-1.csv", 2, "AAA", Decimal("1.5"), Decimal("2.25"), None, Decimal(1), Decimal(3), 100, d("2017-01-03")),
        ("drop-1.csv", 3, "AAA", Decimal("1.12346"), Decimal(20), Decimal(2), Decimal(1), Decimal(3), 350, d("2017-01-04")),
    ]


def test_company_lines_unquote_and_null_empty_fields(spark):
    got = tuples(company_rows(classify_lines(lines(spark))), ["line_no"])
    assert got == [
        ("drop-1.csv", 4, "BBB", "AMEX", "Bee, Inc.", "Tech", None),
        ("drop-1.csv", 5, "CCC", "AMEX", 'Say "hi" Co', "Energy", "Oil"),
    ]


def test_reject_reasons(spark):
    got = {n: r for _, n, r, _ in tuples(rejected_lines(classify_lines(lines(spark))))}
    assert got == {
        1: "header", 6: "blank", 7: "blank", 8: "field_count", 9: "bad_value", 10: "bad_value",
        11: "bad_value", 12: "bad_value", 13: "bad_value", 14: "bad_value", 15: "field_count",
    }


def test_file_profile_adds_up(spark):
    ((name, n, p, c, r),) = tuples(feed_file_profile(lines(spark)))
    assert (name, n, p, c, r) == ("drop-1.csv", len(LINES), 2, 2, len(LINES) - 4)
