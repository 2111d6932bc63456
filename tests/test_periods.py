"""Bars of longer periods and gaps against the market's calendar, on small hand-made bars."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketframe.operators.periods import resample_bars, trading_gaps
from tests.helpers import bars, d


def test_a_week_across_two_years_stays_one_bar(spark):
    daily = bars(spark, [
        dict(ticker="A", trade_date="2018-01-02", open=5, close=6, low=4, high=9, volume=2**40),
        dict(ticker="A", trade_date="2017-12-28", open=3, close=4, low=3, high=2, volume=2**40),  # high below low
        dict(ticker="A", trade_date="2018-01-08", open=7, close=8, low=7, high=8, volume=0),
    ])
    got = [tuple(r) for r in resample_bars(daily).orderBy("period_start").collect()]
    assert got == [
        ("A", d("2017-12-25"), Decimal(3), Decimal(2), Decimal(3), Decimal(4), 2**40, 1),
        ("A", d("2018-01-01"), Decimal(5), Decimal(9), Decimal(4), Decimal(6), 2**40, 1),
        ("A", d("2018-01-08"), Decimal(7), Decimal(8), Decimal(7), Decimal(8), 0, 1),
    ]
    year_end = bars(spark, [
        dict(ticker="A", trade_date=day, open=i, close=i + 1, low=i, high=i + 2, volume=10)
        for i, day in enumerate(["2018-12-31", "2019-01-02", "2019-01-04"], 1)
    ])
    assert [tuple(r) for r in resample_bars(year_end).collect()] == [
        ("A", d("2018-12-31"), Decimal(1), Decimal(5), Decimal(1), Decimal(4), 30, 3)
    ]
    starts = {p: [r["period_start"] for r in resample_bars(year_end, p).orderBy("period_start").collect()] for p in ("month", "quarter", "year")}
    assert starts == {
        "month": [d("2018-12-01"), d("2019-01-01")], "quarter": [d("2018-10-01"), d("2019-01-01")], "year": [d("2018-01-01"), d("2019-01-01")],
    }
    with pytest.raises(ValueError, match="period"):
        resample_bars(year_end, "day")


def test_gaps_skip_weekends_and_holidays(spark):
    market = ["2018-12-20", "2018-12-21", "2018-12-24", "2018-12-26", "2018-12-27", "2018-12-28"]  # closed on the 25th
    days = [("ALL", m) for m in market]
    days += [("GAPS", "2018-12-20"), ("GAPS", "2018-12-24"), ("GAPS", "2018-12-28")]
    days += [("LATE", "2018-12-26"), ("LATE", "2018-12-27"), ("ONCE", "2018-12-21")]
    frame = spark.createDataFrame([(t, d(day)) for t, day in days], "ticker string, trade_date date")
    got = [tuple(r) for r in trading_gaps(frame).orderBy("ticker", "gap_start").collect()]
    assert got == [("GAPS", d("2018-12-21"), d("2018-12-21"), 1), ("GAPS", d("2018-12-26"), d("2018-12-27"), 2)]
    assert trading_gaps(frame.limit(0)).collect() == []
