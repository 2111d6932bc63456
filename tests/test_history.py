"""Versions of daily bars, and reports as first published, on small hand-made feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketframe.operators.bars import dedup_bars
from marketframe.operators.history import bar_version_history, bars_as_of, sector_report_restatements
from marketframe.schemas import STOCKS
from tests.helpers import bars


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def record(received: str, day: str | None = "2017-01-03", ticker: str = "A", **values):
    usual = dict(open=1, close=2, adj_close=None, low=1, high=3, volume=10)
    return dict(ticker=ticker, trade_date=day, received_at=at(received), **(usual | values))


def test_versions_begin_where_values_change(spark):
    feed = bars(spark, [
        record("2017-01-03T18:00", close=5),
        record("2017-01-03T18:00", close=5),  # a copy
        record("2017-01-03T19:00", close=5),  # the same values again
        record("2017-01-04T08:00", close=None),  # incomplete
        record("2017-01-04T09:00", close=None),
        record("2017-01-05T08:00", close=5),  # back to the first values
        record("2017-01-05T08:00", day=None),
        record("2017-01-06T08:00", ticker="B"),
    ])
    history = bar_version_history(feed)
    got = [(r["ticker"], r["version_no"], r["close"], r["valid_from"], r["valid_to"]) for r in history.orderBy("ticker", "version_no").collect()]
    assert got == [
        ("A", 1, Decimal(5), at("2017-01-03T18:00"), at("2017-01-04T08:00")),
        ("A", 2, None, at("2017-01-04T08:00"), at("2017-01-05T08:00")),
        ("A", 3, Decimal(5), at("2017-01-05T08:00"), None),
        ("B", 1, Decimal(2), at("2017-01-06T08:00"), None),
    ]
    values = ["ticker", "trade_date", "open", "close", "adj_close", "low", "high", "volume"]
    current = history.where("valid_to is null").select(*values)
    assert sorted(map(str, current.collect())) == sorted(map(str, dedup_bars(feed).select(*values).collect()))
    assert [r["close"] for r in bars_as_of(history, "2017-01-04 08:30:00").collect()] == [None]
    assert bars_as_of(history, "2017-01-03 17:00:00").collect() == []


def test_late_records_never_alter_what_was_published(spark):
    companies = spark.createDataFrame([("A", "X", "A", "Energy", "Oil"), ("B", "X", "B", "Energy", "Oil"), ("C", "X", "C", "Tech", "Web")], STOCKS)
    on_time = [
        record("2017-01-03T18:00", "2017-01-03", close=10),
        record("2017-12-29T18:00", "2017-12-29", close=11),
        record("2017-01-03T18:00", "2017-01-03", "B", close=10, volume=99),
        record("2017-12-31T23:59:59", "2017-12-29", "B", close=12),
    ]
    late = [
        record("2018-01-01T00:00:00", "2017-12-29", "A", close=13),  # at midnight it is too late
        record("2018-01-02T10:00:00", "2017-12-29", "C", close=7),
        record("2018-01-02T18:00:00", "2018-01-02", "B", close=5),
    ]
    got = sector_report_restatements(bars(spark, on_time + late), companies).orderBy("sector", "year").collect()
    assert [tuple(r) for r in got] == [
        ("Energy", 2017, Decimal(15), Decimal(25), "B", "A", "B", "B", True),
        ("Energy", 2018, Decimal(0), Decimal(0), "B", "B", "B", "B", False),
        ("Tech", 2017, None, Decimal(0), None, "C", None, "C", True),
    ]
