"""Per-ticker summary, runs and streaks on small hand-made series."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketframe.operators import streaks
from marketframe.operators.bars import current_bars
from marketframe.plans.reports import ticker_summary
from tests.helpers import bars, d, dec, tuples

# (ticker, date, open, close, low, high)
SERIES = [
    ("WKND", "2017-01-05", 9, 10, 8, 11),
    ("WKND", "2017-01-06", 10, 11, 9, 12),
    ("WKND", "2017-01-09", 11, 12, 10, 13),
    ("NYE", "2015-12-31", 19, 20, 18, 21),
    ("NYE", "2016-01-01", 20, 25, 19, 26),
    ("TIE", "2015-03-02", 2, 3, 1, 4),
    ("TIE", "2016-03-01", 4, 5, 3, 6),
    ("TIE", "2017-03-01", 5, 4, 3, 6),
    ("FLAT", "2017-02-01", 9, 10, 8, 11),
    ("FLAT", "2017-02-02", 10, 10, 9, 11),
    ("FLAT", "2017-02-03", 10, 11, 9, 12),
    ("DOWN", "2016-05-02", 11, 10, 9, 12),
    ("DOWN", "2018-05-02", 6, 5, 4, 7),
    ("ONE", "2014-06-02", 1, 2, 1, 2),
]


def feed(spark):
    rows = [dict(ticker=t, trade_date=dd, open=o, close=c, low=lo, high=h, volume=100) for t, dd, o, c, lo, h in SERIES]
    return bars(spark, rows)


def test_summary_matches_hand_computed_rows(spark):
    got = tuples(ticker_summary(feed(spark)), [F.col("last_date").desc(), "ticker"])
    want = [
        ("DOWN", d("2016-05-02"), d("2018-05-02"), dec(-50), dec(12), dec(4), 0, None),
        ("TIE", d("2015-03-02"), d("2017-03-01"), dec("33.33333"), dec(6), dec(1), 1, 2016),
        ("FLAT", d("2017-02-01"), d("2017-02-03"), dec(10), dec(12), dec(8), 1, 2017),
        ("WKND", d("2017-01-05"), d("2017-01-09"), dec(20), dec(13), dec(8), 2, 2017),
        ("NYE", d("2015-12-31"), d("2016-01-01"), dec(25), dec(26), dec(18), 2, 2016),
        ("ONE", d("2014-06-02"), d("2014-06-02"), dec(0), dec(2), dec(1), 1, 2014),
    ]
    assert got == want


def test_run_lengths_sum_to_bar_count(spark):
    b = current_bars(feed(spark), ("open", "close"), ("open", "close"))
    runs = streaks.direction_runs(b).groupBy("ticker").agg(F.sum("days").alias("n"))
    counts = b.groupBy("ticker").count()
    assert sorted(tuples(runs)) == sorted(tuples(counts))


def test_year_streaks_credit_the_year_a_run_ends(spark):
    b = current_bars(feed(spark), ("open", "close"), ("open", "close"))
    got = dict(((t, y), s) for t, y, s in tuples(streaks.ticker_year_streaks(b)))
    assert got[("NYE", 2015)] == 0
    assert got[("NYE", 2016)] == 2
    assert got[("DOWN", 2016)] == 0 and got[("DOWN", 2018)] == 0


def test_latest_record_wins_and_incomplete_records_are_skipped(spark):
    rows = [
        dict(ticker="A", trade_date="2017-01-02", open=1, close=2, low=1, high=2, volume=1),
        dict(ticker="A", trade_date="2017-01-02", open=1, close=3, low=1, high=3, volume=1),
        dict(ticker="A", trade_date="2017-01-02", open=1, close=None, low=1, high=9, volume=1),
        dict(ticker="A", trade_date="2017-01-03", open=3, close=6, low=1, high=6, volume=1),
    ]
    got = tuples(ticker_summary(bars(spark, rows)))
    assert got == [("A", d("2017-01-02"), d("2017-01-03"), dec(100), dec(6), dec(1), 2, 2017)]


def test_summary_is_stable_under_repartitioning(spark):
    f = feed(spark)
    a = sorted(tuples(ticker_summary(f)))
    b = sorted(tuples(ticker_summary(f.repartition(5))))
    assert a == b
