"""Spikes, heavy trading, missing sectors, sector indexes and exchange figures on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from marketframe.operators.events import price_spikes, suggest_missing_sectors, volume_spike_study
from marketframe.operators.similarity import company_vectors, similar_pairs_next_year
from marketframe.operators.studies import sector_chained_index
from marketframe.plans.text_reports import exchange_report_with_text
from marketframe.schemas import FEED_LINES, STOCKS
from marketframe.sources.feed_text import infer_column_types
from tests.helpers import bars, d, listings

CLOSES = "ticker string, trade_date date, close decimal(18,5)"
START = d("2016-12-29")


def series(spark, **closes):
    rows = [(t, START + dt.timedelta(days=i), Decimal(str(c))) for t, cs in closes.items() for i, c in enumerate(cs) if c is not None]
    return spark.createDataFrame(rows, CLOSES)


def companies(spark, **sectors):
    return spark.createDataFrame([(t, "X", t, s, "I") for t, s in sectors.items()], STOCKS)


def test_spikes_stand_out_from_both_neighbours(spark):
    found = price_spikes(series(spark, A=[10, 10, 21, 0, 10, 20, 10, 4, 9], B=[1, 5], C=[1, 1, 1, 1, 5, 1])).collect()
    got = {(r["ticker"], (r["trade_date"] - START).days): (r["kind"], int(r["prev_close"]), int(r["next_close"]), r["at_year_edge"]) for r in found}
    assert got == {
        ("A", 2): ("high", 10, 10, True),  # the last day of 2016; its next bar above 0 is two days on
        ("A", 3): ("low", 21, 10, True),
        ("A", 7): ("low", 10, 9, False),
        ("C", 4): ("high", 1, 1, False),
    }  # twice a neighbour's close is not more than twice; first and last bars have one neighbour only


def test_index_ignores_entries_and_exits(spark):
    prices = series(spark, A=[10, 11, None, 22], B=[None, 500, 500, None], C=[7, 7, 7, 7])
    got = sector_chained_index(prices, companies(spark, A="S", B="S")).orderBy("trade_date").collect()
    assert [r["n_tickers"] for r in got] == [0, 1, 1, 1]
    assert [r["level"] for r in got] == pytest.approx([100, 110, 110, 220])


def test_heavy_days_are_compared_with_the_other_tickers(spark):
    rows = []
    for i in range(24):
        day = START + dt.timedelta(days=i)
        # The first ticker trades three times its usual volume on day 21 and rises by 10 percent that day.
        rows.append(("A", day, Decimal(10 if i < 21 else 11), 300 if i == 21 else 100))
        rows.append(("B", day, Decimal(10 if i < 22 else 12), 100))
        rows.append(("LONE", day, Decimal(10), 1000 if i == 21 else 1))
    found = volume_spike_study(
        spark.createDataFrame(rows, CLOSES + ", volume long"), companies(spark, A="S", B="S", LONE="Other")
    ).collect()
    got = {(r["sector"], r["day_offset"]): (r["n_events"], float(r["mean_excess_pct"])) for r in found}
    assert got == {("S", k): (1, {0: 10.0, 1: -20.0}.get(k, 0.0)) for k in range(-5, 3)}


def test_the_closest_sector_is_suggested(spark):
    chance = random.Random(5)
    moves = {t: [chance.gauss(0, 0.02) for _ in range(70)] for t in ("E", "T")}
    moves["NEW"] = [x + chance.gauss(0, 0.005) for x in moves["T"]]
    closes = {t: [round(x, 5) for x in 50 * np.cumprod([1, *(1 + np.array(m))])] for t, m in moves.items()}
    prices = series(spark, **closes, FLAT=[5] * 71, SHORT=closes["NEW"][:30], ONCE=[1])
    got = {r["ticker"]: tuple(r)[1:] for r in suggest_missing_sectors(prices, companies(spark, E="Energy", T="Tech")).collect()}
    assert {t: r for t, r in got.items() if t != "NEW"} == dict.fromkeys(("FLAT", "SHORT", "ONCE"), (None, None, None))
    changes = {t: np.diff(closes[t]) / np.array(closes[t][:-1]) for t in ("NEW", "T")}
    assert got["NEW"] == ("Tech", pytest.approx(np.corrcoef(changes["NEW"], changes["T"])[0, 1]), 70)


def test_similar_pairs_are_followed_into_the_next_year(spark):
    rows = []
    for name, years in {"a": (1, 1, 1), "b": (2, 4, 2), "c": (9, None, 2)}.items():
        rows += [(name, 2015 + y, m, Decimal(v), 1) for y, v in enumerate(years) if v is not None for m in range(1, 8)]
    monthly = spark.createDataFrame(rows, "name string, year int, month int, change_pct decimal(28,5), n_tickers long")
    got = sorted(tuple(r) for r in similar_pairs_next_year(company_vectors(monthly)).collect())
    assert got == [
        (2015, "a", "b", 7, Decimal(3), False),
        (2017, "a", "b", 0, None, None),
        (2017, "a", "c", 0, None, None),
        (2017, "b", "c", 0, None, None),
    ]


def lines(spark, *texts):
    return spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(texts)], FEED_LINES)


def test_column_types_come_from_the_values(spark):
    found = infer_column_types(
        lines(
            spark,
            "ticker,open,close,adj_close,low,high,volume,date",
            'NA,1,"1",,NaN,x,9223372036854775807,2017-01-02',
            "B,2.5,+2,,null,2017-1-1,9223372036854775808,2017-02-30",
            "C,1e3,-3,NA,N/A,1,5,2017-01-03",
            "C,X,Alpha,Tech,Web",
        )
    ).collect()
    assert {r["column_name"]: tuple(r)[2:] for r in found} == {
        "ticker": ("string", 0, 0, 0, 0, 3),
        "open": ("double", 0, 1, 2, 0, 0),
        "close": ("bigint", 0, 3, 0, 0, 0),
        "adj_close": (None, 3, 0, 0, 0, 0),
        "low": (None, 3, 0, 0, 0, 0),
        "high": ("string", 0, 1, 0, 1, 1),
        "volume": ("double", 0, 2, 1, 0, 0),
        "date": ("string", 0, 0, 0, 2, 1),
    }


def test_exchanges_count_feed_and_text_bars_together(spark):
    day = {"open": 1, "low": 1, "high": 1}
    feed = bars(
        spark,
        [
            {"ticker": "A", "trade_date": "2016-01-04", "close": 10, "volume": 5, **day},
            {"ticker": "A", "trade_date": "2016-12-30", "close": 12, "volume": 5, **day},
            {"ticker": "A", "trade_date": "2017-01-03", "close": 12, "volume": None},
            {"ticker": "NOWHERE", "trade_date": "2016-01-04", "close": 1, "volume": 1},
        ],
    )
    text = lines(
        spark,
        "A,1,99,1,1,1,99,2016-12-30",  # the feed has this day
        "A,1,6,1,1,1,7,2017-01-03",
        "B,1,10,1,1,1,1,2016-03-01",
        "B,1,11,1,1,1,1,2016-03-02",
        "B,AMEX,Beta,Tech,Web",
        "B,NYSE,Beta,,",
        "B,NA,Beta,,",
        "A,AMEX,Alpha,,",
    )
    got = exchange_report_with_text(feed, listings(spark, [(1, "A", "NYSE", None, None, None)]), text).collect()
    assert sorted(map(tuple, got)) == [
        ("NYSE", 2016, 2, 2, 1, 12, Decimal(15)),  # changes of 20 and 10 percent
        ("NYSE", 2017, 1, 0, 1, 7, Decimal(0)),
    ]
