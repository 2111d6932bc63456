"""Maximum drawdown against a plain scan of each ticker's closes."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from marketframe.plans import catalog
from marketframe.operators.bars import current_bars
from marketframe.operators.returns import ticker_max_drawdown
from tests.conftest import data_root
from tests.helpers import bars, d, dec, tuples


def plain(series):
    """series: sorted (date, close); returns (pct, peak_date, trough_date)."""
    best = None
    peak, peak_date = None, None
    for day, close in series:
        if peak is None or close >= peak:
            peak, peak_date = close, day
        if peak == 0:
            continue
        pct = ((close - peak) * 100 / peak).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
        if best is None or pct < best[0]:
            best = (pct, peak_date, day)
    return best


def test_small_series(spark):
    rows = [("A", "2017-01-02", 10), ("A", "2017-01-03", 12), ("A", "2017-01-04", 9), ("A", "2017-01-05", 12),
            ("A", "2017-01-06", 6), ("B", "2017-01-02", 1), ("B", "2017-01-03", 2)]
    feed = bars(spark, [dict(ticker=t, trade_date=x, open=c, close=c, low=c, high=c, volume=1) for t, x, c in rows])
    got = tuples(ticker_max_drawdown(current_bars(feed, ("close",), ("close",))), ["ticker"])
    assert got == [("A", dec(-50), d("2017-01-05"), d("2017-01-06")), ("B", dec(0), d("2017-01-02"), d("2017-01-02"))]


def test_matches_plain_scan_on_the_feed(spark):
    folder = os.path.join(data_root(), "sf0.01")
    feed = pq.read_table(os.path.join(folder, "bar_feed.parquet")).to_pylist()
    latest = {}
    for r in feed:
        if r["trade_date"] is None or r["close"] is None:
            continue
        k = (r["ticker"], r["trade_date"])
        if k not in latest or r["received_at"] > latest[k]["received_at"]:
            latest[k] = r
    per = {}
    for (t, day), r in latest.items():
        per.setdefault(t, []).append((day, r["close"]))
    want = {t: plain(sorted(s)) for t, s in per.items()}
    got = {r[0]: tuple(r[1:]) for r in catalog.ticker_max_drawdown(spark, folder).collect()}
    assert got == {t: v for t, v in want.items() if v is not None}
