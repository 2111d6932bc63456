"""Runs and streaks on random series against a plain scan in date order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketframe.operators import streaks
from marketframe.operators.bars import current_bars
from tests.helpers import bars, tuples


def plain_longest(series):
    """series: sorted (date, open, close); longest up run on consecutive days and the year it ended."""
    best, best_end, run, prev = 0, None, 0, None
    for day, o, c in series:
        up = c > o
        run = (run + 1 if prev is not None and (day - prev).days == 1 and run > 0 else 1) if up else 0
        if up and run >= best:
            best, best_end = run, day
        prev = day
    return best, (best_end.year if best else None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_longest_streak_equals_a_plain_scan(spark, seed):
    rnd = random.Random(seed)
    rows, per = [], {}
    for t in range(8):
        day = dt.date(2016, 12, 20)
        for _ in range(rnd.randint(1, 60)):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 2, 3]))
            o = rnd.randint(1, 5)
            c = o + rnd.choice([-1, 0, 1, 1])
            rows.append(dict(ticker=f"T{t}", trade_date=day.isoformat(), open=o, close=c, low=0, high=9, volume=1))
            per.setdefault(f"T{t}", []).append((day, o, c))
    feed = bars(spark, rows)
    b = current_bars(feed, ("open", "close"), ("open", "close"))
    got = {t: (s, y) for t, s, y in tuples(streaks.longest_up_streak(b))}
    assert got == {t: plain_longest(s) for t, s in per.items()}
    runs = tuples(streaks.direction_runs(b).select("ticker", "days"))
    assert sum(d for _, d in runs) == len(rows)
