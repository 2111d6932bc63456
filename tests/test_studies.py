"""Momentum groups and sector betas against plain rankings and numpy."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from marketframe.operators.studies import momentum_backtest, rank_in_groups, ticker_sector_beta
from marketframe.schemas import STOCKS
from tests.helpers import d

CLOSES = "ticker string, trade_date date, close decimal(18,5)"


def fifth(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)


def test_ranks_are_exact_in_one_large_group(spark):
    values = spark.range(20_000).select(F.lit(1).alias("g"), (F.col("id") % 7).alias("v"), F.col("id").alias("t"))
    got = rank_in_groups(values.repartition(13), "g", [F.col("v").desc(), F.col("t")]).orderBy("rank").collect()
    want = sorted(((i % 7, i) for i in range(20_000)), key=lambda x: (-x[0], x[1]))
    assert [(r["v"], r["t"], r["rank"]) for r in got] == [(v, t, i) for i, (v, t) in enumerate(want, 1)]
    assert {r["group_size"] for r in got} == {20_000}


def test_momentum_groups_equal_a_plain_ranking(spark):
    chance = random.Random(4)
    closes = {}
    for t in range(23):
        for month in range(30):
            if chance.random() < 0.9:  # some months are missing
                closes[f"T{t:02}", month] = Decimal(chance.choice([0, 1, 1, 2, 3, 5, 7]))
    rows = [(t, dt.date(2015 + m // 12, m % 12 + 1, day), c if day == 20 else Decimal(99)) for (t, m), c in closes.items() for day in (3, 20)]
    got = {(r["month_start"], r["group_no"]): tuple(r)[2:] for r in momentum_backtest(spark.createDataFrame(rows, CLOSES)).collect()}

    want = {}
    for m in range(12, 29):
        moves = []
        for t in {t for t, _ in closes}:
            ends = [closes.get((t, m + k)) for k in (-12, 0, 1)]
            if None not in ends and ends[0] and ends[1]:
                moves.append((-fifth((ends[1] - ends[0]) * 100 / ends[0]), t, fifth((ends[2] - ends[1]) * 100 / ends[1])))
        groups = defaultdict(list)
        for i, (past, _, after) in enumerate(sorted(moves)):
            groups[1 + 5 * i // len(moves)].append((-past, after))
        for no, members in groups.items():
            means = [fifth(sum(x) / len(members)) for x in zip(*members, strict=True)]
            want[dt.date(2015 + m // 12, m % 12 + 1, 1), no] = (len(members), *means)
    assert got == want


def test_beta_equals_numpy(spark):
    chance = random.Random(8)
    days = [d("2017-01-02") + dt.timedelta(days=i) for i in range(40)]
    series = {t: [Decimal(str(round(50 + chance.gauss(0, 5), 2))) for _ in days] for t in ("A", "B", "C")}
    series |= {"FLAT": [Decimal(5)] * 40, "SHORT": [Decimal(i + 1) for i in range(15)], "ZERO": [Decimal(i % 2) for i in range(40)]}
    companies = [(t, "X", t, "Flat" if t == "FLAT" else "Short" if t in ("SHORT", "ZERO") else "Energy", "I") for t in series]
    rows = [(t, day, c) for t, cs in series.items() for day, c in zip(days, cs, strict=False)] + [("UNLISTED", days[0], Decimal(1))]
    bars = spark.createDataFrame(rows, CLOSES)
    got = {r["ticker"]: r for r in ticker_sector_beta(bars, spark.createDataFrame(companies, STOCKS)).collect()}
    assert set(got) == {"A", "B", "C", "FLAT"}  # a change needs a previous close other than 0
    assert tuple(got["FLAT"]) == ("FLAT", 2017, "Flat", 39, None, None)
    moves = {t: np.diff(np.array(series[t], float)) / np.array(series[t], float)[:-1] for t in "ABC"}
    sector = np.mean(list(moves.values()), axis=0)
    for t, x in moves.items():
        assert np.isclose(got[t]["beta"], np.cov(x, sector, bias=True)[0, 1] / np.var(sector))
        assert np.isclose(got[t]["correlation"], np.corrcoef(x, sector)[0, 1])
        assert got[t]["n_days"] == 39
