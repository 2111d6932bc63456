"""Similar companies: hand-made monthly changes, and the blocked pair join against plain pair tests."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from marketframe.operators import similarity as M
from marketframe.operators.cleaning import clean_company_table
from tests.helpers import bars, listings, tuples

# (ticker, name, first month, last month, monthly change in percent)
PLAN = [
    ("A1", "Alpha", 1, 6, "0"),
    ("A2", "Alpha", 1, 6, "1"),
    ("A3", "Alpha", 1, 6, "5"),
    ("B1", "Beta", 1, 6, "3"),
    ("G1", "Gamma", 1, 6, "4"),
    ("S1", "Shifted", 2, 7, "2"),
    ("L1", "Longer", 1, 7, "2"),
    ("X1", "ShortA", 1, 5, "2"),
    ("Y1", "ShortB", 1, 5, "2"),
    ("N1", "NearMiss", 1, 5, "2"),
    ("N1", "NearMiss", 6, 6, "0.99999"),
]


def inputs(spark):
    rows = []
    for t, _, m0, m1, ch in PLAN:
        for m in range(m0, m1 + 1):
            rows.append(dict(ticker=t, trade_date=f"2017-{m:02d}-03", open=100, close=100, low=1, high=1, volume=1))
            close = Decimal(100) + Decimal(ch)
            rows.append(dict(ticker=t, trade_date=f"2017-{m:02d}-25", open=100, close=close, low=1, high=1, volume=1))
    names = sorted({(t, n) for t, n, *_ in PLAN})
    lst = listings(spark, [(i, t, "NYSE", n, "Tech", "Chips") for i, (t, n) in enumerate(names)])
    return bars(spark, rows), lst


def vectors(spark):
    feed, lst = inputs(spark)
    monthly = M.company_month_change(M.ticker_month_changes(feed, 2017), clean_company_table(lst))
    return monthly, M.company_vectors(monthly)


def test_expected_pairs_and_per_month_rows(spark):
    monthly, vec = vectors(spark)
    pairs = M.similar_vector_pairs(vec)
    assert sorted((a, b) for _, a, b, *_ in tuples(pairs)) == [
        ("Alpha", "Beta"), ("Beta", "Alpha"), ("Beta", "Gamma"), ("Gamma", "Beta"),
    ]
    assert M.pair_month_detail(pairs).count() == 24
    alpha = [r for r in tuples(monthly) if r[0] == "Alpha"]
    assert {r[3] for r in alpha} == {Decimal("2.00000")} and {r[4] for r in alpha} == {3}


def test_relational_division_agrees_with_the_blocked_join(spark):
    monthly, vec = vectors(spark)
    blocked = sorted((y, a, b, n) for y, a, b, n, *_ in tuples(M.similar_vector_pairs(vec)))
    divided = sorted(tuples(M.fully_matched_pairs(M.month_pair_gaps(monthly))))
    assert blocked == divided


def test_lines_and_neighbours(spark):
    _, vec = vectors(spark)
    pairs = M.similar_vector_pairs(vec)
    lines = dict(((a, b), l) for _, a, b, l in tuples(M.pair_lines(pairs)))
    assert lines[("Alpha", "Beta")].startswith("{Alpha,Beta}: GEN,2.0%, 3.0%; FEB,2.0%, 3.0%; ")
    assert lines[("Alpha", "Beta")].endswith("GIU,2.0%, 3.0%; ")
    neigh = dict((n, v) for _, n, v, _ in tuples(M.similar_neighbours(pairs)))
    assert neigh["Beta"] == ["Alpha", "Gamma"]
    clusters = {n: (c, s) for _, n, c, s in tuples(M.similar_company_clusters(pairs))}
    assert clusters["Gamma"] == ("Alpha", 3)


MONTHLY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("change_pct", T.DecimalType(28, 5)),
    ]
)


def brute_force(rows, threshold, min_months):
    by = {}
    for n, y, m, c in rows:
        by.setdefault((n, y), {})[m] = c
    out = set()
    for (a, ya), ma in by.items():
        for (b, yb), mb in by.items():
            if a != b and ya == yb and set(ma) == set(mb) and len(ma) >= min_months:
                if all(abs(ma[m] - mb[m]) <= threshold for m in ma):
                    out.add((ya, a, b, len(ma)))
    return sorted(out)


@pytest.mark.parametrize("threshold,dims", [(Decimal("0"), 4), (Decimal("0.5"), 2), (Decimal("1"), 4), (Decimal("2.5"), 3)])
def test_blocked_join_finds_exactly_the_brute_force_pairs(spark, threshold, dims):
    rnd = random.Random(int(threshold * 10) + 3)
    rows = []
    for i in range(60):
        base = rnd.choice([Decimal("-1.2"), Decimal("0"), Decimal("1.5")])
        months = sorted(rnd.sample(range(1, 13), rnd.choice([5, 6, 12, 12, 12])))
        if i % 3 == 0:
            months = list(range(1, 13))
        for m in months:
            jitter = Decimal(rnd.randint(-120, 120)) / 100 if i % 2 else Decimal(rnd.randint(-3, 3)) / 10
            rows.append((f"C{i:02d}", 2017, m, (base + jitter).quantize(Decimal("0.00001"))))
    monthly = spark.createDataFrame(rows, MONTHLY)
    pairs = M.similar_vector_pairs(M.company_vectors(monthly), threshold, block_months=dims)
    got = sorted((y, a, b, n) for y, a, b, n, *_ in tuples(pairs))
    want = brute_force(rows, threshold, 6)
    assert got == want
    if threshold >= 1:
        assert want


def test_many_flat_companies_are_one_shape_until_the_end(spark):
    flat = [(f"F{i:02}", 2017, m, Decimal(0)) for i in range(12) for m in range(1, 7)]
    near = [("N", 2017, m, Decimal("-0.5")) for m in range(1, 7)]
    monthly = spark.createDataFrame(flat + near, "name string, year int, month int, change_pct decimal(28,5)")
    vectors = M.company_vectors(monthly)
    names = [f"F{i:02}" for i in range(12)] + ["N"]
    got = sorted((r["name_a"], r["name_b"]) for r in M.similar_vector_pairs(vectors).collect())
    assert got == [(a, b) for a in names for b in names if a != b]
    exact = sorted((r["name_a"], r["name_b"]) for r in M.similar_vector_pairs(vectors, threshold=0).collect())
    assert exact == [(a, b) for a in names[:-1] for b in names[:-1] if a != b]
