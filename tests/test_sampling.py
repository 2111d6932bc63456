"""Seeded samples and permutations: exact sizes, nesting, copies and partition independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from marketframe.operators import sampling as S
from tests.helpers import bars


def feed(spark):
    rows = [dict(ticker=f"T{i % 7}", trade_date=f"2017-01-{1 + i % 28:02d}", open=i, close=i + 1, low=i, high=i + 2, volume=i)
            for i in range(300)]
    copies = [dict(ticker="DUP", trade_date="2017-02-01", open=1, close=1, low=1, high=1, volume=1,
                   received_at=dt.datetime(2020, 1, 1))] * 40
    return bars(spark, rows + copies)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_sizes_are_exact_and_nested(spark):
    f = feed(spark)
    small, large = bag(S.sample_exact(f, 25, 7, buckets=4)), bag(S.sample_exact(f, 120, 7, buckets=4))
    assert sum(small.values()) == 25 and sum(large.values()) == 120
    assert not (small - large)
    everything = bag(S.sample_exact(f, 10_000, 7, buckets=4))
    assert everything == bag(f)


def test_sample_does_not_depend_on_partitioning(spark):
    f = feed(spark)
    assert bag(S.sample_exact(f, 60, 3, buckets=4)) == bag(S.sample_exact(f.repartition(9), 60, 3, buckets=4))
    assert bag(S.sample_exact(f, 60, 3, buckets=4)) != bag(S.sample_exact(f, 60, 4, buckets=4))


def test_shuffle_positions_are_a_permutation(spark):
    f = feed(spark)
    s = S.shuffle_rows(f, 11, buckets=3)
    positions = sorted(r["position"] for r in s.select("position").collect())
    assert positions == list(range(1, 341))
    a = dict((r["position"], tuple(r)[:-1]) for r in s.collect())
    b = dict((r["position"], tuple(r)[:-1]) for r in S.shuffle_rows(f.repartition(4), 11, buckets=3).collect())
    assert a == b
    assert bag(s.drop("position")) == bag(f)


def test_large_copy_groups_expand_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(S, "CHUNK", 7)
    f = feed(spark)
    s = S.shuffle_rows(f, 5, buckets=2)
    assert s.count() == 340
    assert s.where(F.col("ticker") == "DUP").select("position").distinct().count() == 40


def test_scaled_dataset_sizes(spark):
    f = feed(spark)
    out = S.build_scaled_dataset(f, n_any=30, period=("2017-01-01", "2017-01-10"), n_period=20, seed=2)
    assert out.count() == 50
    assert out.where(F.col("trade_date") <= "2017-01-10").count() >= 20
