"""Learned clustering recovers groups of companies that move alike."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import types as T

from marketframe.operators import similarity as M

MONTHLY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("change_pct", T.DecimalType(28, 5)),
    ]
)


def test_kmeans_separates_planted_groups(spark):
    rnd = random.Random(5)
    centres = {g: [rnd.uniform(-15, 15) for _ in range(12)] for g in range(3)}
    rows, truth = [], {}
    for i in range(60):
        g = i % 3
        name = f"C{i:02d}"
        truth[name] = g
        for m in range(1, 13):
            v = Decimal(str(round(centres[g][m - 1] + rnd.uniform(-0.5, 0.5), 5)))
            rows.append((name, 2017, m, v))
    vectors = M.company_vectors(spark.createDataFrame(rows, MONTHLY))
    got = {r["name"]: r["cluster"] for r in M.company_return_clusters(vectors, k=3, seed=1).collect()}
    assert set(got) == set(truth)
    by_group = {}
    for name, g in truth.items():
        by_group.setdefault(g, set()).add(got[name])
    assert all(len(c) == 1 for c in by_group.values())
    assert len({next(iter(c)) for c in by_group.values()}) == 3
