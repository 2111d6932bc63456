"""Builders of small typed inputs for tests."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal

from marketframe.schemas import BAR_FEED, LISTINGS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def bars(spark, rows, received_base: str = "2020-01-01T00:00:00"):
    """Feed rows from dicts; missing values are null and arrival follows list order."""
    base = dt.datetime.fromisoformat(received_base)
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r["ticker"],
                dec(r.get("open")),
                dec(r.get("close")),
                dec(r.get("adj_close")),
                dec(r.get("low")),
                dec(r.get("high")),
                r.get("volume"),
                d(r["trade_date"]) if r.get("trade_date") else None,
                r.get("received_at", base + dt.timedelta(seconds=i)),
            )
        )
    return spark.createDataFrame(out, BAR_FEED)


def listings(spark, rows):
    """Listing rows from tuples (row_order, ticker, exchange, name, sector, industry)."""
    data = [(t, e, n, s, i, ro) for ro, t, e, n, s, i in rows]
    return spark.createDataFrame(data, LISTINGS)


def tuples(df, order=None):
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [tuple(r) for r in rows]


@contextmanager
def splitting_small_partitions(spark):
    """Make adaptive execution treat small partitions like the large ones of a cluster: no broadcasts, skewed keys split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
