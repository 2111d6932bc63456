"""Approximate profiles stay within their tolerances of the exact values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketframe.operators.bars import current_bars
from marketframe.operators.cleaning import clean_company_table
from marketframe.operators.sectors import attach_company, sector_ticker_years
from marketframe.plans import catalog
from marketframe.sources.tables import read_bar_feed, read_listings
from tests.conftest import data_root


def inputs(spark, scale="sf0.1"):
    folder = os.path.join(data_root(), scale)
    feed = read_bar_feed(spark, os.path.join(folder, "bar_feed.parquet"))
    return folder, feed, clean_company_table(read_listings(spark, os.path.join(folder, "listings.parquet")))


def test_distinct_ticker_estimates_within_five_percent(spark):
    folder, feed, companies = inputs(spark)
    bars = current_bars(feed, ("close",), ("close",))
    exact = {
        (r[0], r[1]): r[2]
        for r in attach_company(bars, companies)
        .groupBy("sector", F.year("trade_date").alias("year"))
        .agg(F.countDistinct("ticker"))
        .collect()
    }
    approx = {(r[0], r[1]): r[2] for r in catalog.approx_sector_year_distinct_tickers(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quartiles_are_members_with_rank_within_one_percent(spark):
    folder, feed, companies = inputs(spark)
    ty = sector_ticker_years(current_bars(feed, ("close",), ("close", "volume")), companies)
    values = {}
    for r in ty.where(F.col("change_pct").isNotNull()).select("sector", "year", "change_pct").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in catalog.approx_sector_year_change_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key][3] == n
        for q, v in zip((0.25, 0.5, 0.75), got[key][:3]):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
