"""Physical plans of the main queries stay inside the JVM, avoid pair products and push work to the scan."""

from __future__ import annotations

import os
import re

import pytest

from marketframe.plans import catalog
from tests.conftest import data_root

QUERIES = [
    "ticker_summary",
    "sector_year_report",
    "sector_year_report_full_history",
    "similar_companies",
    "month_pair_gaps",
    "daily_sector_breadth",
    "sector_year_top_gainers_k",
    "feed_line_quarantine",
    "dedup_bars",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_nodes_or_pair_products(spark, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root(), "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert not [k for k in FORBIDDEN if k in text]


def test_windows_over_bars_are_partitioned(spark):
    df = catalog.ticker_summary(spark, os.path.join(data_root(), "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all(re.search(r"\], \[ticker#\d+\], \[", line) for line in windows)


def test_date_range_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = catalog.sector_year_report(spark, os.path.join(data_root(), "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    feed_scans = [line for line in text.splitlines() if "bar_feed.parquet" in line and "FileScan" in line]
    assert feed_scans
    for scan in feed_scans:
        assert "GreaterThanOrEqual(trade_date,2009-01-01)" in scan and "LessThanOrEqual(trade_date,2018-12-31)" in scan
        assert "open:" not in scan and "adj_close" not in scan
