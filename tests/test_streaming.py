"""Streaming jobs: results after a stream equal the batch results, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.bars import arrival_lag_histogram, curated_bars, current_bars
from marketframe.operators.cleaning import clean_company_table
from marketframe.operators.sectors import sector_daily_quote
from marketframe.plans import curation
from marketframe.plans.curation import bar_upsert_merge
from marketframe.plans.reports import sector_year_report, ticker_summary
from marketframe.schemas import FEED_LINES
from marketframe.sources.feed_text import classify_lines, rejected_lines
from marketframe.streaming import maintained as ST
from tests.helpers import bars, listings


def deliveries(spark):
    """A small feed in three deliveries, with a correction, a late bar, a repeat and an incomplete record."""
    t0 = dt.datetime(2017, 1, 3, 22)
    first = [
        dict(ticker="A", trade_date="2017-01-02", open=1, close=2, low=1, high=2, volume=5, received_at=t0),
        dict(ticker="A", trade_date="2017-01-03", open=2, close=3, low=2, high=3, volume=5, received_at=t0),
        dict(ticker="B", trade_date="2017-01-03", open=5, close=4, low=4, high=5, volume=5, received_at=t0),
    ]
    second = [
        dict(ticker="A", trade_date="2017-01-03", open=2, close=1, low=1, high=2, volume=6, received_at=t0 + dt.timedelta(days=2)),
        dict(ticker="B", trade_date="2017-01-04", open=4, close=6, low=4, high=6, volume=None, received_at=t0 + dt.timedelta(days=2)),
    ]
    third = [
        dict(ticker="A", trade_date="2017-01-04", open=1, close=2, low=1, high=2, volume=5, received_at=t0 + dt.timedelta(days=9)),
        dict(ticker="B", trade_date="2017-01-02", open=3, close=5, low=3, high=5, volume=5, received_at=t0 + dt.timedelta(days=9)),
        dict(ticker="B", trade_date="2017-01-02", open=3, close=5, low=3, high=5, volume=5, received_at=t0 + dt.timedelta(days=9)),
    ]
    return [bars(spark, rows) for rows in (first, second, third)]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_stream_survives_a_restart(spark):
    parts = deliveries(spark)
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    parts[0].write.parquet(os.path.join(src, "d1"))
    parts[1].write.parquet(os.path.join(src, "d2"))
    stream = lambda: ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1)
    ST.stream_bar_upsert(stream(), root).awaitTermination()
    parts[2].write.parquet(os.path.join(src, "d3"))
    ST.stream_bar_upsert(stream(), root).awaitTermination()
    ST.stream_bar_upsert(stream(), root).awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert sorted_rows(ST.read_upserted_bars(spark, root)) == sorted_rows(curated_bars(whole))
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == 1


def test_summary_stream_equals_batch_summary(spark):
    parts = deliveries(spark)
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(src, f"d{i}"))
    ST.stream_ticker_summary(ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1), root).awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got = ST.read_results(spark, f"{root}/result", ["ticker"])
    assert sorted_rows(got.select(*ticker_summary(whole).columns)) == sorted_rows(ticker_summary(whole))


def test_lag_histogram_stream(spark):
    parts = deliveries(spark)
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(src, f"d{i}"))
    ST.stream_arrival_lag_histogram(ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1), root).awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got = ST.read_results(spark, f"{root}/result", ["lag_days"])
    assert sorted_rows(got) == sorted_rows(arrival_lag_histogram(whole))


def test_batch_upserts_match_for_any_batch_size(spark):
    parts = deliveries(spark)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = sorted_rows(curated_bars(whole))
    for days in (1, 3, 400):
        root = tempfile.mkdtemp(prefix="run-")
        got = bar_upsert_merge(spark, whole, f"{root}/t", f"{root}/q", batch_days=days)
        assert sorted_rows(got) == want
        again = bar_upsert_merge(spark, whole.where(F.lit(True)), f"{root}/t", f"{root}/q", batch_days=days)
        assert sorted_rows(again) == want


def test_merged_table_takes_corrections_in_later_runs(spark):
    whole = reduce(DataFrame.unionByName, deliveries(spark))
    root = tempfile.mkdtemp(prefix="run-")
    early = whole.where("received_at < '2017-01-10'")
    assert sorted_rows(bar_upsert_merge(spark, early, f"{root}/t", f"{root}/q", 1)) == sorted_rows(curated_bars(early))
    next_days = [
        bars(spark, [dict(ticker="A", trade_date="2017-01-02", open=1, close=day, low=1, high=9, volume=5,
                          received_at=dt.datetime(2017, 1, day, 22))])
        for day in (13, 14, 15)
    ]
    later = reduce(DataFrame.unionByName, next_days, whole)
    assert sorted_rows(bar_upsert_merge(spark, later, f"{root}/t", f"{root}/q", 1)) == sorted_rows(curated_bars(later))
    assert curation.read_appended(spark, f"{root}/q").count() == 1


def test_merged_table_reads_only_touched_years_and_takes_empty_batches(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [
        dict(ticker="A", trade_date=f"{year}-03-01", open=1, close=2, low=1, high=2, volume=5, received_at=dt.datetime(2018, 1, 1))
        for year in (2015, 2016, 2017)
    ]
    records = bars(spark, rows)
    curation.merge_batch(records.limit(0), root, 0)
    assert curation.read_merged_bars(spark, root).count() == 0
    curation.merge_batch(records, root, 1)
    curation.merge_batch(records.limit(0), root, 2)
    assert curation.read_merged_bars(spark, root).count() == 3
    one_year = curation.read_merged_bars(spark, root, [2016])
    assert [r["trade_date"].year for r in one_year.collect()] == [2016]
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "trade_year" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def forget_last_commit(root: str) -> None:
    """Leave the stream's checkpoint as if it had stopped after writing its last batch, before noting that it is done."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.unlink(os.path.join(commits, name))


COMPANIES = [(1, "A", "NYSE", "Alpha", "Tech", "Chips"), (2, "B", "NYSE", "Beta", "Tech", "Chips")]
FEED_STREAMS = {
    "bars": (lambda s, lst, root: ST.stream_bar_upsert(s, root), lambda spark, root: ST.read_upserted_bars(spark, root), lambda feed, lst: curated_bars(feed)),
    "summary": (
        lambda s, lst, root: ST.stream_ticker_summary(s, root),
        lambda spark, root: ST.read_results(spark, f"{root}/result", ["ticker"]),
        lambda feed, lst: ticker_summary(feed),
    ),
    "quotes": (
        lambda s, lst, root: ST.stream_sector_daily_quote(s, clean_company_table(lst), root),
        lambda spark, root: ST.read_results(spark, f"{root}/result", ["sector", "trade_date"]),
        lambda feed, lst: sector_daily_quote(current_bars(feed, ("close",), ("close",)), clean_company_table(lst)),
    ),
    "report": (
        lambda s, lst, root: ST.stream_sector_year_report(s, lst, root),
        lambda spark, root: ST.read_results(spark, f"{root}/result", ["sector", "year"]),
        lambda feed, lst: sector_year_report(feed, lst),
    ),
    "lags": (
        lambda s, lst, root: ST.stream_arrival_lag_histogram(s, root),
        lambda spark, root: ST.read_results(spark, f"{root}/result", ["lag_days"]),
        lambda feed, lst: arrival_lag_histogram(feed),
    ),
}


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_feed_streams_survive_a_stop_amid_a_batch(spark, name):
    start, read, expected = FEED_STREAMS[name]
    parts, lst = deliveries(spark), listings(spark, COMPANIES)
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(src, f"d{i}"))
        if i:  # the batch of the delivery before runs again
            forget_last_commit(root)
        start(ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1), lst, root).awaitTermination()
    want = expected(reduce(DataFrame.unionByName, parts), lst)
    assert sorted_rows(read(spark, root).select(*want.columns)) == sorted_rows(want)


def test_line_stream_survives_a_stop_amid_a_batch(spark):
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i in range(2):  # made-up lines
        spark.createDataFrame([("drop.csv", i, "bad line"), ("drop.csv", i + 9, "A,1,2,3,1,3,10,2017-01-03")], FEED_LINES).write.parquet(f"{src}/f{i}")
        if i:
            forget_last_commit(root)
        ST.stream_feed_quarantine(ST.read_lines_stream(spark, src + "/*", max_files_per_trigger=1), root).awaitTermination()
    assert [curation.read_appended(spark, f"{root}/{name}").count() for name in ("quarantine", "prices", "companies")] == [2, 2, 0]


def test_sector_streams_equal_batch_reports(spark):
    parts = deliveries(spark)
    lst = listings(spark, [(1, "A", "NYSE", "Alpha", "Tech", "Chips"), (2, "B", "NYSE", "Beta", "Tech", "Chips")])
    src = tempfile.mkdtemp(prefix="run-")
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(src, f"d{i}"))
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])

    root = tempfile.mkdtemp(prefix="run-")
    stream = ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1)
    ST.stream_sector_daily_quote(stream, clean_company_table(lst), root).awaitTermination()
    got = ST.read_results(spark, f"{root}/result", ["sector", "trade_date"]).select("sector", "trade_date", "quote", "n_tickers")
    want = sector_daily_quote(current_bars(whole, ("close",), ("close",)), clean_company_table(lst))
    assert sorted_rows(got) == sorted_rows(want)

    root = tempfile.mkdtemp(prefix="run-")
    stream = ST.read_feed_stream(spark, src + "/*", max_files_per_trigger=1)
    ST.stream_sector_year_report(stream, lst, root, "2017-01-01", "2017-12-31").awaitTermination()
    want = sector_year_report(whole, lst, "2017-01-01", "2017-12-31")
    got = ST.read_results(spark, f"{root}/result", ["sector", "year"]).select(*want.columns)
    assert sorted_rows(got) == sorted_rows(want)


def test_line_stream_equals_batch_classification(spark):
    # Made-up drop lines, delivered as two files.
    lines = ["A,1,2,3,1,3,10,2017-01-03", "bad line", "", "B,NYSE,Bee,Tech,Chips", "A,1,2,3,1,3,x,2017-01-04"]
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, chunk in enumerate((lines[:2], lines[2:])):
        rows = [("drop.csv", i * 10 + j + 1, s) for j, s in enumerate(chunk)]
        spark.createDataFrame(rows, FEED_LINES).write.parquet(os.path.join(src, f"f{i}"))
    ST.stream_feed_quarantine(ST.read_lines_stream(spark, src + "/*", max_files_per_trigger=1), root).awaitTermination()
    batch = spark.read.parquet(src + "/*")
    assert sorted_rows(curation.read_appended(spark, f"{root}/quarantine")) == sorted_rows(rejected_lines(classify_lines(batch)))
    assert curation.read_appended(spark, f"{root}/prices").count() == 1
    assert curation.read_appended(spark, f"{root}/companies").count() == 1
