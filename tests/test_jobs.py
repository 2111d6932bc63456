"""Jobs write their outputs in the promised form and leave the inputs alone."""

from __future__ import annotations

import os
import tempfile

from marketframe.plans import jobs
from marketframe.sources.files import read_stocks_csv


def test_ticker_summary_job_writes_an_ordered_table(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "summary")
    before = os.path.getmtime(os.path.join(sf0001, "bar_feed.parquet"))
    first = jobs.run_ticker_summary(spark, os.path.join(sf0001, "bar_feed.parquet"), out, table="summary_test")
    out = jobs.run_ticker_summary(spark, os.path.join(sf0001, "bar_feed.parquet"), out, table="summary_test")
    assert first != out and os.path.exists(first)
    rows = spark.table("summary_test").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, spark.read.parquet(first).collect()))
    assert rows and len({r["ticker"] for r in rows}) == len(rows)
    ordered = spark.read.parquet(out).collect()
    keys = [(-r["last_date"].toordinal(), r["ticker"]) for r in ordered]
    assert keys == sorted(keys)
    assert os.path.getmtime(os.path.join(sf0001, "bar_feed.parquet")) == before


def test_clean_companies_round_trip_keeps_names(spark, sf0001):
    out = jobs.run_clean_companies(spark, os.path.join(sf0001, "listings.parquet"), tempfile.mkdtemp(prefix="run-"))
    back = read_stocks_csv(spark, out)
    assert back.count() > 0
    assert back.where("name like '%,%'").count() == 0


def test_companies_are_cleaned_from_a_raw_file_with_a_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "raw.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('ticker,exchange,name,sector,industry\nAA,NYSE,"A, Inc.",Energy,Oil\nAB,NYSE,"A, Inc.",NA,NA\nB,NYSE,B,N/A,Gas\n')
    out = jobs.run_clean_companies(spark, path, folder, header=True)
    rows = sorted(map(tuple, read_stocks_csv(spark, out).collect()))
    assert rows == [("AA", "NYSE", "A Inc.", "Energy", "Oil"), ("AB", "NYSE", "A Inc.", "Energy", "Oil")]


def test_bars_are_curated_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("A,1,2,2,1,3,10,2017-01-03\nA,1,2.5,2,1,3,11,2017-01-03\nA,,2,2,1,3,10,2017-01-04\n")
    run = jobs.run_curate_bars(spark, path, folder, table="curated_from_csv")
    assert [(str(r["close"]), r["volume"]) for r in spark.read.parquet(f"{run}/bars").collect()] == [("2.50000", 11)]
    assert spark.read.parquet(f"{run}/quarantine").count() == 1


def test_sector_year_text_is_one_ordered_file(spark, sf0001):
    out = jobs.run_sector_year_text(
        spark, os.path.join(sf0001, "bar_feed.parquet"), os.path.join(sf0001, "listings.parquet"), tempfile.mkdtemp(prefix="run-")
    )
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    keys = [(l.split("\t")[0], int(l.split("\t")[1])) for l in lines]
    assert keys == sorted(keys) and all(len(l.split("\t")) == 7 for l in lines)


def test_shuffle_job_writes_rows_in_position_order(spark, sf0001):
    out = jobs.run_shuffle_rows(spark, os.path.join(sf0001, "bar_feed.parquet"), tempfile.mkdtemp(prefix="run-"), seed=3)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    positions = [p for f in parts for p in spark.read.parquet(os.path.join(out, f)).select("position").toPandas()["position"]]
    assert positions == sorted(positions) == list(range(1, len(positions) + 1))
    assert len(positions) == spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet")).count()


def test_scaled_dataset_job_writes_headerless_csv(spark, sf0001):
    out = jobs.run_scaled_dataset(spark, os.path.join(sf0001, "bar_feed.parquet"), tempfile.mkdtemp(prefix="run-"), 50, 20, seed=1)
    assert spark.read.csv(out).count() == 70


def test_command_line_runs_a_job(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="run-")
    jobs.main(["clean-companies", "--companies", os.path.join(sf0001, "listings.parquet"), "--output", out])
    run = capsys.readouterr().out.strip().splitlines()[-1]
    assert run.startswith(out) and spark.read.csv(run).count() > 0
