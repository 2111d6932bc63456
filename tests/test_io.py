"""Round trips through the CSV, text and table readers and writers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.sources.files import (
    read_prices_csv,
    read_raw_csv,
    read_stocks_csv,
    register_csv_table,
    scoped_views,
    write_csv,
    write_sorted_csv,
)
from tests.helpers import bars, d


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_price_csv_round_trip(spark):
    feed = bars(spark, [
        dict(ticker="A", trade_date="2017-01-03", open="1.5", close="2.00001", adj_close=None, low=1, high=3, volume=3_000_000_000),
        dict(ticker="B", trade_date="2017-01-04", open=2, close=3, adj_close="2.5", low=1, high=4, volume=None),
    ]).select(*schemas.PRICES.fieldNames())
    out = os.path.join(scratch(), "prices")
    write_csv(feed, out)
    back = read_prices_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feed.collect()))


def test_company_csv_keeps_quoted_commas(spark):
    rows = [("A", "NYSE", "Acme, Inc.", "Tech", None), ("B", "NASDAQ", 'Say "hi" Co', "Energy", "Oil")]
    df = spark.createDataFrame(rows, schemas.STOCKS)
    out = os.path.join(scratch(), "companies")
    write_csv(df, out)
    assert sorted(map(tuple, read_stocks_csv(spark, out).collect()), key=str) == sorted(rows, key=str)


def test_raw_csv_reads_missing_tokens_as_null_but_keeps_ticker(spark):
    path = os.path.join(scratch(), "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('ticker,exchange,name,sector,industry\nNA,NYSE,"Nano, Inc.",N/A,NA\nB,NASDAQ,Bee,Tech,\n')
    rows = list(map(tuple, read_raw_csv(spark, path, schema=schemas.STOCKS).orderBy("row_order").collect()))
    assert rows == [("NA", "NYSE", "Nano, Inc.", None, None, 0), ("B", "NASDAQ", "Bee", "Tech", None, 1)]


def test_raw_csv_infers_types_around_missing_values(spark):
    path = os.path.join(scratch(), "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ticker,close,volume,date,note,none\n1,1.5,NA,2017-01-03, 7d ,NA\n2,N/A,12,2017-1-4,1.0,\n3,2e1,-3,null,x,\n")
    df = read_raw_csv(spark, path)
    assert df.dtypes == [
        ("ticker", "string"), ("close", "double"), ("volume", "bigint"), ("date", "date"), ("note", "string"),
        ("none", "string"), ("row_order", "bigint"),
    ]
    rows = [tuple(r)[:5] for r in df.orderBy("row_order").collect()]
    assert rows == [("1", 1.5, None, d("2017-01-03"), " 7d "), ("2", None, 12, d("2017-01-04"), "1.0"), ("3", 20.0, -3, None, "x")]


def test_sorted_export_reads_back_in_order(spark):
    df = spark.range(500).select((F.col("id") % 7).cast("string").alias("ticker"), F.date_add(F.lit("2017-01-01").cast("date"), (F.col("id") * 13 % 97).cast("int")).alias("trade_date")).distinct()
    out = os.path.join(scratch(), "sorted")
    write_sorted_csv(df, out, ["ticker", "trade_date"])
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [l for p in parts for l in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    keys = [tuple(l.split(",")) for l in lines]
    assert keys == sorted(keys) and len(keys) == df.count()


def test_external_table_and_scoped_views(spark):
    folder = os.path.join(scratch(), "table")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("A,NYSE,Acme,Tech,Chips\n")
    register_csv_table(spark, "companies_ext", schemas.STOCKS, folder)
    assert spark.table("companies_ext").count() == 1
    spark.sql("DROP TABLE companies_ext")
    assert os.path.exists(os.path.join(folder, "a.csv"))
    with scoped_views(spark, tmp_view=spark.range(3)):
        assert spark.sql("select count(*) from tmp_view").collect()[0][0] == 3
    assert not spark.catalog.tableExists("tmp_view")
