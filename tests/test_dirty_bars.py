"""Text bars: casting, malformed rows, duplicates and zero prices."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.bars import latest_per_key
from marketframe.operators.returns import period_return
from marketframe.sources.files import cast_prices, drop_malformed
from tests.helpers import dec, tuples

# (row_order, ticker, date, close) as text, with deliberately broken values.
DIRTY = [
    (1, "DUP", "2017-01-03", "10"),
    (2, "DUP", "2017-01-03", "20"),
    (3, "DUP", "2017-01-04", "30"),
    (4, "BAD", "2017-13-01", "10"),
    (5, "BAD", "2017-01-04", "abc"),
    (6, "ZERO", "2017-01-03", "0"),
    (7, "ZERO", "2017-01-04", "5"),
]


def test_malformed_dropped_before_the_last_row_wins(spark):
    schema = T.StructType(
        [T.StructField("row_order", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("ticker", "open", "close", "adj_close", "low", "high", "volume", "trade_date")]
    )
    rows = [(ro, t, None, c, None, None, None, None, dd) for ro, t, dd, c in DIRTY]
    typed = cast_prices(spark.createDataFrame(rows, schema))
    clean = drop_malformed(typed, ["trade_date", "close"])
    latest = latest_per_key(clean, ["ticker", "trade_date"], "row_order", ["close"])
    got = tuples(period_return(latest, "all").select("ticker", "change_pct"), ["ticker"])
    assert got == [("DUP", dec(50)), ("ZERO", None)]


def test_cast_accepts_unpadded_dates_and_rounds_half_up(spark):
    schema = "ticker string, open string, close string, adj_close string, low string, high string, volume string, trade_date string"
    df = spark.createDataFrame([("X", "1.000005", "2.5e1", None, None, None, "7", "2018-6-8")], schema)
    r = cast_prices(df).collect()[0]
    assert r["open"] == dec("1.00001") and r["close"] == dec(25) and r["volume"] == 7
    assert str(r["trade_date"]) == "2018-06-08"
    assert cast_prices(df.withColumn("trade_date", F.lit("2018-02-30"))).collect()[0]["trade_date"] is None
