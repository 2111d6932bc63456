"""Explicit schemas of the inputs and fixed column lists.

Reading with a declared schema (instead of inference) keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 5)
PERCENT = T.DecimalType(28, 5)

BAR_FEED = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("open", PRICE, True),
        T.StructField("close", PRICE, True),
        T.StructField("adj_close", PRICE, True),
        T.StructField("low", PRICE, True),
        T.StructField("high", PRICE, True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# A bar table kept by upserts: the feed's columns, the batch that added the record, and the folder it lies in.
BAR_STORE = T.StructType(
    [
        *BAR_FEED.fields,
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("trade_year", T.IntegerType(), True),
    ]
)

# The eight columns of a headerless price file, in file order.
PRICES = T.StructType([f for f in BAR_FEED.fields if f.name != "received_at"])

LISTINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("sector", T.StringType(), True),
        T.StructField("industry", T.StringType(), True),
        T.StructField("row_order", T.LongType(), True),
    ]
)

# The five columns of a headerless company file, in file order.
STOCKS = T.StructType([f for f in LISTINGS.fields if f.name != "row_order"])

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

BAR_COLUMNS = [f.name for f in BAR_FEED.fields]
BAR_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]
# Values every report needs; a record missing one is rejected by curation.
REQUIRED_BAR_VALUES = ["open", "close", "low", "high", "volume"]
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
COMPANY_COLUMNS = [f.name for f in STOCKS.fields]
