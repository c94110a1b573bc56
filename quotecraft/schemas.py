"""Explicit schemas of the stored tables and of the response payloads.

Decoding with a fixed schema means one odd payload can never change a table's
column types, which schema inference per file would.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 23 quote fields of a gold quote, in their stored order.
GOLD_QUOTE_FIELDS: list[tuple[str, object]] = [
    ("timestamp", LongType()),
    ("metal", StringType()),
    ("currency", StringType()),
    ("exchange", StringType()),
    ("symbol", StringType()),
    ("prev_close_price", DoubleType()),
    ("open_price", DoubleType()),
    ("low_price", DoubleType()),
    ("high_price", DoubleType()),
    ("open_time", LongType()),
    ("price", DoubleType()),
    ("ch", DoubleType()),
    ("chp", DoubleType()),
    ("ask", DoubleType()),
    ("bid", DoubleType()),
    ("price_gram_24k", DoubleType()),
    ("price_gram_22k", DoubleType()),
    ("price_gram_21k", DoubleType()),
    ("price_gram_20k", DoubleType()),
    ("price_gram_18k", DoubleType()),
    ("price_gram_16k", DoubleType()),
    ("price_gram_14k", DoubleType()),
    ("price_gram_10k", DoubleType()),
]

GOLD_QUOTE = StructType([StructField(n, t, True) for n, t in GOLD_QUOTE_FIELDS])
GOLD_QUOTE_COLUMNS = [n for n, _ in GOLD_QUOTE_FIELDS]

RAW_GOLD = StructType(GOLD_QUOTE.fields + [StructField("create_at_bi", TimestampType(), True)])
RAW_GOLD_COLUMNS = RAW_GOLD.fieldNames()

COIN_QUOTE = StructType([
    StructField("USD", DoubleType(), True),
    StructField("THB", DoubleType(), True),
])

RAW_COIN = StructType([
    StructField("fsym", StringType(), True),
    StructField("USD", DoubleType(), True),
    StructField("THB", DoubleType(), True),
    StructField("create_at_bi", TimestampType(), True),
])

FX_BODY = StructType([
    StructField("timestamp", LongType(), True),
    StructField("base", StringType(), True),
    StructField("rates", MapType(StringType(), DoubleType(), True), True),
])

FX_SNAPSHOT = StructType([
    StructField("base", StringType(), True),
    StructField("snapshot", StringType(), True),
    StructField("timestamp", LongType(), True),
    StructField("rates", MapType(StringType(), DoubleType(), True), True),
    StructField("create_at_bi", TimestampType(), True),
])

LANDED = StructType([
    StructField("response_id", LongType(), True),
    StructField("source", StringType(), True),
    StructField("endpoint", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
])

STAGED = StructType([
    StructField("type", StringType(), True),
    StructField("series", StringType(), True),
    StructField("price", DoubleType(), True),
    StructField("currency", StringType(), True),
    StructField("unit", StringType(), True),
    StructField("timestamp", TimestampNTZType(), True),
])

HOURLY = StructType([
    StructField("series", StringType(), True),
    StructField("price", DoubleType(), True),
    StructField("currency", StringType(), True),
    StructField("unit", StringType(), True),
    StructField("rounded_timestamp", TimestampNTZType(), True),
])

CHANGE = DecimalType(5, 2)

INTERVAL_BOUNDS = StructType([
    StructField("series", StringType(), True),
    StructField("earliest", TimestampNTZType(), True),
    StructField("latest", TimestampNTZType(), True),
])
