"""The five market marts as presets over the generic operators.

* ``btc_and_gold_price``: every staged quote of both feeds, duplicates kept;
* ``btc_price_hr`` / ``gold_price_hr``: hourly maxima per series;
* ``btc_price_day_and_hr_change``: current coin price against the 00:00 UTC
  open and against the previous bucket;
* ``gold_price_day_and_hr_change``: current gold price against the 03:00
  local close and against the previous bucket.

Every mart is keyed by series, so one definition serves any number of coins,
metals, venues and currencies.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.time import LOCAL_ZONE, close_anchor, open_anchor
from quotecraft.operators.asof import change_snapshot
from quotecraft.operators.hourly import FEED_KEYS, HOURLY_COLUMNS, SERIES_KEYS, hourly_max
from quotecraft.operators.staging import stage_btc, stage_gold, union_prices

# Clock at which the stored history is replayed when no clock is given: the
# minute after the last hourly poll of the delivered tables.
RUN_CLOCK = datetime(2026, 1, 26, 5, 10, tzinfo=timezone.utc)

CHANGE_MARTS = ("btc_price_day_and_hr_change", "gold_price_day_and_hr_change")
MART_NAMES = ("btc_and_gold_price", "btc_price_hr", "gold_price_hr", *CHANGE_MARTS)

# Change precision and error policy of the snapshot marts. A zero base or a
# move beyond +-999.99% gives a null change for that series only.
CHANGE_PRECISION = 5
CHANGE_ON_ERROR = "null"


def btc_and_gold_price_mart(raw_gold: DataFrame, raw_coin: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return union_prices(stage_gold(raw_gold, zone), stage_btc(raw_coin, zone))


def btc_price_hr_mart(raw_coin: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return hourly_max(stage_btc(raw_coin, zone, with_hour=True), SERIES_KEYS).select(*HOURLY_COLUMNS)


def gold_price_hr_mart(raw_gold: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return hourly_max(stage_gold(raw_gold, zone, with_hour=True), SERIES_KEYS).select(*HOURLY_COLUMNS)


def btc_change_mart(btc_hourly: DataFrame, as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE) -> DataFrame:
    """Coin snapshot: the day opens at midnight UTC (07:00 in Bangkok)."""
    return change_snapshot(btc_hourly, SERIES_KEYS, open_anchor(as_of, zone), "open",
                           CHANGE_PRECISION, CHANGE_ON_ERROR)


def gold_change_mart(gold_hourly: DataFrame, as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE) -> DataFrame:
    """Gold snapshot: the day closes at 03:00 local time."""
    return change_snapshot(gold_hourly, SERIES_KEYS, close_anchor(as_of, zone), "close",
                           CHANGE_PRECISION, CHANGE_ON_ERROR)


def feed_hourly(raw_gold: DataFrame, raw_coin: DataFrame, zone: str = LOCAL_ZONE,
                keep_null_hour: bool = False) -> DataFrame:
    """Hourly maxima of both feeds keyed by ``type, series, currency, unit``."""
    staged = union_prices(stage_gold(raw_gold, zone, with_hour=True), stage_btc(raw_coin, zone, with_hour=True))
    return hourly_max(staged, FEED_KEYS, keep_null_hour=keep_null_hour)


def with_type(df: DataFrame, type_: str) -> DataFrame:
    return df.select(F.lit(type_).alias("type"), "*")
