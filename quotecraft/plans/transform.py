"""Transform jobs over a folder of raw tables: staging, marts, lookups and checks.

Every job takes a SparkSession and the folder holding the raw Parquet tables
(``raw_gold``, ``raw_coin``) and returns a DataFrame. Jobs that publish a
table write it under the session's shared working folder and return the
stored rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.time import LOCAL_ZONE, ntz_literal, whole_hours_between
from quotecraft.operators import asof, quality
from quotecraft.operators.candles import daily_candles
from quotecraft.operators.comovement import comovement, daily_returns
from quotecraft.operators.hourly import FEED_KEYS, SERIES_KEYS, hourly_max, moving_high, order_by_hour
from quotecraft.operators.in_force import in_usd_and_thb
from quotecraft.operators.staging import stage_btc, stage_gold, union_prices
from quotecraft.plans import marts
from quotecraft.plans.marts import RUN_CLOCK
from quotecraft.sources.payloads import fx_quotes
from quotecraft.sources.sinks import materialize
from quotecraft.sources.tables import new_run_dir, scan_table

# Local wall time at which ``price_as_of`` looks up prices when none is given.
LOOKUP_TIME = datetime(2026, 1, 20, 12, 0, 0)


# Series whose daily changes others are compared with.
BENCHMARKS = {
    "bitcoin": "type = 'btc' and series = 'BTC'",
    "gold": "type = 'gold' and series = 'HUBX:XAUUSD' and currency = 'USD'",
}


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "raw_gold")


def _coin(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "raw_coin")


# --- staging ---------------------------------------------------------------

def stage_coin_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw coin quotes in the shared staged shape (local quote time, no zone)."""
    return stage_btc(_coin(spark, root))


def stage_gold_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw gold quotes in the shared staged shape (epoch seconds as local wall time)."""
    return stage_gold(_gold(spark, root))


# --- marts -----------------------------------------------------------------

def btc_and_gold_price(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the combined price table (replacing the stored one) and return it."""
    df = marts.btc_and_gold_price_mart(_gold(spark, root), _coin(spark, root))
    return materialize(spark, df, "btc_and_gold_price", "table", new_run_dir(spark, "marts"))


def btc_price_hr(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the hourly coin mart, stored in ascending hour order, and return it."""
    df = marts.btc_price_hr_mart(_coin(spark, root))
    return materialize(spark, df, "btc_price_hr", "table", new_run_dir(spark, "marts"), order_by_hour(df))


def gold_price_hr(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the hourly gold mart, stored in ascending hour order (nulls last), and return it."""
    df = marts.gold_price_hr_mart(_gold(spark, root))
    return materialize(spark, df, "gold_price_hr", "table", new_run_dir(spark, "marts"), order_by_hour(df))


def btc_price_day_and_hr_change(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Coin change snapshot per series at the clock ``as_of``."""
    return marts.btc_change_mart(marts.btc_price_hr_mart(_coin(spark, root)), as_of)


def gold_price_day_and_hr_change(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Gold change snapshot per series at the clock ``as_of``."""
    return marts.gold_change_mart(marts.gold_price_hr_mart(_gold(spark, root)), as_of)


# --- lookups over hourly buckets -----------------------------------------

def price_as_of(spark: SparkSession, root: str, at: datetime = LOOKUP_TIME, zone: str = LOCAL_ZONE) -> DataFrame:
    """For every gold series, the hourly price in force at local wall time ``at``.

    The raw scan is cut at the quote-time bound of ``at``'s hour (plus a day
    of slack for zone rules) so Parquet row groups wholly after it are skipped.
    """
    raw = _gold(spark, root)
    # Quotes after the end of ``at``'s hour cannot fall in a bucket at or before it.
    # The bound is a plain literal on the stored epoch column, so Parquet skips
    # row groups beyond it; a day of slack covers any zone rule.
    end_of_hour = (at.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)).replace(tzinfo=ZoneInfo(zone))
    bound = int(end_of_hour.timestamp()) + 86_400
    raw = raw.where(F.col("timestamp") < F.lit(bound))
    hourly = hourly_max(stage_gold(raw, zone, with_hour=True), SERIES_KEYS, keep_null_hour=False)
    found = asof.price_as_of(hourly, SERIES_KEYS, at)
    age = whole_hours_between(ntz_literal(at), F.col("rounded_timestamp"))
    return found.select(*SERIES_KEYS, "rounded_timestamp", "price", age.alias("age_hours"))


def latest_hourly_price(spark: SparkSession, root: str) -> DataFrame:
    """The latest hourly bucket and its maximum price for every gold and coin series.

    Two partial hash aggregates: raw quotes to hourly maxima (combined
    map-side, so a hot series ships one row per task and hour), then the
    latest bucket per series.
    """
    hourly = marts.feed_hourly(_gold(spark, root), _coin(spark, root))
    return asof.latest_price(hourly, FEED_KEYS).select(*FEED_KEYS, "rounded_timestamp", "price")


def hourly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of every hourly bucket against the previous existing bucket, all history."""
    hourly = marts.feed_hourly(_gold(spark, root), _coin(spark, root))
    return asof.hourly_changes(hourly, FEED_KEYS, marts.CHANGE_PRECISION, "null")


def daily_price_candles(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close price of every gold and coin series per local day, all history."""
    return daily_candles(union_prices(stage_gold(_gold(spark, root)), stage_btc(_coin(spark, root))))


def price_comovement(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily changes of every series follow those of bitcoin and of gold in dollars."""
    run = new_run_dir(spark, "returns")
    returns = materialize(spark, daily_returns(daily_price_candles(spark, root)), "daily_returns", "table", run)
    marks = [returns.where(mark).select(F.lit(name).alias("benchmark"), "day", F.col("change").alias("follows"))
             for name, mark in BENCHMARKS.items()]
    return comovement(returns, marks[0].unionAll(marks[1]))


def moving_day_high(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly price of both feeds beside the highest price of the last 24 hours, all history."""
    hourly = marts.feed_hourly(_gold(spark, root), _coin(spark, root))
    return moving_high(hourly, FEED_KEYS).select(*FEED_KEYS, "rounded_timestamp", "price", "high_24h")


def gold_price_usd_thb(spark: SparkSession, root: str) -> DataFrame:
    """Every gold quote in dollars and baht, at the exchange rate in force when it was quoted."""
    quotes = _gold(spark, root).select("symbol", "metal", "currency", "timestamp", "price")
    dollar = fx_quotes(scan_table(spark, root, "landed_responses")).where("base = 'USD' and rate > 0")
    rates = dollar.groupBy(F.upper("currency").alias("code"), F.col("timestamp").alias("since")).agg(
        F.max_by("rate", "response_id").alias("value"))
    return in_usd_and_thb(quotes, rates)


def hour_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of missing hours between consecutive buckets of each series."""
    hourly = marts.feed_hourly(_gold(spark, root), _coin(spark, root))
    return asof.hour_gaps(hourly, FEED_KEYS)


# --- data tests ------------------------------------------------------------

def _snapshots(spark: SparkSession, root: str, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    btc = marts.with_type(btc_price_day_and_hr_change(spark, root, as_of), "btc")
    gold = marts.with_type(gold_price_day_and_hr_change(spark, root, as_of), "gold")
    return btc, gold


def check_staged_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Error test: staged price and quote time are never null, per model and column."""
    coin = stage_btc(_coin(spark, root))
    gold = stage_gold(_gold(spark, root))

    def four(df: DataFrame, model: str) -> DataFrame:
        s = quality.summarize_counts(df, [
            ("price", "error", F.col("price").isNull()),
            ("timestamp", "error", F.col("timestamp").isNull()),
        ])
        return s.select(F.lit(model).alias("model"), F.col("check_name").alias("column_name"), "failures", "status")

    return four(coin, "stg_select_btc").unionByName(four(gold, "stg_convert_gold_timestamp"))


def check_accepted_types(spark: SparkSession, root: str) -> DataFrame:
    """Error test: every combined row has type 'btc' or 'gold'; one row per other value."""
    prices = marts.btc_and_gold_price_mart(_gold(spark, root), _coin(spark, root))
    counts = materialize(spark, prices.groupBy("type").agg(F.count("*").alias("n")), "rows_per_type", "table", new_run_dir(spark, "checks"))
    return counts.where(F.col("type").isNotNull() & ~F.col("type").isin("btc", "gold"))


def check_gold_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Error test: staged gold quotes with a negative price, one row per copy."""
    staged = stage_gold(_gold(spark, root))
    return quality.check_non_negative(staged, "price").select("series", "currency", "price", "timestamp")


def check_hour_gap(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Warning test: snapshot rows whose current and previous buckets are not one hour apart."""
    btc, gold = _snapshots(spark, root, as_of)
    cols = ["type", *SERIES_KEYS, "current_price_timestamp", "prev_hr_price_timestamp", "gap_seconds"]
    return quality.check_gap(btc).select(*cols).unionByName(quality.check_gap(gold).select(*cols))


def check_anchor_hour(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Warning test: the coin open lies in hour 0 UTC and the gold close in hour 3 local."""
    run = new_run_dir(spark, "snapshots")
    btc, gold = (materialize(spark, df, name, "table", run)
                 for name, df in zip(marts.CHANGE_MARTS, _snapshots(spark, root, as_of), strict=True))
    b = quality.check_anchor_hour(btc, "open_time", 0, zone=LOCAL_ZONE).select(
        "type", *SERIES_KEYS, F.col("open_time").alias("anchor_time"))
    g = quality.check_anchor_hour(gold, "close_time", 3).select(
        "type", *SERIES_KEYS, F.col("close_time").alias("anchor_time"))
    return b.unionByName(g)
