"""Scheduling jobs: the twice-daily data intervals of the batch runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.time import as_utc, epoch_micros, ntz_literal
from quotecraft.operators import intervals
from quotecraft.plans.marts import RUN_CLOCK
from quotecraft.sources.tables import scan_table


def assign_interval(spark: SparkSession, root: str) -> DataFrame:
    """Tag every gold quote with the twice-daily UTC interval its instant falls in."""
    raw = scan_table(spark, root, "raw_gold").select("symbol", "timestamp")
    return intervals.assign_interval(raw).select("symbol", "timestamp", "interval_start", "interval_end")


def quotes_per_interval(spark: SparkSession, root: str) -> DataFrame:
    """Quote count and highest price per gold series and currency in each interval."""
    raw = scan_table(spark, root, "raw_gold").select("symbol", "currency", "timestamp", "price")
    return (intervals.assign_interval(raw)
            .groupBy("symbol", "currency", "interval_start", "interval_end")
            .agg(F.count(F.lit(1)).alias("quotes"), F.max("price").alias("max_price")))


def interval_spine_catchup(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Every run interval each series must be processed for, from its earliest date (catch-up)."""
    return intervals.interval_spine(scan_table(spark, root, "interval_bounds"), as_of, catchup=True)


def interval_spine_no_catchup(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """The run intervals each series gets when past intervals are skipped."""
    return intervals.interval_spine(scan_table(spark, root, "interval_bounds"), as_of, catchup=False)


def backfill_plan(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """The stretches of past run intervals in which a series has no quotes, for catch-up runs to refill."""
    past = interval_spine_catchup(spark, root, as_of).where(F.col("interval_end") <= ntz_literal(as_utc(as_of)))
    gold = scan_table(spark, root, "raw_gold").select(F.col("symbol").alias("series"), epoch_micros(F.col("timestamp")).alias("micros"))
    coin = scan_table(spark, root, "raw_coin").select(F.col("fsym").alias("series"), F.unix_micros("create_at_bi").alias("micros"))
    return intervals.unfilled_stretches(past, gold.unionAll(coin))
