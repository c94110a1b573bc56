"""Monitoring jobs: freshness, the feeds-ready gate, repeats, late loads and coverage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.functions.time import epoch_to_instant, utc_date
from quotecraft.operators import profiling, quality
from quotecraft.plans.marts import RUN_CLOCK
from quotecraft.schemas import RAW_GOLD_COLUMNS
from quotecraft.sources.tables import scan_table

# Time of the last transform run, when the gate is asked without one.
LAST_REFRESH = datetime(2026, 1, 26, 4, 0, tzinfo=timezone.utc)


def source_freshness(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Age of the newest load in each raw price table; warns beyond two hours, never errors."""
    coin = quality.source_freshness(scan_table(spark, root, "raw_coin"), "bitcoin", "create_at_bi", as_of)
    gold = quality.source_freshness(scan_table(spark, root, "raw_gold"), "gold", "create_at_bi", as_of)
    return coin.unionByName(gold)


def series_freshness(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Freshness per price series, so one stale series among thousands is visible."""
    gold = quality.series_freshness(scan_table(spark, root, "raw_gold"), "gold", "symbol", "create_at_bi", as_of)
    coin = quality.series_freshness(scan_table(spark, root, "raw_coin"), "btc", "fsym", "create_at_bi", as_of)
    return gold.unionByName(coin)


def feeds_ready_gate(spark: SparkSession, root: str, since: datetime = LAST_REFRESH) -> DataFrame:
    """Whether every required price feed has loaded new rows since the last refresh."""
    loads = {"bitcoin": scan_table(spark, root, "raw_coin"), "gold": scan_table(spark, root, "raw_gold")}
    return quality.feeds_ready(loads, "create_at_bi", since)


def repeated_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw gold rows appended more than once (equal in all 24 columns), with their copy count."""
    raw = scan_table(spark, root, "raw_gold").select(*RAW_GOLD_COLUMNS)
    return profiling.repeated_rows(raw, ["symbol", "timestamp", "price", "create_at_bi"])


def late_gold_loads(spark: SparkSession, root: str) -> DataFrame:
    """Gold quotes loaded more than two hours after they were quoted."""
    return profiling.late_loads(scan_table(spark, root, "raw_gold"))


def load_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 gold load delay per metal, with exact row counts."""
    return profiling.load_latency_quantiles(scan_table(spark, root, "raw_gold"))


def approx_active_series_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct series quoted per feed per UTC day, with exact quote counts."""
    gold = (scan_table(spark, root, "raw_gold")
            .where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
            .select(F.lit("gold").alias("type"), utc_date(epoch_to_instant(F.col("timestamp"))).alias("day"),
                    F.col("symbol").alias("series")))
    coin = (scan_table(spark, root, "raw_coin")
            .select(F.lit("btc").alias("type"), utc_date(F.col("create_at_bi")).alias("day"),
                    F.col("fsym").alias("series")))
    return profiling.approx_active_series(gold.unionByName(coin))


def quarantine_daily(spark: SparkSession, root: str) -> DataFrame:
    """Held-back responses per feed, UTC day and reason."""
    return profiling.quarantine_daily(scan_table(spark, root, "landed_responses"))


def response_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses per feed, UTC day and outcome, with distinct endpoints."""
    return profiling.response_status_daily(scan_table(spark, root, "landed_responses"))
