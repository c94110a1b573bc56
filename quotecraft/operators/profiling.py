"""Operational profiles of the feeds: response outcomes, load delays, coverage, repeats.

All are single partial aggregates (or plain filters), so a hot feed or series
is combined map-side before any shuffle. The approximate ones use mergeable
sketches (quantile summaries, HyperLogLog++) whose size does not grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.time import epoch_micros, seconds_between, utc_date
from quotecraft.sources.landing import outcome, quarantined_responses

QUANTILE_ACCURACY = 10_000  # relative rank error 1/10,000


def response_status_daily(landed: DataFrame) -> DataFrame:
    """Landed responses per feed, UTC day and outcome, with distinct endpoints."""
    return (landed
            .select("source", utc_date(F.col("fetched_at")).alias("day"),
                    outcome(F.col("status"), F.col("body")).alias("outcome"), "endpoint")
            .groupBy("source", "day", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("endpoint").alias("endpoints")))


def quarantine_daily(landed: DataFrame) -> DataFrame:
    """Held-back responses per feed, UTC day and reason, with distinct endpoints.

    Separates malformed bodies from quota exhaustion and vendor errors.
    """
    held = quarantined_responses(landed, ("fetched_at", "endpoint"))
    return (held.select("source", utc_date(F.col("fetched_at")).alias("day"), "reason", "endpoint")
            .groupBy("source", "day", "reason")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("endpoint").alias("endpoints")))


def load_delay_seconds(raw_gold: DataFrame) -> F.Column:
    """Load stamp minus quote instant, in whole seconds (fractions truncated)."""
    return seconds_between(F.unix_micros(F.col("create_at_bi")), epoch_micros(F.col("timestamp")))


def late_loads(raw_gold: DataFrame, threshold_seconds: int = 7200) -> DataFrame:
    """Quotes loaded more than ``threshold_seconds`` after they were quoted, one row per copy."""
    delay = load_delay_seconds(raw_gold)
    # Compared in microseconds: the whole seconds reported hide a fraction beyond the threshold.
    late = F.unix_micros("create_at_bi") - epoch_micros(F.col("timestamp")) > F.lit(threshold_seconds * 1_000_000)
    return (raw_gold.where(F.col("timestamp").isNotNull() & late)
            .select("symbol", "currency", "timestamp", "create_at_bi", delay.alias("delay_seconds")))


def load_latency_quantiles(raw_gold: DataFrame, group: str = "metal",
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate load-delay quantiles per ``group`` with the exact row count.

    ``percentile_approx`` keeps a quantile summary per task and merges them,
    so its memory is fixed whatever the group's size.
    """
    delay = load_delay_seconds(raw_gold)
    rows = raw_gold.where(F.col(group).isNotNull() & F.col("timestamp").isNotNull()).select(group, delay.alias("delay"))
    q = F.percentile_approx("delay", list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(group, "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]))


def approx_active_series(staged_days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per feed type and day, with exact quote counts.

    ``staged_days`` has ``type, day, series``. HyperLogLog++ at ``rsd`` = 1%
    keeps a fixed 16K-register sketch per group.
    """
    return (staged_days.groupBy("type", "day")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.approx_count_distinct("series", rsd).cast("long").alias("approx_series")))


def repeated_rows(df: DataFrame, report: list[str]) -> DataFrame:
    """Groups of rows equal in every column (null matching null) that occur more than once.

    Returns the ``report`` columns of each group and ``copies``. Almost all
    rows are distinct, so a 64-bit hash of each is counted first; only rows
    whose hash repeats are shuffled in full, and grouping them by all columns
    removes chance matches.
    """
    cols = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return (hashed.join(again, "_hash", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(*report, "copies"))
