"""Data-quality checks, source freshness and the feeds-ready gate.

Each check returns the offending rows, so an empty result is a pass and a
null predicate is never a violation. ``quality_report`` folds checks into one
``pass`` / ``warn`` / ``error`` row each; callers publish only when no row is
``error``. Summaries are single aggregates: one scan per table, however many
predicates are counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotecraft.functions.time import (
    LOCAL_ZONE,
    from_local,
    hour_of,
    instant_micros,
    seconds_between,
    utc_wall,
)
from quotecraft.operators.asof import time_gap

TWO_HOURS_SECONDS = 7200


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null (error severity in the transform)."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """One row per value of ``col`` outside ``values`` with its row count ``n``; null passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is below zero; zero and null pass."""
    return df.where(F.col(col) < 0)


def check_gap(snapshot: DataFrame, expected_seconds: int = 3600) -> DataFrame:
    """Snapshot rows whose current and previous buckets are not ``expected_seconds`` apart."""
    gap = time_gap(F.col("current_price_timestamp"), F.col("prev_hr_price_timestamp"))
    return snapshot.withColumn("gap_seconds", gap).where(F.col("gap_seconds") != expected_seconds)


def anchor_hour_utc(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """Hour of day in UTC of a local wall time."""
    return hour_of(utc_wall(from_local(wall, zone)))


def check_anchor_hour(snapshot: DataFrame, col: str, hour: int, zone: str | None = None) -> DataFrame:
    """Snapshot rows whose anchor ``col`` is not in ``hour``.

    With ``zone`` the local wall time is first converted to UTC (the coin open
    must be midnight UTC); without it the local hour is checked (the gold
    close must be 03:00 local).
    """
    h = anchor_hour_utc(F.col(col), zone) if zone else hour_of(F.col(col))
    return snapshot.where(h != hour)


def age_seconds(loaded_at: Column, as_of: datetime) -> Column:
    """Whole seconds from ``loaded_at`` to the clock ``as_of``."""
    return seconds_between(F.lit(instant_micros(as_of)), F.unix_micros(loaded_at))


def freshness_status(age: Column, warn_after: int = TWO_HOURS_SECONDS, error_after: int | None = None) -> Column:
    """``pass`` up to ``warn_after`` seconds, then ``warn`` (``error`` past ``error_after``).

    An unknown age (empty table) warns.
    """
    status = F.when(age.isNull(), F.lit("warn"))
    if error_after is not None:
        status = status.when(age > error_after, F.lit("error"))
    return status.when(age > warn_after, F.lit("warn")).otherwise(F.lit("pass"))


def source_freshness(df: DataFrame, source: str, loaded_at: str, as_of: datetime,
                     warn_after: int = TWO_HOURS_SECONDS, error_after: int | None = None) -> DataFrame:
    """Age of the newest load of a table: one row ``source, max_loaded_at, age_seconds, status``.

    A global aggregate, so an empty table still gives its row (with nulls).
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = age_seconds(F.col("max_loaded_at"), as_of)
    return newest.select(
        F.lit(source).alias("source"),
        "max_loaded_at",
        age.alias("age_seconds"),
        freshness_status(age, warn_after, error_after).alias("status"),
    )


def series_freshness(df: DataFrame, type_: str, series: str, loaded_at: str, as_of: datetime,
                     warn_after: int = TWO_HOURS_SECONDS) -> DataFrame:
    """Freshness per series: ``type, series, rows, max_loaded_at, age_seconds, status``.

    One partial aggregate keyed by series, so a hot series is combined
    map-side and thousands of series cost one shuffle of one row each per task.
    """
    agg = (df.where(F.col(series).isNotNull())
             .groupBy(F.col(series).alias("series"))
             .agg(F.count(F.lit(1)).alias("rows"), F.max(loaded_at).alias("max_loaded_at")))
    age = age_seconds(F.col("max_loaded_at"), as_of)
    return agg.select(F.lit(type_).alias("type"), "series", "rows", "max_loaded_at",
                      age.alias("age_seconds"), freshness_status(age, warn_after).alias("status"))


def feeds_ready(loads: dict[str, DataFrame], loaded_at: str, since: datetime) -> DataFrame:
    """Whether every required feed has loaded rows since the last refresh.

    ``loads`` maps a feed name to its raw table. One row per feed with
    ``new_rows`` (loads strictly after ``since``), ``last_loaded_at`` and
    ``ready``, which is true on every row only when each feed has a new row:
    one feed alone is not enough.
    """
    since_micros = instant_micros(since)
    per_feed = None
    for feed, df in loads.items():
        one = df.agg(
            F.count_if(F.unix_micros(F.col(loaded_at)) > F.lit(since_micros)).alias("new_rows"),
            F.max(loaded_at).alias("last_loaded_at"),
        ).select(F.lit(feed).alias("feed"), "new_rows", "last_loaded_at")
        per_feed = one if per_feed is None else per_feed.unionByName(one)
    everyone = F.min(F.col("new_rows") >= 1).over(_whole())
    return per_feed.withColumn("ready", everyone)


def _whole() -> WindowSpec:
    # One partition over the feed rows: their number is the number of feeds.
    return Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def check_status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def summarize_counts(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Count many row-level predicates over one table in a single aggregate.

    Returns ``check_name, severity, failures, status``, one row per check.
    """
    agg = df.agg(*[F.count_if(pred).alias(name) for name, _, pred in checks])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"), F.col(name).cast("long").alias("failures"))
        for name, sev, _ in checks])).alias("c")).select("c.*")
    return stacked.withColumn("status", check_status(F.col("failures"), F.col("severity")))


def quality_report(summaries: list[DataFrame]) -> DataFrame:
    """Stack check summaries (``check_name, severity, failures, status``) into one report."""
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def summarize_rows(name: str, severity: str, violations: DataFrame) -> DataFrame:
    """One summary row for a check given as a DataFrame of violating rows."""
    return (violations.agg(F.count(F.lit(1)).cast("long").alias("failures"))
            .select(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures")
            .withColumn("status", check_status(F.col("failures"), F.col("severity"))))
