"""As-of lookups and change snapshots over hourly buckets, for any number of series.

All lookups run over the hourly relation, which holds at most one bucket per
key and hour (8,784 a year), so a busy series cannot skew them. Each lookup
is ``max`` / ``max_by`` keyed by series: fixed-width partial hash aggregates
that combine map-side, where a sort-and-limit per series would sort. The one
window (previous bucket) shares its hash partitioning with the aggregate
that follows it, so a snapshot costs a single shuffle of the hourly rows.

``max_by(price, hour)`` keeps a null price when the latest hour had only
null quotes, and ignores rows whose ordering value is null, which is how an
``at or before`` condition is applied inside the aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.functions.change import pct_change, trend_colors
from quotecraft.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_of_ntz, ntz_literal

TS = "rounded_timestamp"


def latest_price(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """The latest bucket of every key and its price (top-1 by hour, descending).

    ``hourly`` has one row per key and hour; buckets with a null hour are ignored.
    """
    ts = F.col(TS)
    return (hourly.where(ts.isNotNull())
            .groupBy(*keys).agg(F.max(ts).alias(TS), F.max_by("price", ts).alias("price")))


def price_as_of(hourly: DataFrame, keys: list[str], anchor: datetime) -> DataFrame:
    """Backward as-of lookup: the latest bucket at or before ``anchor``, however old.

    Keys whose first bucket is after the anchor give no row.
    """
    ts = F.col(TS)
    return (hourly.where(ts.isNotNull() & (ts <= ntz_literal(anchor)))
            .groupBy(*keys).agg(F.max(ts).alias(TS), F.max_by("price", ts).alias("price")))


def with_previous(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``prev_ts`` and ``prev_price``: the latest bucket strictly before each bucket of its key.

    One window partitioned by key; gaps are allowed, so the previous bucket
    may be many hours back.
    """
    w = Window.partitionBy(*keys).orderBy(TS)
    return (hourly.where(F.col(TS).isNotNull())
            .withColumn("prev_ts", F.lag(TS).over(w))
            .withColumn("prev_price", F.lag("price").over(w)))


def previous_price(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the bucket just before its latest one (``prev_ts``, ``prev_price``)."""
    ts = F.col(TS)
    return (with_previous(hourly, keys).groupBy(*keys)
            .agg(F.max_by("prev_ts", ts).alias("prev_ts"), F.max_by("prev_price", ts).alias("prev_price"))
            .where(F.col("prev_ts").isNotNull()))


def change_snapshot(hourly: DataFrame, keys: list[str], anchor: datetime, prefix: str,
                    precision: int = 5, on_error: str = "null") -> DataFrame:
    """Current price against the anchor and against the previous bucket, one row per key.

    * current: the key's latest bucket (no upper time limit);
    * previous: the latest bucket before the current one;
    * base: the latest bucket at or before ``anchor``.

    A key with a single bucket, or none at or before the anchor, gives no row.
    A bucket with a null price still counts and gives a null change. Columns:
    the keys, then ``<prefix>_time, <prefix>_price, <prefix>_price_timestamp,
    current_price, current_price_timestamp, prev_hr_price,
    prev_hr_price_timestamp, one-day-change, one-hr-change`` and four colours.
    """
    at = ntz_literal(anchor)
    ts = F.col(TS)
    base_ts = F.when(ts <= at, ts)
    snap = with_previous(hourly, keys).groupBy(*keys).agg(
        F.max(ts).alias("cur_ts"),
        F.max_by("price", ts).alias("cur_price"),
        F.max_by("prev_ts", ts).alias("prev_ts"),
        F.max_by("prev_price", ts).alias("prev_price"),
        F.max(base_ts).alias("base_ts"),
        F.max_by("price", base_ts).alias("base_price"),
    ).where(F.col("base_ts").isNotNull() & F.col("prev_ts").isNotNull())
    day = pct_change(F.col("cur_price"), F.col("base_price"), precision, on_error)
    hour = pct_change(F.col("cur_price"), F.col("prev_price"), precision, on_error)
    return snap.select(
        *keys,
        at.alias(f"{prefix}_time"),
        F.col("base_price").alias(f"{prefix}_price"),
        F.col("base_ts").alias(f"{prefix}_price_timestamp"),
        F.col("cur_price").alias("current_price"),
        F.col("cur_ts").alias("current_price_timestamp"),
        F.col("prev_price").alias("prev_hr_price"),
        F.col("prev_ts").alias("prev_hr_price_timestamp"),
        day.alias("one-day-change"),
        hour.alias("one-hr-change"),
    ).select("*", *trend_colors(F.col("`one-day-change`"), "day"), *trend_colors(F.col("`one-hr-change`"), "hr"))


def combine_points(anchor_points: DataFrame, current: DataFrame, previous: DataFrame, keys: list[str]) -> DataFrame:
    """Put the per-key base, current and previous lookups side by side.

    An inner join on the keys: a key missing from any input gives no row, as
    a cross join of one-row relations would for a single series. Null keys
    match each other.
    """
    out = anchor_points
    for other in (current, previous):
        named = other.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        out = out.join(named, same).drop(*[f"_{k}" for k in keys])
    return out


def hourly_changes(hourly: DataFrame, keys: list[str], precision: int = 5, on_error: str = "null") -> DataFrame:
    """Percent change of every bucket against the previous existing bucket of its key."""
    change = pct_change(F.col("price"), F.col("prev_price"), precision, on_error)
    return (with_previous(hourly, keys)
            .where(F.col("prev_ts").isNotNull())
            .select(*keys, TS, "price",
                    F.col("prev_ts").alias("prev_rounded_timestamp"),
                    F.col("prev_price"),
                    change.alias("hr_change"))
            .select("*", *trend_colors(F.col("hr_change"), "hr")))


def hour_gaps(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Every stretch of missing hours between consecutive buckets of a key.

    ``missing_hours`` counts whole hours strictly between the two buckets, so
    a two-hour step gives 1; time before the first or after the last bucket
    is not a gap.
    """
    step = micros_of_ntz(F.col(TS)) - micros_of_ntz(F.col("prev_ts"))
    return (with_previous(hourly.select(*keys, TS, F.lit(None).cast("double").alias("price")), keys)
            .where(F.col("prev_ts").isNotNull() & (step > F.lit(MICROS_PER_HOUR)))
            .select(*keys,
                    F.col("prev_ts").alias("gap_start"),
                    F.col(TS).alias("gap_end"),
                    (F.floor(step / F.lit(MICROS_PER_HOUR)) - F.lit(1)).cast("long").alias("missing_hours")))


def time_gap(later: Column, earlier: Column) -> Column:
    """``later - earlier`` between two wall times, in whole seconds."""
    return ((micros_of_ntz(later) - micros_of_ntz(earlier)) / F.lit(MICROS_PER_SECOND)).cast("long")
