"""Hourly maxima per series and local hour.

An hour's price is the largest non-null quote in it, not its last quote.
The aggregate is partial (map-side combine), so a hot series with many quotes
per hour shuffles one row per task and hour, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.functions.time import MICROS_PER_HOUR, floor_hour, micros_of_ntz

SERIES_KEYS = ["series", "currency", "unit"]
FEED_KEYS = ["type", "series", "currency", "unit"]
HOURLY_COLUMNS = ["series", "price", "currency", "unit", "rounded_timestamp"]


def with_hour(staged: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``rounded_timestamp``: the local time floored to its hour (10:59:59 gives 10:00).

    Staged rows that already carry it (staged ``with_hour``) are left as they are.
    """
    if "rounded_timestamp" in staged.columns:
        return staged
    return staged.withColumn("rounded_timestamp", floor_hour(F.col(ts)))


def hourly_max(staged: DataFrame, keys: list[str] = SERIES_KEYS, ts: str = "timestamp",
               keep_null_hour: bool = True) -> DataFrame:
    """``max(price)`` per key and local hour over all history; empty hours get no row.

    Rows with a null time form one bucket with a null hour per key when
    ``keep_null_hour`` is set, and are dropped otherwise.
    """
    rows = with_hour(staged, ts).select(*keys, "price", "rounded_timestamp")
    if not keep_null_hour:
        rows = rows.where(F.col("rounded_timestamp").isNotNull())
    return rows.groupBy(*keys, "rounded_timestamp").agg(F.max("price").alias("price"))


def order_by_hour(hourly: DataFrame, ts: str = "rounded_timestamp") -> list[Column]:
    """Sort order of a stored hourly mart: ascending hour, nulls last.

    The remaining key columns break ties, so range partitioning can split one
    hour held by many series across tasks instead of sending it to one.
    """
    ties = [c for c in ("type", "series", "currency", "unit") if c in hourly.columns]
    return [F.asc_nulls_last(ts), *[F.asc_nulls_last(c) for c in ties]]


def moving_high(hourly: DataFrame, keys: list[str] = SERIES_KEYS, hours: int = 24, block_hours: int = 720) -> DataFrame:
    """Add ``high_<hours>h``: the highest price of the key in the ``hours`` hours up to each bucket.

    The span is measured in time, so missing hours are not made up for by older
    ones. A key's history is worked on in blocks of ``block_hours``; the last
    hours of a block are copied into the next one, which needs them too. Buckets
    of null hour are left out.
    """
    hour = F.floor(micros_of_ntz(F.col("rounded_timestamp")) / F.lit(MICROS_PER_HOUR))
    block = lambda h: F.floor(h / F.lit(max(block_hours, hours)))
    dealt = (hourly.where(F.col("rounded_timestamp").isNotNull()).withColumn("_hour", hour)
             .withColumn("_block", F.explode(F.array_distinct(F.array(block(F.col("_hour")), block(F.col("_hour") + hours - 1))))))
    last = Window.partitionBy(*keys, "_block").orderBy("_hour").rangeBetween(1 - hours, 0)
    return (dealt.withColumn(f"high_{hours}h", F.max("price").over(last))
            .where(F.col("_block") == block(F.col("_hour"))).drop("_hour", "_block"))


def merge_hourly_max(stored: DataFrame, batch: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Merge two hourly-maximum relations key by key, keeping the larger price.

    A key on one side only is kept as it is; a null price yields to the other
    side, and null key values match each other. The merge is idempotent:
    merging the same batch again changes nothing. It is a union and one
    partial aggregate, not a join, so no key can skew a join task.

    Adds ``changed``: true for keys that are new or whose price moved, the
    only rows a store has to rewrite.
    """
    k = [*keys, "rounded_timestamp"]
    old = stored.select(*k, "price", F.lit(True).alias("_in_stored"), F.col("price").alias("_stored_price"))
    new = batch.select(*k, "price", F.lit(False).alias("_in_stored"), F.lit(None).cast("double").alias("_stored_price"))
    merged = old.unionByName(new).groupBy(*k).agg(
        F.max("price").alias("price"),
        F.max("_in_stored").alias("_in_stored"),
        F.max("_stored_price").alias("_stored_price"),
    )
    changed = ~F.col("_in_stored") | ~F.col("price").eqNullSafe(F.col("_stored_price"))
    return merged.select(*k, "price", changed.alias("changed"))
