"""Daily open, high, low and close prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.operators.hourly import FEED_KEYS


def daily_candles(staged: DataFrame, keys: list[str] = FEED_KEYS) -> DataFrame:
    """One row per key and local day with ``open_price, high_price, low_price, close_price``.

    Quotes without a time or with a null, NaN or negative price are left out.
    Where several quotes share the first or last instant of a day, the highest
    counts. Quotes are reduced per instant and then per day, both partly before
    the shuffle, so a hot series never gathers its raw rows in one task.
    """
    price = F.col("price")
    usable = staged.where(F.col("timestamp").isNotNull() & (price >= 0) & ~F.isnan(price))
    instants = usable.groupBy(*keys, "timestamp").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    return instants.groupBy(*keys, F.to_date("timestamp").alias("day")).agg(
        F.min_by("high", "timestamp").alias("open_price"), F.max("high").alias("high_price"),
        F.min("low").alias("low_price"), F.max_by("high", "timestamp").alias("close_price"))
