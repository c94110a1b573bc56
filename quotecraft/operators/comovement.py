"""How closely the daily changes of series follow those of benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.operators.hourly import FEED_KEYS


def daily_returns(candles: DataFrame, keys: list[str] = FEED_KEYS) -> DataFrame:
    """``keys, day, change``: each close over that of the calendar day before, minus one; both must be above 0."""
    before = Window.partitionBy(*keys).orderBy("day")
    steps = candles.where("close_price > 0").select(
        *keys, "day", "close_price", F.lag(F.struct("day", "close_price")).over(before).alias("last"))
    return steps.where("datediff(day, last.day) = 1").select(*keys, "day", (F.col("close_price") / F.col("last.close_price") - 1).alias("change"))


def comovement(returns: DataFrame, benchmarks: DataFrame, keys: list[str] = FEED_KEYS, least_days: int = 3) -> DataFrame:
    """Pearson correlation of every series with every benchmark over the days on which both changed.

    ``benchmarks`` has ``benchmark, day, follows``, one row per benchmark and
    day. Pairs with fewer than ``least_days`` such days are left out. The
    correlation is null where one side's changes are all equal.
    """
    both = returns.join(benchmarks, "day")
    flat = (F.min("change") == F.max("change")) | (F.min("follows") == F.max("follows"))
    # Not corr(), which divides by zero where a side is flat.
    correlation = F.try_divide(F.covar_pop("change", "follows"), F.stddev_pop("change") * F.stddev_pop("follows"))
    return both.groupBy(*keys, "benchmark").agg(
        F.count("*").alias("days"), F.when(~flat, correlation).alias("correlation")).where(F.col("days") >= least_days)
