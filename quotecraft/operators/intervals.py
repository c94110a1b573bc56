"""The twice-daily UTC data intervals of the scheduled batch runs.

Intervals alternate without gaps, ``(00:30, 17:00]`` and ``(17:00, 00:30]`` of
the next day, open on the left and closed on the right. Spark's ``window()``
cannot express unequal lengths, so the interval is computed arithmetically on
epoch microseconds; spines are generated per series with ``sequence`` and
``explode``, a map-only step whose size is bounded by the days spanned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    as_utc,
    epoch_micros,
    instant_micros,
    micros_of_ntz,
    ntz_from_micros,
)

# Seconds after UTC midnight at which the two runs of a day start: 00:30 and 17:00.
FIRST_BOUNDARY = 30 * 60
SECOND_BOUNDARY = 17 * 3600

_B1 = FIRST_BOUNDARY * MICROS_PER_SECOND
_B2 = SECOND_BOUNDARY * MICROS_PER_SECOND


def interval_start_micros(m: Column) -> Column:
    """Start of the interval holding instant ``m`` (UTC micros), closed on the right."""
    day = m - F.pmod(m, F.lit(MICROS_PER_DAY))
    tod = F.pmod(m, F.lit(MICROS_PER_DAY))
    return (F.when(tod <= _B1, day - F.lit(MICROS_PER_DAY) + F.lit(_B2))
             .when(tod <= _B2, day + F.lit(_B1))
             .otherwise(day + F.lit(_B2)))


def interval_end_micros(start: Column) -> Column:
    """End of the interval starting at ``start``: the next boundary."""
    tod = F.pmod(start, F.lit(MICROS_PER_DAY))
    return F.when(tod == _B1, start + F.lit(_B2 - _B1)).otherwise(start + F.lit(MICROS_PER_DAY - _B2 + _B1))


def assign_interval(df: DataFrame, epoch_seconds: str = "timestamp") -> DataFrame:
    """Tag rows with ``interval_start`` and ``interval_end`` (UTC wall times) of their instant.

    Rows with a null time are dropped: they belong to no run.
    """
    m = epoch_micros(F.col(epoch_seconds))
    start = interval_start_micros(m)
    return (df.where(m.isNotNull())
              .withColumn("interval_start", ntz_from_micros(start))
              .withColumn("interval_end", ntz_from_micros(interval_end_micros(start))))


def _spine(bounds: DataFrame, first_start: Column, limit: Column, series: str) -> DataFrame:
    """Consecutive intervals from ``first_start`` while their start is at or before ``limit``."""
    first_day = first_start - F.pmod(first_start, F.lit(MICROS_PER_DAY))
    limit_day = limit - F.pmod(limit, F.lit(MICROS_PER_DAY))
    rows = (bounds.select(F.col(series).alias("series"), first_start.alias("_first"), limit.alias("_limit"),
                          first_day.alias("_d0"), limit_day.alias("_d1"))
                  .where(F.col("_first").isNotNull() & (F.col("_first") <= F.col("_limit"))))
    days = rows.select("series", "_first", "_limit",
                       F.explode(F.sequence(F.col("_d0"), F.col("_d1"), F.lit(MICROS_PER_DAY))).alias("_day"))
    starts = days.select("series", "_first", "_limit",
                         F.explode(F.array(F.col("_day") + F.lit(_B1), F.col("_day") + F.lit(_B2))).alias("_s"))
    return (starts.where((F.col("_s") >= F.col("_first")) & (F.col("_s") <= F.col("_limit")))
                  .select("series",
                          ntz_from_micros(F.col("_s")).alias("interval_start"),
                          ntz_from_micros(interval_end_micros(F.col("_s"))).alias("interval_end")))


def interval_spine(bounds: DataFrame, as_of: datetime, catchup: bool = True, series: str = "series",
                   earliest: str = "earliest", latest: str = "latest") -> DataFrame:
    """Every twice-daily run interval each series must be processed for.

    With ``catchup`` the list starts at the interval holding ``earliest``;
    without it, at the interval holding the clock's time of day on the later
    of ``earliest``'s date and the clock's date. The list stops once a start
    passes ``latest`` (or the clock when ``latest`` is null); a null
    ``earliest`` gives no rows.
    """
    now = instant_micros(as_of)
    limit = F.coalesce(micros_of_ntz(F.col(latest)), F.lit(now))
    e = micros_of_ntz(F.col(earliest))
    if catchup:
        first = interval_start_micros(e)
    else:
        utc = as_utc(as_of)
        tod = (utc.hour * 3600 + utc.minute * 60 + utc.second) * MICROS_PER_SECOND + utc.microsecond
        now_day = now - tod
        e_day = e - F.pmod(e, F.lit(MICROS_PER_DAY))
        start_day = F.greatest(e_day, F.lit(now_day))
        first = F.when(e.isNotNull(), interval_start_micros(start_day + F.lit(tod)))
    return _spine(bounds, first, limit, series)


def interval_number(start: Column) -> Column:
    """Intervals counted through: the next one after a start (UTC micros) has the next number."""
    second = F.pmod(start, F.lit(MICROS_PER_DAY)) == _B2
    return F.floor(start / F.lit(MICROS_PER_DAY)) * 2 + second.cast("int")


def number_start(number: Column) -> Column:
    """Start (UTC micros) of the interval with this number."""
    return F.floor(number / 2) * F.lit(MICROS_PER_DAY) + F.when(F.pmod(number, F.lit(2)) == 1, F.lit(_B2)).otherwise(F.lit(_B1))


def unfilled_stretches(schedule: DataFrame, quotes: DataFrame) -> DataFrame:
    """The longest unbroken stretches of scheduled intervals without a quote, per series.

    ``schedule`` has consecutive intervals per ``series`` and ``quotes`` the
    ``series`` and instant (``micros``, UTC) of every quote. Quotes are first
    reduced to the intervals they fill. Those and the ends of the schedule
    enclose the stretches, so empty intervals are counted and never listed.
    """
    number = interval_number(micros_of_ntz(F.col("interval_start")))
    ends = schedule.groupBy("series").agg((F.min(number) - 1).alias("before"), (F.max(number) + 1).alias("after"))
    filled = quotes.where("series is not null and micros is not null").select(
        "series", interval_number(interval_start_micros(F.col("micros"))).alias("number")).distinct()
    marks = filled.join(ends, "series").where("number > before and number < after").select("series", "number").unionByName(
        ends.select("series", F.explode(F.array("before", "after")).alias("number")))
    following = F.lead("number").over(Window.partitionBy("series").orderBy("number"))
    return marks.withColumn("next", following).where("next > number + 1").select(
        "series", ntz_from_micros(number_start(F.col("number") + 1)).alias("backfill_start"),
        ntz_from_micros(number_start(F.col("next"))).alias("backfill_end"),
        (F.col("next") - F.col("number") - 1).alias("intervals"))
