"""Properties: hourly maxima ignore order and repeats; run intervals tile time and agree with tagging."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from quotecraft import schemas
from quotecraft.functions.time import micros_of_ntz
from quotecraft.operators.intervals import assign_interval, interval_spine
from quotecraft.plans import marts
from quotecraft.sources.tables import scan_table

UTC = timezone.utc
T0 = datetime(2026, 1, 20, tzinfo=UTC)

quote = st.tuples(
    st.sampled_from(["BTC", "ETH", "btc"]),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=1e6, allow_nan=False)),
    st.integers(min_value=0, max_value=72 * 3600 - 1),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(quote, min_size=1, max_size=30), seed=st.randoms(use_true_random=False))
def test_hourly_max_ignores_order_and_repeats(spark, rows, seed):
    def frame(rs):
        return spark.createDataFrame([(f, p, None, T0 + timedelta(seconds=s)) for f, p, s in rs], schemas.RAW_COIN)
    shuffled = list(rows) + rows[: len(rows) // 2]
    seed.shuffle(shuffled)
    once = spark_rows(marts.btc_price_hr_mart(frame(rows)))
    again = spark_rows(marts.btc_price_hr_mart(frame(shuffled).repartition(3)))
    assert once == again
    expected: dict[tuple, float | None] = {}
    for f, p, t in rows:
        hour = (T0 + timedelta(seconds=t, hours=7)).replace(minute=0, second=0, tzinfo=None)
        best = expected.get((f, hour))
        expected[(f, hour)] = p if best is None else (best if p is None else max(best, p))
    got = {(r.series, r.rounded_timestamp): r.price for r in marts.btc_price_hr_mart(frame(rows)).collect()}
    assert got == expected


def test_spine_intervals_tile_time_and_match_tagging(spark, tables):
    bounds = scan_table(spark, os.path.join(tables, "odd"), "interval_bounds")
    spine = interval_spine(bounds, datetime(2026, 1, 26, 5, 10, tzinfo=UTC), catchup=True)
    s, e = micros_of_ntz(F.col("interval_start")), micros_of_ntz(F.col("interval_end"))
    w = Window.partitionBy("series").orderBy("interval_start")
    gaps = spine.withColumn("next_start", F.lead("interval_start").over(w)).where(
        F.col("next_start").isNotNull() & (F.col("next_start") != F.col("interval_end")))
    assert gaps.count() == 0
    # The instant one microsecond before an interval's end belongs to that interval.
    probe = spine.select("series", "interval_start", "interval_end",
                         ((e - F.lit(1)) / F.lit(1_000_000)).cast("long").alias("timestamp"))
    tagged = assign_interval(probe.withColumnRenamed("interval_start", "s0").withColumnRenamed("interval_end", "e0"))
    wrong = tagged.where((F.col("interval_start") != F.col("s0")) | (F.col("interval_end") != F.col("e0")))
    assert wrong.count() == 0 and spine.count() > 0
    assert spine.where(s >= e).count() == 0
