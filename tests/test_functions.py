"""Column functions: rounding, colours, number text, zone handling, anchors and parsing."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotecraft.functions.change import pct_change, trend_colors
from quotecraft.functions.text import plain_number_text, query_param
from quotecraft.functions.time import (
    close_anchor,
    epoch_to_local,
    floor_hour,
    from_local,
    hour_of,
    open_anchor,
    to_local,
    utc_key,
    whole_hours_between,
)

UTC = timezone.utc


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_pct_change_cuts_to_15_digits_then_rounds_half_away(spark):
    # The double for 4000 -> 4009 is 0.22499999999999998; 15 digits make it 0.225, then 0.23.
    got = _one(spark, pct_change(F.col("n"), F.col("b")), [(4009.0, 4000.0)], "n double, b double")
    assert str(got[0]) == "0.23"
    got = _one(spark, pct_change(F.col("n"), F.col("b")), [(3991.0, 4000.0)], "n double, b double")
    assert str(got[0]) == "-0.23"


def test_pct_change_null_policy(spark):
    rows = [(11.0, 1.0), (5.0, 0.0), (None, 1.0), (1.0, None), (100.0, 100.0)]
    got = _one(spark, pct_change(F.col("n"), F.col("b"), on_error="null"), rows, "n double, b double")
    assert [None if g is None else str(g) for g in got] == [None, None, None, None, "0.00"]


def test_pct_change_raises_on_overflow_by_default(spark):
    df = spark.createDataFrame([(11.0, 1.0)], "n double, b double").select(pct_change(F.col("n"), F.col("b")))
    with pytest.raises(Exception):
        df.collect()


def test_pct_change_precision_widens(spark):
    got = _one(spark, pct_change(F.col("n"), F.col("b"), precision=18, on_error="null"), [(11.0, 1.0)],
               "n double, b double")
    assert str(got[0]) == "1000.00"


def test_trend_colors_use_rounded_change(spark):
    rows = [(1.0, 100000.0), (100004.0, 100000.0), (99000.0, 100000.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "n double, b double").select(
        pct_change(F.col("n"), F.col("b"), on_error="null").alias("c"))
    got = [tuple(r) for r in df.select(*trend_colors(F.col("c"), "x")).collect()]
    # A 99.999% fall is red; +0.004% rounds to 0.00 and is flat; null is flat.
    assert got == [("#D93025", "#FCE8E6"), ("#5F6368", "#F1F3F4"), ("#D93025", "#FCE8E6"), ("#5F6368", "#F1F3F4")]


@pytest.mark.parametrize("value,text", [
    (1.0, "1.0"), (5050.1, "5050.1"), (101000.0, "101000.0"), (1e8, "100000000.0"), (-0.98, "-0.98"),
    (0.0, "0.0"), (1e-5, "0.00001"), (123456789.123, "123456789.123"), (1e21, "1000000000000000000000.0"),
    (None, None),
])
def test_plain_number_text(spark, value, text):
    assert _one(spark, plain_number_text(F.col("x")), [(value,)], "x double") == [text]


def test_local_time_ignores_session_zone(spark):
    # 2026-03-08 07:30 UTC is 02:30 in New York on a daylight-saving switch day.
    instant = datetime(2026, 3, 8, 7, 30, tzinfo=UTC)
    df = spark.createDataFrame([(instant, 1772955000)], "t timestamp, e long")
    row = df.select(to_local(F.col("t")).alias("a"), epoch_to_local(F.col("e")).alias("b"),
                    floor_hour(to_local(F.col("t"))).alias("h"), hour_of(to_local(F.col("t"))).alias("hh")).first()
    assert row.a == datetime(2026, 3, 8, 14, 30)
    assert row.b == datetime(2026, 3, 8, 14, 30)
    assert row.h == datetime(2026, 3, 8, 14, 0)
    assert row.hh == 14


def test_from_local_round_trip(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 26, 7, 0),)], "w timestamp_ntz")
    got = df.select(F.unix_seconds(from_local(F.col("w"))).alias("s")).first().s
    assert got == int(datetime(2026, 1, 26, 0, 0, tzinfo=UTC).timestamp())


def test_anchors():
    as_of = datetime(2026, 1, 26, 5, 10, tzinfo=UTC)
    assert open_anchor(as_of) == datetime(2026, 1, 26, 7, 0)
    assert close_anchor(as_of) == datetime(2026, 1, 26, 3, 0)
    # 06:59 local is 23:59 UTC the day before: the open is 07:00 of that day.
    assert open_anchor(datetime(2026, 1, 25, 23, 59, tzinfo=UTC)) == datetime(2026, 1, 25, 7, 0)
    # 01:10 local: the close anchor is 03:00 the same local day, still ahead.
    assert close_anchor(datetime(2026, 1, 25, 18, 10, tzinfo=UTC)) == datetime(2026, 1, 26, 3, 0)


def test_query_param(spark):
    rows = [("/coin/price?fsym=BTC&tsyms=USD,THB",), ("/coin/price?tsyms=USD&fsym=aaa",), ("/coin/price",),
            ("/coin/price?fsym=&x=1",)]
    assert _one(spark, query_param(F.col("p"), "fsym"), rows, "p string") == ["BTC", "aaa", None, ""]


def test_wall_times_in_the_session_zone_gap_are_kept(spark):
    # 02:30 on 2026-03-08 does not exist in New York (the session zone of the tests);
    # as a Bangkok or UTC wall time it must be kept as it is.
    df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:05.25' AS w, TIMESTAMP_NTZ'2026-03-08 12:00:00' AS a")
    row = df.select(floor_hour(F.col("w")).alias("f"), hour_of(F.col("w")).alias("h"),
                    whole_hours_between(F.col("a"), F.col("w")).alias("n")).first()
    assert (row.f, row.h, row.n) == (datetime(2026, 3, 8, 2, 0), 2, 9)
    key = spark.createDataFrame([(1772937005,)], "e long").select(utc_key(F.timestamp_seconds("e"))).first()[0]
    assert key == "2026-03-08_02-30-05"


def test_absurd_epoch_gives_null_time(spark):
    got = _one(spark, epoch_to_local(F.col("e")), [(10**17,), (1769403900,)], "e long")
    assert got == [None, datetime(2026, 1, 26, 12, 5)]
