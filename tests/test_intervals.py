"""Twice-daily run intervals: boundaries, spines with and without catch-up."""

from __future__ import annotations

from datetime import datetime, timezone

from quotecraft.operators.intervals import assign_interval, interval_spine

UTC = timezone.utc
AS_OF = datetime(2026, 1, 26, 5, 10, tzinfo=UTC)


def _epoch(*args) -> int:
    return int(datetime(*args, tzinfo=UTC).timestamp())


def test_interval_boundaries_are_closed_on_the_right(spark):
    rows = [(_epoch(2026, 1, 10, 0, 30, 0),), (_epoch(2026, 1, 10, 17, 0, 0),), (_epoch(2026, 1, 10, 17, 0, 1),),
            (_epoch(2026, 1, 10, 0, 0, 0),), (None,)]
    got = [(r.interval_start, r.interval_end)
           for r in assign_interval(spark.createDataFrame(rows, "timestamp long")).orderBy("timestamp").collect()]
    assert got == [
        (datetime(2026, 1, 9, 17, 0), datetime(2026, 1, 10, 0, 30)),   # 00:00
        (datetime(2026, 1, 9, 17, 0), datetime(2026, 1, 10, 0, 30)),   # 00:30 closes the night interval
        (datetime(2026, 1, 10, 0, 30), datetime(2026, 1, 10, 17, 0)),  # 17:00 closes the day interval
        (datetime(2026, 1, 10, 17, 0), datetime(2026, 1, 11, 0, 30)),  # 17:00:01 opens the night interval
    ]


def _spine(spark, rows, catchup):
    df = spark.createDataFrame(rows, "series string, earliest timestamp_ntz, latest timestamp_ntz")
    out = interval_spine(df, AS_OF, catchup=catchup).orderBy("series", "interval_start").collect()
    return [(r.series, r.interval_start, r.interval_end) for r in out]


def test_catchup_spine(spark):
    rows = [
        ("a", datetime(2026, 1, 25, 0, 30), None),                     # starts 17:00 the day before
        ("b", datetime(2026, 1, 25, 17, 0), datetime(2026, 1, 25, 17, 0)),  # limit equals the second start
        ("c", None, None),                                              # no earliest: nothing
        ("d", datetime(2026, 1, 25, 18, 0), datetime(2026, 1, 25, 12, 0)),  # limit before the first start
    ]
    got = _spine(spark, rows, catchup=True)
    assert [g for g in got if g[0] == "a"] == [
        ("a", datetime(2026, 1, 24, 17, 0), datetime(2026, 1, 25, 0, 30)),
        ("a", datetime(2026, 1, 25, 0, 30), datetime(2026, 1, 25, 17, 0)),
        ("a", datetime(2026, 1, 25, 17, 0), datetime(2026, 1, 26, 0, 30)),
        ("a", datetime(2026, 1, 26, 0, 30), datetime(2026, 1, 26, 17, 0)),
    ]
    # 17:00 belongs to the day interval; the next start equals the limit and is still listed.
    assert [g for g in got if g[0] == "b"] == [
        ("b", datetime(2026, 1, 25, 0, 30), datetime(2026, 1, 25, 17, 0)),
        ("b", datetime(2026, 1, 25, 17, 0), datetime(2026, 1, 26, 0, 30)),
    ]
    assert not [g for g in got if g[0] in ("c", "d")]


def test_no_catchup_spine_starts_at_the_current_interval(spark):
    rows = [
        ("old", datetime(2025, 12, 1, 3, 0), None),
        ("future", datetime(2026, 2, 1, 3, 0), None),
        ("bounded", datetime(2025, 12, 1, 3, 0), datetime(2026, 1, 27, 0, 0)),
    ]
    got = _spine(spark, rows, catchup=False)
    assert [g for g in got if g[0] == "old"] == [("old", datetime(2026, 1, 26, 0, 30), datetime(2026, 1, 26, 17, 0))]
    assert not [g for g in got if g[0] == "future"]
    assert [g[1] for g in got if g[0] == "bounded"] == [datetime(2026, 1, 26, 0, 30), datetime(2026, 1, 26, 17, 0)]
