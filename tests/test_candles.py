"""Daily candles of made-up quotes, with ties, gaps and unusable prices."""

from __future__ import annotations

from datetime import date, datetime

from quotecraft.operators.candles import daily_candles


def test_daily_candles(spark):
    at = lambda d, h: datetime(2026, 1, d, h)
    prices = [(at(1, 9), 5.0), (at(1, 1), 2.0), (at(1, 1), 3.0), (at(1, 23), 4.0), (at(1, 12), float("nan")), (at(1, 0), -1.0),
              (at(1, 0), None), (None, 9.0), (at(2, 0), 0.0), (at(2, 0), 0.0), (at(3, 5), None)]
    rows = spark.createDataFrame([("gold", "S", None, "/oz", t, p) for t, p in prices],
                                 "type string, series string, currency string, unit string, timestamp timestamp_ntz, price double")
    got = sorted(tuple(r)[4:] for r in daily_candles(rows).collect())
    assert got == [(date(2026, 1, 1), 3.0, 5.0, 2.0, 4.0), (date(2026, 1, 2), 0.0, 0.0, 0.0, 0.0)]
    assert daily_candles(rows.limit(0)).count() == 0
