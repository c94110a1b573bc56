"""As-of joins, moving maxima, unfilled intervals and field reports against direct searches."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quotecraft import schemas
from quotecraft.operators.hourly import moving_high
from quotecraft.operators.in_force import in_usd_and_thb
from quotecraft.operators.intervals import interval_spine, unfilled_stretches
from quotecraft.sources.payloads import field_report, fx_quotes, members, newest_rates

UTC = timezone.utc


def test_prices_use_the_rate_in_force_at_their_own_second(spark):
    rng = random.Random(4)
    day = 1_760_000_000
    rates = {(c, day + rng.choice([0, 1, 3599, 3600, 7200, rng.randrange(10**6)])): round(rng.uniform(0.5, 40), 3)
             for c in ("EUR", "THB", "JPY") for _ in range(60)}
    times = [t for _, t in rates] + [t - 1 for _, t in rates] + [day - 5, day + 10**8, None]
    quotes = [(i, rng.choice(["EUR", "eur", "usd", "USD", "THB", "JPY", "XXX", None]), rng.choice(times), rng.choice([1.0, 250.5, None]))
              for i in range(3000)]
    got = in_usd_and_thb(spark.createDataFrame(quotes, "id long, currency string, timestamp long, price double"),
                         spark.createDataFrame([(c, t, v) for (c, t), v in rates.items()], "code string, since long, value double"))

    def in_force(code, at):
        known = [(t, v) for (c, t), v in rates.items() if c == code and at is not None and t <= at]
        return max(known)[1] if known else None

    rows = {r.id: r for r in got.collect()}
    assert len(rows) == len(quotes)
    for i, currency, at, price in quotes:
        code = currency.upper() if currency else None
        own, baht = in_force(code, at), in_force("THB", at)
        usd = price if code == "USD" else price / own if price is not None and own else None
        thb = price if code == "THB" else usd * baht if usd is not None and baht else None
        assert (rows[i].price_usd, rows[i].price_thb) == (usd, thb), (i, currency, at, price)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


@pytest.mark.parametrize("block_hours", [24, 50, 720])
def test_moving_high_looks_back_in_time_not_in_rows(spark, block_hours):
    rng = random.Random(block_hours)
    start = datetime(1969, 12, 25)
    series = {(s, h): rng.choice([None, round(rng.uniform(1, 9), 2)]) for s in ("a", None) for h in rng.sample(range(500), 200)}
    df = spark.createDataFrame([(s, "USD", "/oz", start + timedelta(hours=h), p) for (s, h), p in series.items()],
                               "series string, currency string, unit string, rounded_timestamp timestamp_ntz, price double")
    got = moving_high(df.unionAll(df.limit(1).withColumn("rounded_timestamp", F.lit(None))), block_hours=block_hours).collect()
    assert len(got) == len(series)
    for r in got:
        h = (r.rounded_timestamp - start) // timedelta(hours=1)
        near = [p for (s, k), p in series.items() if s == r.series and h - 24 < k <= h and p is not None]
        assert r.high_24h == (max(near) if near else None)


def test_unfilled_stretches_equal_a_walk_through_the_schedule(spark):
    as_of = datetime(2026, 1, 10, 3, tzinfo=UTC)
    bounds = [("full", datetime(2026, 1, 1, 0, 30), None), ("none", datetime(2026, 1, 2), datetime(2026, 1, 4)),
              ("late", datetime(2026, 1, 9), datetime(2026, 1, 1)), ("some", datetime(2025, 12, 30, 17), None)]
    schedule = interval_spine(spark.createDataFrame(bounds, "series string, earliest timestamp_ntz, latest timestamp_ntz"), as_of)
    rng = random.Random(2)
    at = lambda: datetime(2025, 12, 29, tzinfo=UTC) + timedelta(minutes=30 * rng.randrange(700))
    quotes = [("some", at()) for _ in range(14)] + [(None, at()), ("other", at()), ("some", None)]
    quotes += [("full", datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=h)) for h in range(-10, 240)]
    got = unfilled_stretches(schedule, spark.createDataFrame(quotes, "series string, at timestamp").select(
        "series", F.unix_micros("at").alias("micros")))
    want = []
    for series in ("full", "none", "late", "some"):
        run = None
        for r in sorted(schedule.where(F.col("series") == series).collect(), key=lambda r: r.interval_start):
            naive = [t.replace(tzinfo=None) for s, t in quotes if s == series and t]
            if any(r.interval_start < t <= r.interval_end for t in naive):
                run = None
            elif run:
                run[2:] = [r.interval_end, run[3] + 1]
            else:
                run = [series, r.interval_start, r.interval_end, 1]
                want.append(run)
    assert sorted(map(list, got.collect())) == sorted(want)
    assert [w for w in want if w[0] == "none"] == [["none", datetime(2026, 1, 1, 17), datetime(2026, 1, 4, 0, 30), 5]]


# Made-up bodies, some of them broken on purpose.
BODIES = ['{"USD":1,"note":null,"x":{"a":[1]},"y":[1],"ok":true}', '{"USD":"1","usd":2.5}', ' {"USD":1e3} ', "{}", '{"USD":1', "[1]", "7", "",
          '{"USD":1}{"USD":2}', "{'USD':1}", '{"USD":NaN}']


def test_field_report_types_every_member_once(spark):
    at = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(i, "coin", "/", 200, b, at + timedelta(hours=i)) for i, b in enumerate(BODIES)] + [(99, "coin", "/", 500, BODIES[0], at)]
    landed = spark.createDataFrame(rows, schemas.LANDED)
    got = {(r.field, r.value_type): (r.responses, r.feed_responses, r.loaded) for r in field_report(landed).collect()}
    assert got == {("USD", "number"): (2, 4, True), ("USD", "string"): (1, 4, True), ("usd", "number"): (1, 4, False),
                   ("note", "null"): (1, 4, False), ("x", "object"): (1, 4, False), ("y", "array"): (1, 4, False),
                   ("ok", "boolean"): (1, 4, False)}
    assert landed.where(members(F.col("body")).isNotNull()).count() == 5
    assert field_report(landed.limit(0)).count() == 0


def test_a_rate_that_is_no_number_replaces_nothing(spark):
    at = datetime(2026, 1, 1, 2, 3, 4, tzinfo=UTC)
    bodies = ['{"timestamp":1,"base":"USD","rates":{"THB":30,"EUR":0.9,"JPY":1}}', '{"timestamp":2,"base":"USD","rates":{"THB":"n/a","EUR":"0.8"}}',
              '{"timestamp":2,"base":"USD","rates":{"JPY":2.5}}', '{"timestamp":2.5,"base":"USD","rates":{"JPY":9}}',
              '{"timestamp":9,"base":5,"rates":{"JPY":9}}', '{"timestamp":9,"base":"USD","rates":[9]}', '{"timestamp":2,"base":"USD","rates":{"JPY":3}}']
    landed = spark.createDataFrame([(i, "fx", "/", 200, b, at) for i, b in enumerate(bodies)], schemas.LANDED)
    got = {(r.currency, r.rate, r.timestamp) for r in newest_rates(fx_quotes(landed)).collect()}
    assert got == {("THB", 30.0, 1), ("EUR", 0.9, 1), ("JPY", 3.0, 2)}
