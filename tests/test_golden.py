"""The worked example and edge cases of the marts, checks and report rows, on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from quotecraft import schemas
from quotecraft.functions.time import ntz_literal, open_anchor
from quotecraft.operators import asof, quality
from quotecraft.operators.hourly import SERIES_KEYS
from quotecraft.operators.staging import filter_before
from quotecraft.plans import marts
from quotecraft.plans.publish import alert_rows
from quotecraft.sources.sinks import materialize

UTC = timezone.utc
AS_OF = datetime(2026, 1, 26, 5, 10, tzinfo=UTC)


def coin_rows(spark, rows):
    """rows: (fsym, USD, load time UTC)."""
    return spark.createDataFrame([(f, p, 30.0 * p if p else None, t) for f, p, t in rows], schemas.RAW_COIN)


def gold_rows(spark, rows):
    """rows: (symbol, currency, price, epoch seconds)."""
    out = []
    for sym, cur, price, epoch in rows:
        r = [None] * 24
        r[0], r[1], r[2], r[3], r[4], r[10] = epoch, "XAU", cur, sym.split(":")[0] if sym else None, sym, price
        r[23] = datetime(2026, 1, 26, 4, 5, tzinfo=UTC)
        out.append(tuple(r))
    return spark.createDataFrame(out, schemas.RAW_GOLD)


def golden(spark):
    coin = coin_rows(spark, [
        ("BTC", 99000.0, datetime(2026, 1, 25, 23, 5, tzinfo=UTC)),
        ("BTC", 100000.0, datetime(2026, 1, 26, 0, 5, tzinfo=UTC)),
        ("BTC", 99500.0, datetime(2026, 1, 26, 0, 35, tzinfo=UTC)),
        ("BTC", 102000.0, datetime(2026, 1, 26, 4, 5, tzinfo=UTC)),
        ("BTC", 101000.0, datetime(2026, 1, 26, 5, 5, tzinfo=UTC)),
    ])
    gold = gold_rows(spark, [
        ("HUBX:XAUUSD", "USD", 5000.0, 1769367900),
        ("HUBX:XAUUSD", "USD", 5010.0, 1769375100),
        ("HUBX:XAUUSD", "USD", 5050.0, 1769396700),
        ("HUBX:XAUUSD", "USD", 5050.1, 1769403900),
    ])
    return gold, coin


def test_golden_marts(spark):
    gold, coin = golden(spark)
    assert marts.btc_and_gold_price_mart(gold, coin).count() == 9
    btc_hr, gold_hr = marts.btc_price_hr_mart(coin), marts.gold_price_hr_mart(gold)
    assert btc_hr.count() == 4 and gold_hr.count() == 4
    seven = btc_hr.where(F.col("rounded_timestamp") == ntz_literal(datetime(2026, 1, 26, 7, 0))).first()
    assert seven.price == 100000.0  # the later 99500 quote is not the hour's maximum

    b = marts.btc_change_mart(btc_hr, AS_OF).first()
    assert (b.open_time, b.open_price, b.open_price_timestamp) == (datetime(2026, 1, 26, 7), 100000.0, datetime(2026, 1, 26, 7))
    assert (b.current_price, b.current_price_timestamp) == (101000.0, datetime(2026, 1, 26, 12))
    assert (b.prev_hr_price, b.prev_hr_price_timestamp) == (102000.0, datetime(2026, 1, 26, 11))
    assert str(b["one-day-change"]) == "1.00" and str(b["one-hr-change"]) == "-0.98"
    assert (b.day_font_color, b.hr_font_color) == ("#188038", "#D93025")

    g = marts.gold_change_mart(gold_hr, AS_OF).first()
    assert (g.close_time, g.close_price, g.close_price_timestamp) == (datetime(2026, 1, 26, 3), 5000.0, datetime(2026, 1, 26, 2))
    assert (g.current_price, g.prev_hr_price, g.prev_hr_price_timestamp) == (5050.1, 5050.0, datetime(2026, 1, 26, 10))
    assert str(g["one-day-change"]) == "1.00" and str(g["one-hr-change"]) == "0.00"
    assert (g.day_bg_color, g.hr_font_color) == ("#E6F4EA", "#5F6368")

    btc_snap = marts.btc_change_mart(btc_hr, AS_OF)
    gold_snap = marts.gold_change_mart(gold_hr, AS_OF)
    assert quality.check_gap(btc_snap).count() == 0
    assert quality.check_gap(gold_snap).count() == 1  # 10:00 to 12:00 warns
    assert quality.check_anchor_hour(btc_snap, "open_time", 0, "Asia/Bangkok").count() == 0
    assert quality.check_anchor_hour(gold_snap, "close_time", 3).count() == 0

    alert = alert_rows(gold_snap, "gold_price_day_and_hr_change").first()
    assert (alert.color, alert.price_text, alert.hour_text, alert.day_text) == ("5F6368", "$ 5050.1 USD", "0.0 %", "1.0 %")


def test_incomplete_series_give_no_snapshot_row(spark):
    coin = coin_rows(spark, [
        # One bucket only.
        ("ONE", 5.0, datetime(2026, 1, 25, 23, 5, tzinfo=UTC)),
        # Two buckets, both after the 07:00 anchor: nothing at or before it.
        ("LATE", 5.0, datetime(2026, 1, 26, 1, 5, tzinfo=UTC)),
        ("LATE", 6.0, datetime(2026, 1, 26, 2, 5, tzinfo=UTC)),
    ])
    assert marts.btc_change_mart(marts.btc_price_hr_mart(coin), AS_OF).count() == 0


def test_null_latest_price_keeps_row_with_null_changes(spark):
    coin = coin_rows(spark, [
        ("BTC", 100.0, datetime(2026, 1, 25, 23, 5, tzinfo=UTC)),
        ("BTC", None, datetime(2026, 1, 26, 5, 5, tzinfo=UTC)),
    ])
    row = marts.btc_change_mart(marts.btc_price_hr_mart(coin), AS_OF).first()
    assert row.current_price is None and row["one-day-change"] is None and row["one-hr-change"] is None
    assert (row.day_font_color, row.hr_bg_color) == ("#5F6368", "#F1F3F4")


def test_gold_before_close_anchor_compares_with_itself(spark):
    # As of 01:10 local the 03:00 close is ahead: the base is the current bucket.
    as_of = datetime(2026, 1, 25, 18, 10, tzinfo=UTC)
    gold = gold_rows(spark, [("HUBX:XAUUSD", "USD", 10.0, 1769360400), ("HUBX:XAUUSD", "USD", 12.0, 1769364000)])
    row = marts.gold_change_mart(marts.gold_price_hr_mart(gold), as_of).first()
    assert row.close_price_timestamp == datetime(2026, 1, 26, 1, 0)
    assert str(row["one-day-change"]) == "0.00"


def test_one_snapshot_row_per_currency(spark):
    gold = gold_rows(spark, [
        ("HUBX:XAUUSD", "USD", 10.0, 1769367900), ("HUBX:XAUUSD", "USD", 11.0, 1769403900),
        ("HUBX:XAUUSD", "usd", 20.0, 1769367900), ("HUBX:XAUUSD", "usd", 22.0, 1769403900),
    ])
    rows = marts.gold_change_mart(marts.gold_price_hr_mart(gold), AS_OF).collect()
    assert sorted(r.currency for r in rows) == ["USD", "usd"]


def test_repeated_and_late_quotes(spark):
    base = [("BTC", 10.0, datetime(2026, 1, 26, 0, 5, tzinfo=UTC))]
    coin = coin_rows(spark, base + base)
    assert marts.btc_and_gold_price_mart(gold_rows(spark, []), coin).count() == 2
    assert marts.btc_price_hr_mart(coin).count() == 1
    late = coin_rows(spark, base + [("BTC", 12.0, datetime(2026, 1, 26, 0, 50, tzinfo=UTC))])
    assert marts.btc_price_hr_mart(late).first().price == 12.0


def test_value_checks(spark):
    gold = gold_rows(spark, [("A:XAUUSD", "USD", -1.0, 1), ("A:XAUUSD", "USD", 0.0, 2), ("A:XAUUSD", "USD", None, 3)])
    staged = marts.btc_and_gold_price_mart(gold, coin_rows(spark, []))
    assert [r.price for r in quality.check_non_negative(staged, "price").collect()] == [-1.0]
    assert quality.check_not_null(staged, "price").count() == 1
    types = spark.createDataFrame([("silver",), ("silver",), (None,), ("btc",)], "type string")
    assert [tuple(r) for r in quality.check_accepted_values(types, "type", ["btc", "gold"]).collect()] == [("silver", 2)]


def test_freshness_thresholds(spark):
    ages = [timedelta(hours=2), timedelta(hours=2, seconds=1), timedelta(days=30)]
    got = []
    for age in ages:
        df = spark.createDataFrame([(AS_OF - age,)], "create_at_bi timestamp")
        got.append(quality.source_freshness(df, "x", "create_at_bi", AS_OF).first().status)
    assert got == ["pass", "warn", "warn"]
    empty = spark.createDataFrame([], "create_at_bi timestamp")
    row = quality.source_freshness(empty, "x", "create_at_bi", AS_OF).first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "warn")


def test_feeds_gate_needs_every_feed(spark):
    since = datetime(2026, 1, 26, 4, 0, tzinfo=UTC)
    new = spark.createDataFrame([(datetime(2026, 1, 26, 5, 0, tzinfo=UTC),)], "create_at_bi timestamp")
    old = spark.createDataFrame([(datetime(2026, 1, 26, 3, 0, tzinfo=UTC),)], "create_at_bi timestamp")
    rows = quality.feeds_ready({"bitcoin": new, "gold": old}, "create_at_bi", since).collect()
    assert {r.feed: (r.new_rows, r.ready) for r in rows} == {"bitcoin": (1, False), "gold": (0, False)}
    rows = quality.feeds_ready({"bitcoin": new, "gold": new}, "create_at_bi", since).collect()
    assert all(r.ready for r in rows)


def test_previous_and_as_of_lookups_agree_with_snapshot(spark):
    gold, coin = golden(spark)
    hourly = marts.btc_price_hr_mart(coin)
    anchor = open_anchor(AS_OF)
    base = asof.price_as_of(hourly, SERIES_KEYS, anchor).first()
    cur = asof.latest_price(hourly, SERIES_KEYS).first()
    prev = asof.previous_price(hourly, SERIES_KEYS).first()
    snap = marts.btc_change_mart(hourly, AS_OF).first()
    assert (base.rounded_timestamp, base.price) == (snap.open_price_timestamp, snap.open_price)
    assert (cur.rounded_timestamp, cur.price) == (snap.current_price_timestamp, snap.current_price)
    assert (prev.prev_ts, prev.prev_price) == (snap.prev_hr_price_timestamp, snap.prev_hr_price)
    combined = asof.combine_points(
        asof.price_as_of(hourly, SERIES_KEYS, anchor).withColumnRenamed("price", "base_price")
            .withColumnRenamed("rounded_timestamp", "base_ts"),
        asof.latest_price(hourly, SERIES_KEYS), asof.previous_price(hourly, SERIES_KEYS), SERIES_KEYS)
    assert combined.count() == 1


def test_many_series_equal_each_alone(spark):
    rows = []
    for i, sym in enumerate(["A", "B", "C"]):
        for h in range(0, 30, 3):
            rows.append((sym, 100.0 + i + h, datetime(2026, 1, 25, 0, 5, tzinfo=UTC) + timedelta(hours=h)))
    coin = coin_rows(spark, rows)
    together = {r.series: tuple(r) for r in marts.btc_change_mart(marts.btc_price_hr_mart(coin), AS_OF).collect()}
    for sym in ["A", "B", "C"]:
        alone = marts.btc_change_mart(marts.btc_price_hr_mart(coin.where(F.col("fsym") == sym)), AS_OF).first()
        assert together[sym] == tuple(alone)


def test_replay_cut_before_a_time(spark):
    gold, coin = golden(spark)
    hourly = marts.btc_price_hr_mart(coin)
    cut = ntz_literal(datetime(2026, 1, 26, 11, 0))
    assert filter_before(hourly, "rounded_timestamp", cut).count() == 3
    assert filter_before(hourly, "rounded_timestamp", cut, strict=True).count() == 2


def test_staging_is_published_as_a_view(spark):
    gold, coin = golden(spark)
    view = materialize(spark, marts.btc_and_gold_price_mart(gold, coin), "staged_prices_view", "view")
    assert spark.table("staged_prices_view").count() == view.count() == 9
