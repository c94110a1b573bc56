"""The gated transform run, manifest exports and alert routing."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from pyspark.sql import functions as F

from compare import spark_rows
from quotecraft.plans import marts
from quotecraft.plans.build import CHECK_ORDER, build_run, transform_run
from quotecraft.plans.publish import (
    alert_rows,
    alerting_tables,
    export_published,
    export_tables,
    route_alerts,
    send_alerts,
    transform_and_export,
)
from quotecraft.plans.published import current_run, published_marts
from quotecraft.schemas import LANDED, STAGED
from quotecraft.sources.sinks import read_export
from test_golden import AS_OF, coin_rows, gold_rows, golden

UTC = timezone.utc


def test_clean_run_publishes_and_signals(spark, scratch_dir):
    gold, coin = golden(spark)
    result = transform_run(spark, gold, coin, f"{scratch_dir}/pub", AS_OF)
    report = {r.check_name: (r.failures, r.status) for r in result.report.collect()}
    assert list(report) == CHECK_ORDER
    assert report["gold_hr_change_time_diff"] == (1, "warn")
    assert all(s != "error" for _, s in report.values())
    assert result.passed
    run = current_run(spark, f"{scratch_dir}/pub")
    assert (run.number, run.folder, run.as_of.astimezone(UTC)) == (1, result.folder, AS_OF)
    seen = published_marts(spark, f"{scratch_dir}/pub")
    assert sorted(seen) == sorted(marts.MART_NAMES)
    assert seen["btc_and_gold_price"].count() == 9


def test_readers_see_one_run_until_the_next_is_published(spark, scratch_dir):
    gold, coin = golden(spark)
    root = f"{scratch_dir}/pub"
    rows = lambda: {name: df.count() for name, df in published_marts(spark, root).items()}
    build_run(spark, gold, coin, root, AS_OF)  # breaks off before publishing
    assert current_run(spark, root) is None and rows() == {}
    transform_run(spark, gold, coin, root, AS_OF)
    first = rows()
    twice = gold.unionAll(gold)
    build_run(spark, twice, coin, root, AS_OF)
    assert rows() == first
    assert not transform_run(spark, gold.unionAll(gold_rows(spark, [("X", "USD", -1.0, 1769367900)])), coin, root, AS_OF).passed
    assert rows() == first
    transform_run(spark, twice, coin, root, AS_OF)
    assert current_run(spark, root).number == 2
    assert rows() == {**first, "btc_and_gold_price": first["btc_and_gold_price"] + gold.count()}


def test_error_check_blocks_publishing(spark, scratch_dir):
    gold = gold_rows(spark, [("HUBX:XAUUSD", "USD", -1.0, 1769367900), ("HUBX:XAUUSD", "USD", 5.0, 1769403900)])
    coin = coin_rows(spark, [("BTC", None, datetime(2026, 1, 26, 5, 5, tzinfo=UTC))])
    result = transform_run(spark, gold, coin, f"{scratch_dir}/pub", AS_OF)
    report = {r.check_name: (r.failures, r.status) for r in result.report.collect()}
    assert report["gold_price_non_negative"] == (1, "error")
    assert report["stg_btc_price_not_null"] == (1, "error")
    assert not result.passed
    assert current_run(spark, f"{scratch_dir}/pub") is None


def test_exports_follow_the_manifest(spark, scratch_dir):
    gold, coin = golden(spark)
    tables = {"btc_and_gold_price": marts.btc_and_gold_price_mart(gold, coin),
              "btc_price_hr": marts.btc_price_hr_mart(coin)}
    manifest = spark.createDataFrame([
        ("btc_and_gold_price", "union"), ("btc_price_hr", "hourly"), ("btc_price_hr", "hourly"),
        ("btc_price_hr ", "copy"), ("no_such_table", "x"), ("btc_price_hr", None),
    ], "table_name string, sheet_name string")
    res = {(r.table_name, r.sheet_name): (r.status, r.rows_exported)
           for r in export_tables(spark, manifest, tables, f"{scratch_dir}/sheets").collect()}
    assert res == {("btc_and_gold_price", "union"): ("exported", 9), ("btc_price_hr", "hourly"): ("exported", 4),
                   ("btc_price_hr ", "copy"): ("failed", None), ("no_such_table", "x"): ("failed", None),
                   ("btc_price_hr", None): ("failed", None)}
    back = read_export(spark, f"{scratch_dir}/sheets/union", STAGED)
    assert spark_rows(back) == spark_rows(tables["btc_and_gold_price"])
    header = open(next(os.path.join(f"{scratch_dir}/sheets/union", f) for f in os.listdir(f"{scratch_dir}/sheets/union")
                       if f.endswith(".csv") and os.path.getsize(os.path.join(f"{scratch_dir}/sheets/union", f)) > 0)
                  ).readline().strip()
    assert header == "type,series,price,currency,unit,timestamp"


def test_alerts_only_for_allowed_snapshot_tables(spark, scratch_dir):
    gold, coin = golden(spark)
    rows = alert_rows(marts.gold_change_mart(marts.gold_price_hr_mart(gold), AS_OF), "gold_price_day_and_hr_change") \
        .unionByName(alert_rows(marts.btc_change_mart(marts.btc_price_hr_mart(coin), AS_OF), "btc_price_day_and_hr_change"))
    manifest = spark.createDataFrame([("gold_price_day_and_hr_change",), ("btc_price_day_and_hr_change",),
                                      ("btc_price_hr",)], "table_name string")
    allow = spark.createDataFrame([("Gold_Price_Day_And_Hr_Change",), ("btc_price_day_and_hr_change",),
                                   ("btc_price_day_and_hr_change",), ("btc_price_hr",)], "table_name string")
    routed = route_alerts(rows, alerting_tables(manifest, allow))
    got = [(r.table_name, r.series, r.price_text, r.hour_text, r.day_text) for r in routed.collect()]
    assert got == [("btc_price_day_and_hr_change", "BTC", "$ 101000.0 USD", "-0.98 %", "1.0 %")]
    sink = f"{scratch_dir}/notified"
    os.makedirs(sink)

    def notify(row):
        with open(os.path.join(sink, row.series), "w") as f:
            f.write(row.price_text)

    send_alerts(routed, notify)
    assert os.listdir(sink) == ["BTC"]
    send_alerts(routed.where(F.lit(False)), notify)  # an empty snapshot sends nothing and does not fail
    assert os.listdir(sink) == ["BTC"]


def test_entries_sharing_a_destination_do_not_collide(spark, scratch_dir):
    gold, coin = golden(spark)
    tables = {"btc_price_hr": marts.btc_price_hr_mart(coin), "gold_price_hr": marts.gold_price_hr_mart(gold)}
    manifest = spark.createDataFrame([("btc_price_hr", "hourly"), ("gold_price_hr", "hourly")],
                                     "table_name string, sheet_name string")
    res = export_tables(spark, manifest, tables, f"{scratch_dir}/sheets").collect()
    assert sorted((r.table_name, r.status) for r in res) == [("btc_price_hr", "exported"), ("gold_price_hr", "exported")]
    # Written in name order, so the later entry's table is what the destination holds.
    back = read_export(spark, f"{scratch_dir}/sheets/hourly", "series string, price double, currency string, "
                                                              "unit string, rounded_timestamp timestamp_ntz")
    assert {r.unit for r in back.collect()} == {"/oz"}


def test_gated_export_needs_a_published_run(spark, scratch_dir):
    gold, coin = golden(spark)
    manifest = spark.createDataFrame([("btc_price_hr", "hourly")], "table_name string, sheet_name string")
    with pytest.raises(RuntimeError):
        export_published(spark, f"{scratch_dir}/nothing", manifest, f"{scratch_dir}/sheets")
    transform_run(spark, gold, coin, f"{scratch_dir}/pub", AS_OF)
    res = export_published(spark, f"{scratch_dir}/pub", manifest, f"{scratch_dir}/sheets").collect()
    assert [(r.status, r.rows_exported) for r in res] == [("exported", 4)]


def test_a_failed_transform_leaves_destinations_as_they_were(spark, scratch_dir):
    gold, coin = golden(spark)
    # A made-up response.
    body = '{"timestamp":5,"base":"EUR","rates":{"USD":1.5}}'
    landed = spark.createDataFrame([(1, "fx", "/fx", 200, body, datetime(2026, 1, 1, tzinfo=UTC))], LANDED)
    manifest = spark.createDataFrame([("fx_latest_rates", "fx"), ("btc_and_gold_price", "all"), ("x", "y")],
                                     "table_name string, sheet_name string")
    places = (manifest, f"{scratch_dir}/pub", f"{scratch_dir}/sheets", AS_OF)
    res = transform_and_export(spark, gold, coin, landed, *places)
    want = {("fx_latest_rates", "exported", 1), ("btc_and_gold_price", "exported", 9), ("x", "failed", None)}
    assert {(r.table_name, r.status, r.rows_exported) for r in res.collect()} == want
    before = spark_rows(read_export(spark, f"{scratch_dir}/sheets/all", STAGED))
    bad = gold.unionAll(gold_rows(spark, [("X", "USD", -1.0, 1769367900)]))
    with pytest.raises(RuntimeError, match="gold_price_non_negative"):
        transform_and_export(spark, bad, coin, landed, *places)
    assert spark_rows(read_export(spark, f"{scratch_dir}/sheets/all", STAGED)) == before
