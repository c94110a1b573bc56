"""Odd bodies, names and values that must load, or be held back, exactly. All inputs are made up."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotecraft import schemas
from quotecraft.operators.asof import combine_points
from quotecraft.operators.profiling import late_loads, repeated_rows
from quotecraft.plans import transform
from quotecraft.plans.publish import export_tables, folder_name
from quotecraft.sources import landing
from quotecraft.sources.sinks import export_csv, read_export
from quotecraft.sources.tables import scan_table
from quotecraft.streaming import jobs as streams

AT = datetime(2026, 1, 20, 10, 5, 13, tzinfo=timezone.utc)


def landed(spark, source, bodies):
    endpoint = {"coin": "/coin/price?fsym=BTC", "gold": "/metal/XAU/USD", "fx": "/fx/latest?base=EUR"}[source]
    rows = [(i, source, endpoint, 200, body, AT) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, source string, endpoint string, status int, body string, fetched_at timestamp")


def test_only_one_complete_object_loads(spark):
    cases = {
        '{"USD":1,"THB":2}\n': 1.0, ' \t{"USD":1}': 1.0, '{"USD":"NaN"}': None, '{"USD":"Infinity"}': None, "{}": None,
        '{"USD":1}{"USD":2}': "held", '{"USD":1},{"USD":2}': "held", '{"USD":1} tail': "held", '[{"USD":1}]': "held",
        '{"USD":1': "held", "": "held", "1": "held", "<p>{}</p>": "held",
    }
    rows = landed(spark, "coin", cases)
    decoded = {r.response_id: r.USD for r in landing.decode_coin_quotes(rows).collect()}
    loaded = landing.coin_raw_rows(rows).count()
    held = {r.response_id for r in landing.quarantined_responses(rows).collect()}
    assert held == {i for i, v in enumerate(cases.values()) if v == "held"} and loaded == len(cases) - len(held)
    assert decoded == {i: None if v == "held" else v for i, v in enumerate(cases.values())}


def test_a_wrong_kind_costs_only_its_own_member(spark):
    rows = landed(spark, "gold", ['{"symbol":123,"price":2.5,"x":{"symbol":"nested"}}', '{"symbol":"A:B","price":"high"}'])
    got = [(r.symbol, r.price) for r in landing.decode_gold_quotes(rows).orderBy("response_id").collect()]
    assert got == [(None, 2.5), ("A:B", None)]
    rates = landing.decode_fx_rates(landed(spark, "fx", ['{"base":"EUR","rates":{"USD":1,"THB":"n/a","GBP":0.9}}'])).first()
    assert rates.rates == {"USD": 1.0, "THB": None, "GBP": 0.9} and rates.n_rates == 3


@pytest.mark.parametrize("name", ["stream_ingest_coin_responses", "stream_land_fx_snapshots", "stream_hourly_max"])
def test_streams_read_folders_of_part_files(spark, tables, scratch_dir, name):
    root = os.path.join(tables, "sf0.001")
    for table in ("landed_responses", "raw_gold", "raw_coin"):
        scan_table(spark, root, table).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    job = getattr(streams, name)
    assert job(spark, scratch_dir).count() == job(spark, root).count() > 0


def test_tables_without_suffix_under_a_uri(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "plain"))
    assert scan_table(spark, f"file://{scratch_dir}", "plain").count() == 3


def test_exports_keep_every_character_and_microsecond(spark, scratch_dir):
    rows = [(" a ", datetime(2026, 1, 2, 3, 4, 5, 678901)), ('say "x", y\nz', datetime(2026, 1, 2)), ("\\", None)]
    df = spark.createDataFrame(rows, "text string, at timestamp_ntz")
    export_csv(df, f"{scratch_dir}/out")
    assert {tuple(r) for r in read_export(spark, f"{scratch_dir}/out", df.schema).collect()} == set(rows)


def test_no_destination_reaches_another(spark, scratch_dir):
    names = ["", ".", "..", "a/b", "a", "../a", "A b"]
    assert len({folder_name(n) for n in names}) == len(names) and not any("/" in folder_name(n) for n in names)
    manifest = spark.createDataFrame([("t", n) for n in names], "table_name string, sheet_name string")
    assert export_tables(spark, manifest, {"t": spark.range(2)}, scratch_dir).where("status = 'exported'").count() == len(names)
    assert len(os.listdir(scratch_dir)) == len(names)


def test_late_by_half_a_second(spark):
    quoted = int(AT.timestamp())
    rows = [("S", "USD", quoted, 7200.5), ("S", "USD", quoted, 7200.0)]
    raw = spark.createDataFrame(rows, "symbol string, currency string, timestamp long, late double").withColumn(
        "create_at_bi", F.timestamp_micros((F.col("timestamp") * 1_000_000 + F.col("late") * 1_000_000).cast("long")))
    assert [r.delay_seconds for r in late_loads(raw).collect()] == [7200]


def test_null_keys_are_combined_and_repeats_counted(spark):
    side = lambda name: spark.createDataFrame([("S", None, 1.0), (None, "USD", 2.0)], f"series string, currency string, {name} double")
    assert combine_points(side("a"), side("b"), side("c"), ["series", "currency"]).count() == 2
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "x"), (3, "x"), (3, "x")], "k int, v string")
    assert {tuple(r) for r in repeated_rows(rows, ["k"]).collect()} == {(1, 2), (3, 3)}


def test_constant_checks_scan_what_is_stored(spark, tables):
    for check in (transform.check_accepted_types, transform.check_anchor_hour):
        plan = check(spark, os.path.join(tables, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" in plan
    assert schemas.LANDED
