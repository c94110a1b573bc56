"""Streams equal their batch forms whatever the batching, arrival order and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import spark_rows
from quotecraft import schemas
from quotecraft.operators.hourly import FEED_KEYS, SERIES_KEYS
from quotecraft.plans import marts
from quotecraft.plans.hourly_store import read_store, upsert_gold_hourly
from quotecraft.plans.landing import ingest, read_fx_snapshots
from quotecraft.sources import landing
from quotecraft.sources.tables import scan_table
from quotecraft.streaming.hourly import quote_stream, stream_hourly_max
from quotecraft.streaming.ingest import await_all, stream_ingest, stream_land_fx


def _split(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` separate files named ``<name>-<i>.parquet`` in ``folder``."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for i in range(parts):
        (bucketed.where(F.col("_b") == i).drop("_b").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, "_tmp", f"{name}-{i}")))
    return [os.path.join(folder, "_tmp", f"{name}-{i}") for i in range(parts)]


def _land(src_dir, landing_dir, name):
    """Move one written part file into the landing folder under a file name of its own."""
    part = [f for f in os.listdir(src_dir) if f.endswith(".parquet")][0]
    os.link(os.path.join(src_dir, part), os.path.join(landing_dir, name))


def test_stream_ingest_survives_restart_without_loss_or_repeats(spark, tables, scratch_dir):
    landed = scan_table(spark, os.path.join(tables, "odd"), "landed_responses")
    pieces = _split(landed, scratch_dir, "landed", 3, "response_id")
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    out = os.path.join(scratch_dir, "out")
    for i in range(2):
        _land(pieces[i], land, f"landed_responses-{i}.parquet")
    await_all(stream_ingest(spark, land, "coin", f"{out}/raw", f"{out}/q", f"{out}/ck"))
    _land(pieces[2], land, "landed_responses-2.parquet")
    await_all(stream_ingest(spark, land, "coin", f"{out}/raw", f"{out}/q", f"{out}/ck"))
    # A restart with nothing new appends nothing.
    await_all(stream_ingest(spark, land, "coin", f"{out}/raw", f"{out}/q", f"{out}/ck"))
    ingest(landed, "coin", f"{out}/batch", f"{out}/bq")
    got = spark_rows(spark.read.schema(schemas.RAW_COIN).parquet(f"{out}/raw"))
    want = spark_rows(spark.read.schema(schemas.RAW_COIN).parquet(f"{out}/batch"))
    assert got == want and sum(got.values()) > 0
    assert spark_rows(spark.read.parquet(f"{out}/q")) == spark_rows(spark.read.parquet(f"{out}/bq"))


def test_stream_fx_snapshots_equal_batch(spark, tables, scratch_dir):
    landed = scan_table(spark, os.path.join(tables, "sf0.01"), "landed_responses")
    pieces = _split(landed, scratch_dir, "landed", 2, "fetched_at")
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    out = os.path.join(scratch_dir, "fx")
    _land(pieces[1], land, "landed_responses-1.parquet")
    stream_land_fx(spark, land, f"{out}/store", f"{out}/ck").awaitTermination()
    _land(pieces[0], land, "landed_responses-0.parquet")
    stream_land_fx(spark, land, f"{out}/store", f"{out}/ck").awaitTermination()
    got = spark_rows(read_fx_snapshots(spark, f"{out}/store"))
    want = spark_rows(landing.latest_per_snapshot(landing.fx_snapshot_candidates(landed))
                      .select("base", "snapshot", "timestamp", "rates", "create_at_bi"))
    assert got == want and sum(got.values()) > 0
    folders = [d for d, _, _ in os.walk(f"{out}/store") if os.path.basename(d).startswith("snapshot=")]
    assert len(folders) == len({(base, key[:10]) for base, key, *_ in got})


def test_stream_hourly_max_equals_batch_for_any_arrival_order(spark, tables, scratch_dir):
    root = os.path.join(tables, "odd")
    gold, coin = scan_table(spark, root, "raw_gold"), scan_table(spark, root, "raw_coin")
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    gp = _split(gold, scratch_dir, "raw_gold", 3, "price")
    cp = _split(coin, scratch_dir, "raw_coin", 2, "USD")
    store, ck = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ck")
    # Newest-looking pieces first, the rest after a restart.
    _land(gp[2], land, "raw_gold-2.parquet")
    _land(cp[1], land, "raw_coin-1.parquet")
    stream_hourly_max(spark, quote_stream(spark, land, land, max_files_per_trigger=1), store, ck).awaitTermination()
    _land(gp[0], land, "raw_gold-0.parquet")
    _land(gp[1], land, "raw_gold-1.parquet")
    _land(cp[0], land, "raw_coin-0.parquet")
    stream_hourly_max(spark, quote_stream(spark, land, land), store, ck).awaitTermination()
    got = spark_rows(read_store(spark, store, FEED_KEYS).select(*FEED_KEYS, "rounded_timestamp", "price"))
    want = spark_rows(marts.feed_hourly(gold, coin, keep_null_hour=True).select(*FEED_KEYS, "rounded_timestamp", "price"))
    assert got == want and sum(got.values()) > 0


def test_upsert_is_idempotent_and_leaves_other_partitions(spark, tables, scratch_dir):
    root = os.path.join(tables, "sf0.01")
    raw = scan_table(spark, root, "raw_gold")
    store = os.path.join(scratch_dir, "store")
    cut = F.lit("2026-01-15 00:00:00").cast("timestamp_ntz").cast("timestamp")
    upsert_gold_hourly(spark, raw.where(F.col("create_at_bi") <= F.to_utc_timestamp(cut, "UTC")), store)
    early = os.path.join(store, "bucket_day=2025-10-02")
    before = sorted(os.listdir(early))
    batch = raw.where(F.col("create_at_bi") > F.to_utc_timestamp(cut, "UTC"))
    upsert_gold_hourly(spark, batch, store)
    once = spark_rows(read_store(spark, store, SERIES_KEYS))
    upsert_gold_hourly(spark, batch, store)
    assert spark_rows(read_store(spark, store, SERIES_KEYS)) == once
    want = spark_rows(marts.gold_price_hr_mart(raw).select(*SERIES_KEYS, "rounded_timestamp", "price"))
    assert once == want
    # Quotes of early October were all loaded before the cut: that partition's files are untouched.
    assert sorted(os.listdir(early)) == before


def test_watermark_drops_only_when_asked(spark, scratch_dir):
    t0 = datetime(2026, 1, 20, 0, 5, tzinfo=timezone.utc)
    on_time = [("BTC", 10.0, None, t0.replace(hour=10)), ("BTC", 11.0, None, t0.replace(hour=11))]
    late = [("BTC", 99.0, None, t0)]
    for watermark, expect_late in ((None, True), ("2 hours", False)):
        base = os.path.join(scratch_dir, "wm-" + (watermark or "none").replace(" ", ""))
        land, no_gold = os.path.join(base, "landing"), os.path.join(base, "no-gold")
        os.makedirs(land)
        os.makedirs(no_gold)
        # The late quote lands after a batch ten hours newer has been processed.
        for i, rows in enumerate([on_time, late]):
            part = os.path.join(base, "_tmp", str(i))
            spark.createDataFrame(rows, schemas.RAW_COIN).coalesce(1).write.parquet(part)
            _land(part, land, f"raw_coin-{i}.parquet")
            staged = quote_stream(spark, no_gold, land, max_files_per_trigger=1)
            stream_hourly_max(spark, staged, os.path.join(base, "store"), os.path.join(base, "ck"),
                              watermark=watermark).awaitTermination()
        hours = {r.rounded_timestamp.hour for r in read_store(spark, os.path.join(base, "store"), FEED_KEYS).collect()}
        assert (7 in hours) == expect_late  # 00:05 UTC is the 07:00 Bangkok bucket
        assert {17, 18} <= hours
