"""Merges into stored tables: what they read, write and restore. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from compare import spark_rows

from quotecraft.operators.hourly import SERIES_KEYS
from quotecraft.plans.hourly_store import compact_hourly, read_store, upsert_hourly
from quotecraft.plans.landing import FX_STORED, land_snapshots, read_fx_snapshots

HOURLY = "series string, currency string, unit string, rounded_timestamp timestamp_ntz, price double"


def hours(spark, *rows):
    return spark.createDataFrame([("S", "USD", "/oz", t, p) for t, p in rows], HOURLY)


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


D1, D2, D3 = (datetime(2026, 1, d, 5) for d in (1, 2, 3))


def test_hourly_merge_adds_only_changed_hours_and_opens_only_its_days(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    upsert_hourly(spark, hours(spark, (D1, 1.0), (D2, 2.0), (D3, 3.0), (None, None)), store, SERIES_KEYS)
    before = files(store)
    # A file no reader can parse: the merge succeeds only if it never opens that day.
    broken = os.path.join(store, "bucket_day=2026-01-01", "part-99999-broken.parquet")
    with open(broken, "wb") as f:
        f.write(b"not a parquet file")
    batch = hours(spark, (D2, 1.5), (D3, 4.0), (None, 7.0))
    upsert_hourly(spark, batch, store, SERIES_KEYS)
    added = files(store) - before - {broken}
    assert before <= files(store)
    assert {os.path.basename(os.path.dirname(f)) for f in added} == {"bucket_day=2026-01-03", "bucket_day=__HIVE_DEFAULT_PARTITION__"}
    upsert_hourly(spark, batch, store, SERIES_KEYS)
    assert files(store) == before | added | {broken}


def test_compaction_keeps_the_hours(spark, scratch_dir):
    store, small = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "small")
    for price in (1.0, 3.0, 2.0):
        upsert_hourly(spark, hours(spark, (D1, price), (None, None)), store, SERIES_KEYS)
    compact_hourly(spark, store, small, SERIES_KEYS)
    want = spark_rows(hours(spark, (D1, 3.0), (None, None)))
    assert spark_rows(read_store(spark, store, SERIES_KEYS)) == spark_rows(read_store(spark, small, SERIES_KEYS)) == want
    assert spark.read.parquet(small).count() == 2


def snapshots(spark, *rows):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(i, {"THB": rate}, at, i, "USD", key) for key, i, rate in rows], FX_STORED)


def test_snapshot_merge_restores_lost_keys_and_keeps_newer_ones(spark, scratch_dir):
    whole, cut = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "cut")
    batch = snapshots(spark, ("a", 5, 1.0), ("b", 6, 2.0), ("b", 4, 9.0))
    land_snapshots(spark, snapshots(spark, ("a", 7, 3.0), ("b", 1, 4.0), ("c", 2, 5.0)), whole)
    untouched = {f for f in files(whole) if "snapshot=b" not in f}
    land_snapshots(spark, batch, whole)
    assert untouched <= files(whole)
    want = spark_rows(read_fx_snapshots(spark, whole))
    rates = {r.snapshot: r.rates["THB"] for r in read_fx_snapshots(spark, whole).collect()}
    assert rates == {"a": 3.0, "b": 2.0, "c": 5.0}
    # The same store after a crash that lost one key; the batch then runs again.
    spark.read.schema(FX_STORED).parquet(whole).where("snapshot != 'b'").write.partitionBy("base", "snapshot").parquet(cut)
    land_snapshots(spark, batch, cut)
    assert spark_rows(read_fx_snapshots(spark, cut)) == want


def test_snapshots_of_a_day_share_a_folder_and_survive_a_broken_landing(spark, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "store")
    at = lambda second: f"2026-01-01_00-00-{second:02d}"
    rates = lambda: {r.snapshot: r.rates["THB"] for r in read_fx_snapshots(spark, store).collect()}
    land_snapshots(spark, snapshots(spark, *[(at(i), i, float(i)) for i in range(20)]), store)
    assert len({os.path.dirname(f) for f in files(store) if "snapshot=" in f}) == 1
    land_snapshots(spark, snapshots(spark, (at(3), 30, 0.5), (at(4), 1, 9.0), (at(20), 31, 20.0)), store)
    want = {at(i): float(i) for i in range(21)} | {at(3): 0.5}
    assert rates() == want

    def broken(*_):
        raise RuntimeError("made up for this test: the landing ends before it replaces folders")

    with monkeypatch.context() as patch:
        patch.setattr("quotecraft.plans.landing._replace_folders", broken)
        with pytest.raises(RuntimeError):
            land_snapshots(spark, snapshots(spark, (at(5), 40, 0.25)), store)
    land_snapshots(spark, snapshots(spark, ("2026-01-02_00-00-00", 41, 1.0)), store)
    assert rates() == want | {at(5): 0.25, "2026-01-02_00-00-00": 1.0}
