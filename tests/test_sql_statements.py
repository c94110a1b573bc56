"""Every job that has a DuckDB statement returns the same rows as that statement.

Runs on the regular tables and on the odd copy (nulls, repeated rows and
repeated keys), under a session time zone with daylight saving.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_rows, spark_rows
from quotecraft.plans import build, fx_days, landing, monitoring, publish, schedule, transform
from quotecraft.plans.sql_statements import available, load
from quotecraft.streaming import jobs as streams

JOBS = {
    **{n: getattr(transform, n) for n in [
        "stage_coin_quotes", "stage_gold_quotes", "btc_and_gold_price", "btc_price_hr", "gold_price_hr",
        "btc_price_day_and_hr_change", "gold_price_day_and_hr_change", "price_as_of", "latest_hourly_price",
        "hourly_changes", "hour_gap_report", "daily_price_candles", "moving_day_high", "gold_price_usd_thb", "price_comovement", "check_staged_not_null", "check_accepted_types",
        "check_gold_non_negative", "check_hour_gap", "check_anchor_hour"]},
    **{n: getattr(monitoring, n) for n in [
        "source_freshness", "series_freshness", "feeds_ready_gate", "repeated_gold_rows", "late_gold_loads",
        "response_status_daily", "quarantine_daily"]},
    **{n: getattr(landing, n) for n in [
        "classify_responses", "decode_coin_quotes", "decode_gold_quotes", "decode_fx_rates",
        "quarantined_responses", "ingest_coin_responses", "ingest_gold_responses", "quote_file_provenance",
        "fx_latest_rates", "payload_field_report"]},
    **{n: getattr(schedule, n) for n in [
        "assign_interval", "quotes_per_interval", "interval_spine_catchup", "interval_spine_no_catchup", "backfill_plan"]},
    **{n: getattr(streams, n) for n in [
        "stream_ingest_coin_responses", "stream_ingest_gold_responses", "stream_hourly_max", "stream_repeated_landings"]},
    "export_union_table": publish.export_union_table,
    "send_price_alerts": publish.send_price_alerts,
    "build_market_marts": build.build_market_marts,
    "compact_fx_snapshots": fx_days.compact_fx_snapshots,
    "land_fx_snapshots": landing.land_fx_snapshots,
    "stream_land_fx_snapshots": streams.stream_land_fx_snapshots,
}


FOLDERS = os.environ.get("SQL_TEST_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_its_sql_statement(spark, tables, name, folder):
    root = os.path.join(tables, folder)
    job = JOBS[name]
    got = job(spark, root)
    names, want = duck_rows(load(name), root)
    assert [f.name for f in got.schema.fields] == names
    have = spark_rows(got)
    assert have == want, diff(have, want)


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)
