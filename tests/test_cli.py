"""The command-line runner stores a job's result."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from quotecraft import cli


def test_cli_writes_a_job_result(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "latest")
    cli.main(["latest_hourly_price", os.path.join(tables, "sf0.001"), "--out", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["type", "series", "currency", "unit", "rounded_timestamp", "price"]
    assert stored.count() > 0


def test_cli_lists_every_job():
    assert {"build_market_marts", "stream_hourly_max", "fx_latest_rates"} <= set(cli.jobs())


def test_clock_of_a_run(spark, tables):
    root = os.path.join(tables, "sf0.001")
    ages = [cli.run_job("source_freshness", spark, root, at).collect() for at in (cli.instant("2026-01-26T05:10"), None)]
    assert cli.instant("2026-01-26T05:10") == datetime(2026, 1, 26, 5, 10, tzinfo=timezone.utc)
    # Without a clock the stored loads are measured against now, long after them.
    assert all(now.age_seconds > then.age_seconds for then, now in zip(*map(sorted, ages), strict=True))
    assert cli.run_job("classify_responses", spark, root).count() > 0
