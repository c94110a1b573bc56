"""Run one job from the command line and store or show its result.

    spark-submit --py-files quotecraft.zip quotecraft/cli.py <job> <tables-folder> [--as-of TIME] [--out PATH] [--show N]

or, with the package installed or on the path, ``python -m quotecraft.cli``.
With ``--out`` the result is written as Parquet (replacing PATH) by the
executors; otherwise the first N rows are printed. Jobs that compare with a
clock, such as freshness and change snapshots, use the current time unless
``--as-of`` names another.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotecraft.plans import build, fx_days, landing, monitoring, publish, schedule, transform
from quotecraft.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes a session and a folder of tables."""
    return {
        "check_staged_not_null": transform.check_staged_not_null,
        "check_accepted_types": transform.check_accepted_types,
        "check_gold_non_negative": transform.check_gold_non_negative,
        "check_hour_gap": transform.check_hour_gap,
        "check_anchor_hour": transform.check_anchor_hour,
        "source_freshness": monitoring.source_freshness,
        "series_freshness": monitoring.series_freshness,
        "feeds_ready_gate": monitoring.feeds_ready_gate,
        "repeated_gold_rows": monitoring.repeated_gold_rows,
        "late_gold_loads": monitoring.late_gold_loads,
        "classify_responses": landing.classify_responses,
        "decode_coin_quotes": landing.decode_coin_quotes,
        "decode_gold_quotes": landing.decode_gold_quotes,
        "decode_fx_rates": landing.decode_fx_rates,
        "quarantined_responses": landing.quarantined_responses,
        "ingest_coin_responses": landing.ingest_coin_responses,
        "ingest_gold_responses": landing.ingest_gold_responses,
        "land_fx_snapshots": landing.land_fx_snapshots,
        "stream_ingest_coin_responses": streams.stream_ingest_coin_responses,
        "stream_ingest_gold_responses": streams.stream_ingest_gold_responses,
        "stream_land_fx_snapshots": streams.stream_land_fx_snapshots,
        "quote_file_provenance": landing.quote_file_provenance,
        "stage_coin_quotes": transform.stage_coin_quotes,
        "stage_gold_quotes": transform.stage_gold_quotes,
        "btc_and_gold_price": transform.btc_and_gold_price,
        "btc_price_hr": transform.btc_price_hr,
        "gold_price_hr": transform.gold_price_hr,
        "btc_price_day_and_hr_change": transform.btc_price_day_and_hr_change,
        "gold_price_day_and_hr_change": transform.gold_price_day_and_hr_change,
        "price_as_of": transform.price_as_of,
        "latest_hourly_price": transform.latest_hourly_price,
        "build_market_marts": build.build_market_marts,
        "export_market_tables": publish.export_market_tables,
        "export_union_table": publish.export_union_table,
        "send_price_alerts": publish.send_price_alerts,
        "hourly_changes": transform.hourly_changes,
        "daily_price_candles": transform.daily_price_candles,
        "hour_gap_report": transform.hour_gap_report,
        "response_status_daily": monitoring.response_status_daily,
        "assign_interval": schedule.assign_interval,
        "quotes_per_interval": schedule.quotes_per_interval,
        "interval_spine_catchup": schedule.interval_spine_catchup,
        "interval_spine_no_catchup": schedule.interval_spine_no_catchup,
        "stream_hourly_max": streams.stream_hourly_max,
        "load_latency_quantiles": monitoring.load_latency_quantiles,
        "approx_active_series_daily": monitoring.approx_active_series_daily,
        "quarantine_daily": monitoring.quarantine_daily,
        "fx_latest_rates": landing.fx_latest_rates,
        "payload_field_report": landing.payload_field_report,
        "gold_price_usd_thb": transform.gold_price_usd_thb,
        "moving_day_high": transform.moving_day_high,
        "price_comovement": transform.price_comovement,
        "compact_fx_snapshots": fx_days.compact_fx_snapshots,
        "stream_repeated_landings": streams.stream_repeated_landings,
        "backfill_plan": schedule.backfill_plan,
    }


def instant(text: str) -> datetime:
    """An ISO time such as ``2026-01-26T05:10``; it is UTC unless it names an offset."""
    at = datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=timezone.utc)


def run_job(name: str, spark: SparkSession, tables: str, as_of: datetime | None = None) -> DataFrame:
    """Run a job at the clock ``as_of``, by default now; jobs without a clock ignore it."""
    job = jobs()[name]
    if "as_of" in inspect.signature(job).parameters:
        return job(spark, tables, as_of=as_of or datetime.now(timezone.utc))
    return job(spark, tables)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a quotecraft job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder holding raw_gold.parquet, raw_coin.parquet, ...")
    parser.add_argument("--as-of", type=instant, help="clock of the run, ISO format, UTC by default (default: now)")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quotecraft-{args.job}").getOrCreate()
    result = run_job(args.job, spark, args.tables, args.as_of)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
