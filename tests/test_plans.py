"""Physical-plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import os
import re

import pytest

from quotecraft.plans import landing, monitoring, publish, schedule, transform

KEYED = {
    "btc_price_hr": transform.btc_price_hr,
    "gold_price_day_and_hr_change": transform.gold_price_day_and_hr_change,
    "btc_price_day_and_hr_change": transform.btc_price_day_and_hr_change,
    "price_as_of": transform.price_as_of,
    "latest_hourly_price": transform.latest_hourly_price,
    "hourly_changes": transform.hourly_changes,
    "hour_gap_report": transform.hour_gap_report,
    "check_hour_gap": transform.check_hour_gap,
    "series_freshness": monitoring.series_freshness,
    "repeated_gold_rows": monitoring.repeated_gold_rows,
    "response_status_daily": monitoring.response_status_daily,
    "quotes_per_interval": schedule.quotes_per_interval,
    "decode_gold_quotes": landing.decode_gold_quotes,
}

SLOW = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(KEYED))
def test_no_python_udf_cross_join_or_sort_aggregate(spark, tables, name):
    text = plan(KEYED[name](spark, os.path.join(tables, "sf0.01")))
    assert not [op for op in SLOW if op in text], text


def test_snapshot_shuffles_raw_rows_once_then_hourly_rows_once(spark, tables):
    text = plan(transform.btc_price_day_and_hr_change(spark, os.path.join(tables, "sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2
    assert "partial_max(" in text  # the hourly maximum is combined map-side


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(transform.stage_coin_quotes(spark, os.path.join(tables, "sf0.01")))
    assert "ReadSchema: struct<fsym:string,USD:double,create_at_bi:timestamp>" in text
    text = plan(transform.check_gold_non_negative(spark, os.path.join(tables, "sf0.01")))
    assert "ReadSchema: struct<timestamp:bigint,currency:string,symbol:string,price:double>" in text


def test_as_of_cut_reaches_the_scan(spark, tables):
    text = plan(transform.price_as_of(spark, os.path.join(tables, "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(timestamp,\d+\)", text), text


def test_alerts_and_fx_rates_use_no_loop_join_or_sort_aggregate(spark, tables):
    root = os.path.join(tables, "sf0.01")
    for df in (publish.send_price_alerts(spark, root), landing.fx_latest_rates(spark, root)):
        text = plan(df)
        assert not [op for op in SLOW if op in text], text
