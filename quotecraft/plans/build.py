"""The hourly transform run: freshness, staging, all five marts, twelve checks, gated publish.

Order of work:

1. source freshness of both raw tables (warnings only);
2. staging of both feeds (lazy projections);
3. per feed, one aggregate over the raw rows giving hourly maxima and the
   staging-check counts (the hourly profile), stored in the run's folder;
   the hourly mart is written from it;
4. both change snapshots, computed from the written hourly marts;
5. twelve checks: error checks summed from the profiles, warning checks on
   the snapshots and on freshness;
6. publish only when no check has status ``error``: a single row makes the
   run's folder the one that readers and the export job use.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotecraft.functions.time import LOCAL_ZONE
from quotecraft.operators import quality
from quotecraft.operators.hourly import HOURLY_COLUMNS, SERIES_KEYS, order_by_hour, with_hour
from quotecraft.operators.staging import stage_btc, stage_gold
from quotecraft.plans import marts
from quotecraft.plans.marts import RUN_CLOCK
from quotecraft.plans.published import publish_run
from quotecraft.sources.sinks import materialize
from quotecraft.sources.tables import new_run_dir, scan_table

REPORT = StructType([
    StructField("check_name", StringType(), True),
    StructField("severity", StringType(), True),
    StructField("failures", LongType(), True),
    StructField("status", StringType(), True),
])

# The twelve checks of a transform run, in the order they are reported.
CHECK_ORDER = [
    "freshness_bitcoin", "freshness_gold",
    "stg_btc_price_not_null", "stg_btc_timestamp_not_null",
    "stg_gold_price_not_null", "stg_gold_timestamp_not_null",
    "type_accepted_values", "gold_price_non_negative",
    "btc_hr_change_time_diff", "gold_hr_change_time_diff",
    "btc_open_time", "gold_close_time",
]


@dataclass
class BuildResult:
    """A run's check report, its marts, their folder below the publish root, and whether no error check failed."""

    report: DataFrame
    passed: bool
    marts: dict[str, DataFrame]
    folder: str


def hourly_profile(staged: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Hourly maxima together with the row counts the staging checks need.

    One partial aggregate per raw table yields both the hourly mart and the
    not-null and non-negative counts, so the checks do not scan raw rows again.
    """
    return with_hour(staged).groupBy(*keys, "rounded_timestamp").agg(
        F.max("price").alias("price"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        # A quote time is null exactly when its hour is, so the wall time need not be built.
        F.count_if(F.col("rounded_timestamp").isNull()).alias("null_time"),
        F.count_if(F.col("price") < 0).alias("negative_price"),
    )


def rebuild_marts(spark: SparkSession, raw_gold: DataFrame, raw_coin: DataFrame, out_root: str,
                  as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE,
                  include_union: bool = True) -> dict[str, DataFrame]:
    """Write the marts under ``out_root`` and return them as stored."""
    return rebuild_with_profiles(spark, raw_gold, raw_coin, out_root, as_of, zone, include_union)[0]


def rebuild_with_profiles(spark: SparkSession, raw_gold: DataFrame, raw_coin: DataFrame, out_root: str,
                          as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE,
                          include_union: bool = True) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write the marts and the hourly profiles under ``out_root``; return both as stored.

    The hourly profile (hourly-sized) is stored first; the hourly mart and
    the staging checks are read from it, and the snapshots from the stored
    hourly mart, so each raw table is scanned once for all of them.
    """
    def chain(staged: DataFrame, hourly_name: str, snapshot, snapshot_name: str):
        profile = materialize(spark, hourly_profile(staged), f"_profile_{hourly_name}", "table", out_root)
        hourly_df = profile.select(*HOURLY_COLUMNS)
        hourly = materialize(spark, hourly_df, hourly_name, "table", out_root, order_by_hour(hourly_df))
        snap = materialize(spark, snapshot(hourly, as_of, zone), snapshot_name, "table", out_root)
        return {hourly_name: hourly, snapshot_name: snap}, {hourly_name: profile}

    steps = [
        lambda: chain(stage_btc(raw_coin, zone, with_hour=True), "btc_price_hr", marts.btc_change_mart,
                      "btc_price_day_and_hr_change"),
        lambda: chain(stage_gold(raw_gold, zone, with_hour=True), "gold_price_hr", marts.gold_change_mart,
                      "gold_price_day_and_hr_change"),
    ]
    if include_union:
        steps.append(lambda: ({"btc_and_gold_price": materialize(
            spark, marts.btc_and_gold_price_mart(raw_gold, raw_coin, zone), "btc_and_gold_price", "table",
            out_root)}, {}))
    built: dict[str, DataFrame] = {}
    profiles: dict[str, DataFrame] = {}
    for made, prof in run_concurrently(steps):
        built.update(made)
        profiles.update(prof)
    return built, profiles


def run_concurrently(steps: list, workers: int = 4) -> list:
    """Run independent Spark actions as concurrent jobs and return their results in order.

    Small independent jobs then share the cluster instead of queueing; an
    exception in any step is raised here.
    """
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _freshness_check(fresh: DataFrame, name: str) -> DataFrame:
    return fresh.select(F.lit(name).alias("check_name"), F.lit("warn").alias("severity"),
                        F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures"),
                        ).withColumn("status", quality.check_status(F.col("failures"), F.col("severity")))


def _sum_checks(profile: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Summary rows for counts already kept per hour in ``profile``."""
    agg = profile.agg(*[F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(name) for name, _, col in checks])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"), F.col(name).alias("failures"))
        for name, sev, _ in checks])).alias("c")).select("c.*")
    return stacked.withColumn("status", quality.check_status(F.col("failures"), F.col("severity")))


def run_checks(profiles: dict[str, DataFrame], raw_gold: DataFrame, raw_coin: DataFrame, union: DataFrame,
               btc_snap: DataFrame, gold_snap: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE,
               freshness: DataFrame | None = None) -> DataFrame:
    """The twelve checks of a transform run as ``check_name, severity, failures, status``.

    Staging checks come from the stored hourly profiles; freshness reads only
    the load-time column of each raw table, unless ``freshness`` (rows of
    ``source_freshness`` for ``bitcoin`` and ``gold``) is already known.
    """
    if freshness is None:
        freshness = (quality.source_freshness(raw_coin, "bitcoin", "create_at_bi", as_of)
                     .unionByName(quality.source_freshness(raw_gold, "gold", "create_at_bi", as_of)))
    coin_checks = _sum_checks(profiles["btc_price_hr"], [
        ("stg_btc_price_not_null", "error", "null_price"),
        ("stg_btc_timestamp_not_null", "error", "null_time"),
    ])
    gold_checks = _sum_checks(profiles["gold_price_hr"], [
        ("stg_gold_price_not_null", "error", "null_price"),
        ("stg_gold_timestamp_not_null", "error", "null_time"),
        ("gold_price_non_negative", "error", "negative_price"),
    ])
    bad_types = quality.check_accepted_values(union, "type", ["btc", "gold"])
    return quality.quality_report([
        _freshness_check(freshness.where(F.col("source") == "bitcoin"), "freshness_bitcoin"),
        _freshness_check(freshness.where(F.col("source") == "gold"), "freshness_gold"),
        coin_checks,
        gold_checks,
        quality.summarize_rows("type_accepted_values", "error", bad_types),
        quality.summarize_rows("btc_hr_change_time_diff", "warn", quality.check_gap(btc_snap)),
        quality.summarize_rows("gold_hr_change_time_diff", "warn", quality.check_gap(gold_snap)),
        quality.summarize_rows("btc_open_time", "warn", quality.check_anchor_hour(btc_snap, "open_time", 0, zone)),
        quality.summarize_rows("gold_close_time", "warn", quality.check_anchor_hour(gold_snap, "close_time", 3)),
    ])


def build_run(spark: SparkSession, raw_gold: DataFrame, raw_coin: DataFrame, publish_root: str,
              as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE) -> BuildResult:
    """Build all marts of a run in a new folder below ``publish_root`` and check them; readers don't see them yet."""
    fresh = (quality.source_freshness(raw_coin, "bitcoin", "create_at_bi", as_of)
             .unionByName(quality.source_freshness(raw_gold, "gold", "create_at_bi", as_of)))
    fresh_rows = fresh.collect()  # freshness is known before any mart is built
    folder = f"runs/{uuid.uuid4().hex[:12]}"
    built, profiles = rebuild_with_profiles(spark, raw_gold, raw_coin, f"{publish_root}/{folder}", as_of, zone)
    known = spark.createDataFrame([tuple(r) for r in fresh_rows], fresh.schema)
    report_rows = run_checks(profiles, raw_gold, raw_coin, built["btc_and_gold_price"], built["btc_price_day_and_hr_change"],
                             built["gold_price_day_and_hr_change"], as_of, zone, freshness=known).collect()
    order = {n: i for i, n in enumerate(CHECK_ORDER)}
    report_rows = sorted(report_rows, key=lambda r: order.get(r["check_name"], len(order)))
    report = spark.createDataFrame([tuple(r) for r in report_rows], REPORT)
    return BuildResult(report, not any(r["status"] == "error" for r in report_rows), built, folder)


def transform_run(spark: SparkSession, raw_gold: DataFrame, raw_coin: DataFrame, publish_root: str,
                  as_of: datetime = RUN_CLOCK, zone: str = LOCAL_ZONE) -> BuildResult:
    """Run the whole hourly transform and publish its marts together, but only if no error check fails."""
    result = build_run(spark, raw_gold, raw_coin, publish_root, as_of, zone)
    if result.passed:
        publish_run(spark, publish_root, result.folder, as_of)
    return result


def build_market_marts(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """The hourly transform run over a folder of raw tables; returns its twelve-row check report."""
    result = transform_run(spark, scan_table(spark, root, "raw_gold"), scan_table(spark, root, "raw_coin"),
                           new_run_dir(spark, "published"), as_of)
    return result.report
