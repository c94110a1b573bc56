"""Exchange-rate snapshots stored by day, with an index.

One poll gives one small snapshot. Here all snapshots of a day lie together, as
in the plain snapshot store, and a small index tells
which days there are, where they lie and what they hold. A merge opens and
rewrites only the days of its batch. It writes them to new folders, followed by
a new index, and then makes that index the current one; readers never see half
a merge, and a merge that breaks off changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.plans.landing import FX_STORED
from quotecraft.plans.published import current_run, publish_run
from quotecraft.sources.landing import fx_snapshot_candidates, latest_per_snapshot
from quotecraft.sources.sinks import append_partitions
from quotecraft.sources.tables import new_run_dir, scan_table

INDEX = "day date, base string, snapshots long, first_snapshot string, last_snapshot string, folder string"


def snapshot_index(spark: SparkSession, store: str) -> DataFrame:
    """One row per day and base: how many snapshots it has, the first and last key, and where they lie."""
    run = current_run(spark, store)
    return spark.read.schema(INDEX).parquet(f"{store}/{run.folder}") if run else spark.createDataFrame([], INDEX)


def read_days(spark: SparkSession, store: str, days: list[date] | None = None) -> DataFrame:
    """The stored snapshots of some days (all by default); only the folders of those days are opened."""
    index = snapshot_index(spark, store)
    wanted = index if days is None else index.where(F.col("day").isin(days))
    paths = [f"{store}/{r.folder}/day={r.day}" for r in wanted.select("day", "folder").distinct().collect()] if days != [] else []
    return spark.read.schema(FX_STORED).parquet(*paths) if paths else spark.createDataFrame([], FX_STORED)


def merge_days(spark: SparkSession, candidates: DataFrame, store: str) -> None:
    """Add snapshot candidates to the store; the newest response of each base and key wins.

    The driver holds the list of days that the batch touches, one entry per
    calendar day, and no snapshot.
    """
    day = F.to_date(F.substring("snapshot", 1, 10)).alias("day")
    batch = latest_per_snapshot(candidates).select(*FX_STORED.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r.day for r in batch.select(day).distinct().collect()]
        if not days:
            return
        version = uuid.uuid4().hex[:12]
        merged = latest_per_snapshot(batch.unionByName(read_days(spark, store, days)))
        append_partitions(merged.select(*FX_STORED.fieldNames(), day), f"{store}/days/{version}", ["day"], "base")
    finally:
        batch.unpersist()
    written = spark.read.schema("base string, snapshot string, day date").parquet(f"{store}/days/{version}")
    fresh = written.groupBy("day", "base").agg(
        F.count("*").alias("snapshots"), F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot")
    ).withColumn("folder", F.lit(f"days/{version}"))
    kept = snapshot_index(spark, store).where(~F.col("day").isin(days))
    fresh.unionByName(kept).repartition(1).write.parquet(f"{store}/index/{version}")
    publish_run(spark, store, f"index/{version}", datetime.now(timezone.utc))


def compact_fx_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the snapshots of all landed responses by day; returns the index."""
    store = f"{new_run_dir(spark, 'fx-days')}/fx_days"
    merge_days(spark, fx_snapshot_candidates(scan_table(spark, root, "landed_responses")), store)
    return snapshot_index(spark, store).drop("folder")
