"""Streaming jobs over a folder of tables, each drained with ``availableNow``.

Each job keeps its checkpoints and outputs under a fresh run folder in the
session's shared working folder, runs until everything that has landed is
processed, and returns the output table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft import schemas
from quotecraft.operators.hourly import FEED_KEYS
from quotecraft.plans.hourly_store import read_store
from quotecraft.plans.landing import read_fx_snapshots
from quotecraft.sources.tables import new_run_dir
from quotecraft.streaming.hourly import quote_stream
from quotecraft.streaming.hourly import stream_hourly_max as start_hourly_max
from quotecraft.streaming.ingest import LANDED_FILES, await_all, landed_stream, stream_ingest, stream_land_fx
from quotecraft.streaming.repeats import repeated_landings
from quotecraft.streaming.repeats import stream_repeated_landings as start_repeated_landings


def _ingest(spark: SparkSession, root: str, source: str, table: str, schema) -> DataFrame:
    out = new_run_dir(spark, f"stream-{source}")
    await_all(stream_ingest(spark, root, source, f"{out}/{table}", f"{out}/quarantine",
                            f"{out}/_checkpoints", pattern=LANDED_FILES))
    return spark.read.schema(schema).parquet(f"{out}/{table}")


def stream_ingest_coin_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load newly landed coin responses into the raw coin table; returns the table."""
    return _ingest(spark, root, "coin", "raw_coin", schemas.RAW_COIN)


def stream_ingest_gold_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load newly landed gold responses into the raw gold table; returns the table."""
    return _ingest(spark, root, "gold", "raw_gold", schemas.RAW_GOLD)


def stream_land_fx_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land FX snapshots from newly landed responses; returns the snapshot store."""
    out = new_run_dir(spark, "stream-fx")
    stream_land_fx(spark, root, f"{out}/fx_snapshots", f"{out}/_checkpoints/fx").awaitTermination()
    return read_fx_snapshots(spark, f"{out}/fx_snapshots")


def stream_repeated_landings(spark: SparkSession, root: str) -> DataFrame:
    """Keep every landed response as it arrives; returns the report of those landed more than once."""
    out = new_run_dir(spark, "stream-repeats")
    start_repeated_landings(landed_stream(spark, root), f"{out}/store", f"{out}/_checkpoints").awaitTermination()
    return repeated_landings(spark, f"{out}/store")


def stream_hourly_max(spark: SparkSession, root: str) -> DataFrame:
    """Hourly maxima of all gold and coin series, kept current from the raw quote streams."""
    out = new_run_dir(spark, "stream-hourly")
    staged = quote_stream(spark, root, root)
    start_hourly_max(spark, staged, f"{out}/hourly", f"{out}/_checkpoints/hourly").awaitTermination()
    return read_store(spark, f"{out}/hourly", FEED_KEYS).select(
        "type", "series", "price", "currency", "unit", "rounded_timestamp")
