"""A stored hourly-maximum table that is merged into instead of rebuilt.

The store is Parquet partitioned by ``bucket_day`` (the local date of the
hour; null-hour buckets sit in the null partition) plus any leading key such
as the feed ``type``. A merge appends the hours of a batch that are new or
raise the stored price and touches no file that is already there; reading
takes the largest price of each hour. A crash can therefore lose nothing that
was stored, and merging a batch again, as a restarted stream does, adds only
what is missing. ``compact_hourly`` copies a store that has gathered many
files into a new one with one row per hour.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from quotecraft.functions.time import LOCAL_ZONE, MICROS_PER_DAY, micros_of_ntz
from quotecraft.operators.hourly import SERIES_KEYS, hourly_max, merge_hourly_max
from quotecraft.operators.staging import stage_gold
from quotecraft.sources.sinks import append_partitions
from quotecraft.sources.tables import table_exists

DAY_COLUMN = "bucket_day"


def bucket_day(ts: str = "rounded_timestamp") -> F.Column:
    """Local date of an hour bucket, as ``yyyy-MM-dd`` text (null for a null hour)."""
    m = micros_of_ntz(F.col(ts))
    return F.date_format(F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int")), "yyyy-MM-dd")


def _store_schema_cols(keys: list[str]) -> list[str]:
    return [*keys, "rounded_timestamp", "price"]


def store_schema(keys: list[str]) -> StructType:
    """Explicit schema of a store keyed by string ``keys``: partition values are never re-inferred."""
    return StructType([*[StructField(k, StringType(), True) for k in keys],
                       StructField("rounded_timestamp", TimestampNTZType(), True),
                       StructField("price", DoubleType(), True),
                       StructField(DAY_COLUMN, StringType(), True)])


def upsert_hourly(spark: SparkSession, batch_hourly: DataFrame, store: str, keys: list[str],
                  partition_keys: list[str] | None = None) -> None:
    """Merge batch hourly maxima (``keys, rounded_timestamp, price``) into the store at ``store``.

    Only stored days between the first and the last of the batch are read.
    """
    parts = [*(partition_keys or []), DAY_COLUMN]
    batch = batch_hourly.select(*_store_schema_cols(keys)).withColumn(DAY_COLUMN, bucket_day())
    if not table_exists(spark, store, store_schema(keys)):
        append_partitions(batch, store, parts, "series")
        return
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, last = batch.agg(F.min(DAY_COLUMN), F.max(DAY_COLUMN)).first()
        day = F.col(DAY_COLUMN)
        touched = (spark.read.schema(store_schema(keys)).parquet(store)
                   .where(day.isNull() | day.between(F.lit(first), F.lit(last))))
        merged = merge_hourly_max(touched, batch, [*keys, DAY_COLUMN])
        append_partitions(merged.where("changed").drop("changed"), store, parts, "series")
    finally:
        batch.unpersist()


def read_store(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """The stored hourly maxima, one row per key and hour."""
    rows = spark.read.schema(store_schema(keys)).parquet(store)
    return rows.groupBy(*keys, "rounded_timestamp").agg(F.max("price").alias("price"))


def compact_hourly(spark: SparkSession, store: str, target: str, keys: list[str],
                   partition_keys: list[str] | None = None) -> None:
    """Copy the store to the new folder ``target`` with one row per key and hour; the old one stays."""
    rows = read_store(spark, store, keys).withColumn(DAY_COLUMN, bucket_day())
    append_partitions(rows, target, [*(partition_keys or []), DAY_COLUMN], "series")


def upsert_gold_hourly(spark: SparkSession, raw_batch: DataFrame, store: str, zone: str = LOCAL_ZONE) -> None:
    """Merge a batch of raw gold quotes into a stored gold hourly-maximum table.

    Keys are series, currency and unit; quotes with no time form the null
    hour of their key.
    """
    hourly = hourly_max(stage_gold(raw_batch, zone, with_hour=True), SERIES_KEYS, keep_null_hour=True)
    upsert_hourly(spark, hourly, store, SERIES_KEYS)
