"""Landing jobs: label, decode, quarantine and load landed vendor responses.

The ingest jobs are the batch form of the hourly pollers: each good response
becomes one raw row, every other response is kept in a quarantine table with
the reason it was held back, and nothing is deduplicated on append.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotecraft import schemas
from quotecraft.functions.time import utc_key
from quotecraft.sources import landing, payloads
from quotecraft.sources.sinks import append_raw, materialize, replace_partitions, replace_table
from quotecraft.sources.tables import file_provenance, new_run_dir, scan_table, table_exists

# Stored FX snapshot rows keep the landing id so a later batch can tell which
# response of a key is the newest.
FX_STORED = StructType([
    StructField("timestamp", LongType(), True),
    StructField("rates", schemas.FX_SNAPSHOT["rates"].dataType, True),
    StructField("create_at_bi", schemas.FX_SNAPSHOT["create_at_bi"].dataType, True),
    StructField("response_id", LongType(), True),
    StructField("base", schemas.FX_SNAPSHOT["base"].dataType, True),
    StructField("snapshot", schemas.FX_SNAPSHOT["snapshot"].dataType, True),
])
# A folder holds the snapshots of a day, and its files the rest of their keys.
DAY_CHARS = len("yyyy-MM-dd")
FX_FILES = StructType([*FX_STORED.fields, StructField("rest", StringType(), True)])
READY = StructType([StructField("id", LongType(), True)])
FX_COLUMNS = ["base", "snapshot", "timestamp", "rates", "create_at_bi"]


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "landed_responses")


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response labelled ``ok``, ``quota`` or ``error``."""
    return landing.classify_responses(_landed(spark, root)).select("response_id", "source", "status", "outcome")


def decode_coin_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each good coin response as one typed row: ticker, USD and THB."""
    return landing.decode_coin_quotes(_landed(spark, root))


def decode_gold_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each good gold response as one row of the 23 typed quote fields."""
    return landing.decode_gold_quotes(_landed(spark, root))


def decode_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each good exchange-rate response with base, quote time and the full rate map."""
    return landing.decode_fx_rates(_landed(spark, root))


def quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that must not be loaded, with its reason."""
    return landing.quarantined_responses(_landed(spark, root))


def fx_rates_mart(landed: DataFrame) -> DataFrame:
    """The newest rate of every base and currency, with its quote time and the key of its snapshot."""
    return payloads.newest_rates(payloads.fx_quotes(landed)).select(
        "base", "currency", "rate", "timestamp", utc_key(F.timestamp_micros("loaded")).alias("snapshot"))


def fx_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the table of newest exchange rates (replacing the stored one) and return it."""
    return materialize(spark, fx_rates_mart(_landed(spark, root)), "fx_latest_rates", "table", new_run_dir(spark, "marts"))


def payload_field_report(spark: SparkSession, root: str) -> DataFrame:
    """The fields and value types that each feed's good responses carry, and whether they are loaded."""
    return payloads.field_report(_landed(spark, root))


def quote_file_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The stored file each landed response row was read from."""
    return file_provenance(_landed(spark, root)).select("response_id", "source", "fetched_at", "file_name")


def ingest(landed: DataFrame, source: str, target: str, quarantine: str) -> None:
    """Append the loadable responses of one feed to its raw table and hold back the rest.

    Each response is labelled and decoded once; the result (bodies dropped)
    is persisted for the two map-only writes, so bodies are read and parsed
    a single time. A lost executor recomputes its part from the landed files.
    The raw table is created on first append; nothing is deduplicated.
    """
    labelled = (landed.where(F.col("source") == source)
                .select("response_id", "source", "status",
                        landing.hold_reason(F.col("status"), F.col("body")).alias("reason"),
                        F.struct(*landing.raw_columns(source)).alias("row"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        append_raw(labelled.where(F.col("reason").isNull()).select("row.*"), target)
        append_raw(labelled.where(F.col("reason").isNotNull()).select("response_id", "source", "status", "reason"),
                   quarantine)
    finally:
        labelled.unpersist()


def ingest_coin_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load good coin responses into a new raw coin table; returns the rows appended."""
    out = new_run_dir(spark, "ingest-coin")
    ingest(_landed(spark, root), "coin", f"{out}/raw_coin", f"{out}/quarantine")
    return spark.read.schema(schemas.RAW_COIN).parquet(f"{out}/raw_coin")


def ingest_gold_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load good gold responses into a new raw gold table; returns the rows appended."""
    out = new_run_dir(spark, "ingest-gold")
    ingest(_landed(spark, root), "gold", f"{out}/raw_gold", f"{out}/quarantine")
    return spark.read.schema(schemas.RAW_GOLD).parquet(f"{out}/raw_gold")


def _stored_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """Stored snapshots with their whole keys, and the ``folder`` value of the partition that holds each."""
    rows = spark.read.schema(FX_FILES).parquet(target).withColumn("folder", F.col("snapshot"))
    return rows.withColumn("snapshot", F.concat("folder", F.coalesce("rest", F.lit("")))).drop("rest")


def _replace_folders(snapshots: DataFrame, target: str) -> None:
    rest = F.substring("snapshot", F.length("folder") + 1, F.length("snapshot"))
    laid = snapshots.withColumn("rest", rest).withColumn("snapshot", F.col("folder")).drop("folder")
    # A folder holds at most one snapshot a second, so each fits one task.
    replace_partitions(laid, target, ["base", "snapshot"], spread=True)


def land_snapshots(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Write FX snapshot candidates into a snapshot store partitioned by base and the day of the key.

    The newest response of a key wins, whether it is in this batch or was
    stored by an earlier one. Only folders in which the batch wins a key are
    replaced, together with their other snapshots. Their new content is first
    written beside the store: a landing that breaks off while folders are
    replaced is finished by the next one. Stores with a folder per snapshot
    stay valid, and their keys keep their folders.
    """
    ready, content = f"{target}/_merge/ready", f"{target}/_merge/content"
    won = landing.latest_per_snapshot(batch).select(*FX_STORED.fieldNames(), F.substring("snapshot", 1, DAY_CHARS).alias("folder"))
    if table_exists(spark, ready, READY) and spark.read.schema(READY).parquet(ready).count():
        _replace_folders(spark.read.schema(won.schema).parquet(content), target)
        replace_table(spark.range(0), ready)
    if not table_exists(spark, target, FX_FILES):
        _replace_folders(won, target)
        return
    # An empty base is stored as a null partition value.
    stored = _stored_snapshots(spark, target).withColumn("base", F.coalesce("base", F.lit("")))
    before = stored.select("base", "snapshot", F.col("folder").alias("held_in"), F.col("response_id").alias("held_id"))
    won = (won.join(before, ["base", "snapshot"], "left").where("held_id is null or held_id < response_id")
           .withColumn("folder", F.coalesce("held_in", "folder")).drop("held_in", "held_id").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        others = (stored.join(won.select("base", "folder").distinct(), ["base", "folder"], "left_semi")
                  .join(won.select("base", "snapshot"), ["base", "snapshot"], "left_anti"))
        replace_table(won.unionByName(others), content)
    finally:
        won.unpersist()
    replace_table(spark.range(1), ready)
    _replace_folders(spark.read.schema(won.schema).parquet(content), target)
    replace_table(spark.range(0), ready)


def read_fx_snapshots(spark: SparkSession, target: str) -> DataFrame:
    return _stored_snapshots(spark, target).select(*FX_COLUMNS)


def land_fx_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store each good FX response as a snapshot keyed by base and load second; returns the store."""
    target = f"{new_run_dir(spark, 'fx')}/fx_snapshots"
    land_snapshots(spark, landing.fx_snapshot_candidates(_landed(spark, root)), target)
    return read_fx_snapshots(spark, target)
