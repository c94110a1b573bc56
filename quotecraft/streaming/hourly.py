"""Hourly maxima kept current as quotes stream in.

Gold and coin raw files are read as one stream, staged, and each micro-batch
is reduced to its hourly maxima and merged into a stored hourly table
(``foreachBatch``): only the partitions the batch changes are rewritten,
merged with their stored rows. No row is dropped for lateness unless a
watermark is asked for, so a late quote raises its bucket exactly as a full
rebuild would. Because the merge keeps the larger price, a replayed batch
changes nothing and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotecraft import schemas
from quotecraft.functions.time import LOCAL_ZONE, micros_of_ntz, ntz_from_micros
from quotecraft.operators.hourly import FEED_KEYS, hourly_max
from quotecraft.operators.staging import stage_btc, stage_gold, union_prices
from quotecraft.plans.hourly_store import upsert_hourly
from quotecraft.streaming.ingest import MAX_FILES_PER_BATCH

GOLD_FILES = "raw_gold*.parquet"
COIN_FILES = "raw_coin*.parquet"


def quote_stream(spark: SparkSession, gold_dir: str, coin_dir: str, gold_pattern: str = GOLD_FILES,
                 coin_pattern: str = COIN_FILES, zone: str = LOCAL_ZONE,
                 max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Staged quotes of both feeds as one stream of new raw files."""
    def read(path: str, pattern: str, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(f"{path.rstrip('/')}/{pattern}")
    gold = stage_gold(read(gold_dir, gold_pattern, schemas.RAW_GOLD), zone, with_hour=True)
    coin = stage_btc(read(coin_dir, coin_pattern, schemas.RAW_COIN), zone, with_hour=True)
    return union_prices(gold, coin)


def stream_hourly_max(spark: SparkSession, staged: DataFrame, store: str, checkpoint: str,
                      watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the stored hourly maxima of all series current as ``staged`` quotes arrive.

    By default each micro-batch is reduced to hourly maxima and merged into
    the store: no streaming state, every late quote counts. With
    ``watermark`` (e.g. ``"2 hours"``) a stateful hourly aggregation in update
    mode drops quotes older than the watermark and bounds the state; rows
    with no quote time cannot be placed and are left out in that mode.
    """
    if watermark:
        # Event time on the local clock: a fixed offset from the instant, which
        # a watermark (a delay relative to the newest event) does not notice.
        event = F.timestamp_micros(micros_of_ntz(F.col("timestamp")))
        rows = staged.where(F.col("timestamp").isNotNull()).withColumn("_event", event).withWatermark("_event", watermark)
        hourly = (rows.groupBy(*FEED_KEYS, F.window("_event", "1 hour").alias("_w"))
                      .agg(F.max("price").alias("price"))
                      .select(*FEED_KEYS, ntz_from_micros(F.unix_micros(F.col("_w.start"))).alias("rounded_timestamp"),
                              "price"))

        def merge_updates(batch: DataFrame, batch_id: int) -> None:
            upsert_hourly(batch.sparkSession, batch, store, FEED_KEYS, partition_keys=["type"])

        w = hourly.writeStream.outputMode("update").foreachBatch(merge_updates)
    else:
        def merge(batch: DataFrame, batch_id: int) -> None:
            hourly = hourly_max(batch, FEED_KEYS, keep_null_hour=True)
            upsert_hourly(batch.sparkSession, hourly, store, FEED_KEYS, partition_keys=["type"])

        w = staged.writeStream.foreachBatch(merge)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
