"""Incremental ingest of landed responses with Structured Streaming.

The landing folder is read as a file stream with a fixed schema, so only
files not seen before are processed and progress lives in a checkpoint.
Raw rows and quarantined responses go to Parquet file sinks, whose commit
log makes every landed row appear exactly once however the stream is
stopped and restarted. Run with ``availableNow`` to drain what has landed
and stop, the streaming form of the hourly poll-and-load job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotecraft import schemas
from quotecraft.plans.landing import land_snapshots
from quotecraft.sources import landing

# Landed response files in a landing folder.
LANDED_FILES = "landed_responses*.parquet"

# Files per micro-batch: a backlog drains in bounded batches, even with availableNow.
MAX_FILES_PER_BATCH = 1000


def landed_stream(spark: SparkSession, landing_dir: str, pattern: str = LANDED_FILES,
                  max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Landed responses as a stream of new files, read with the fixed landing schema."""
    reader = spark.readStream.schema(schemas.LANDED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In the path, the pattern also matches tables stored as folders of part files.
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _file_sink(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(target)


def stream_ingest(spark: SparkSession, landing_dir: str, source: str, target: str, quarantine: str,
                  checkpoint_root: str, pattern: str = LANDED_FILES, available_now: bool = True,
                  max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start the raw-table and quarantine streams of one feed (``coin`` or ``gold``).

    With ``available_now`` both queries stop once every landed file is
    processed; call again later (same checkpoints) to load only new files.
    """
    stream = landed_stream(spark, landing_dir, pattern, max_files_per_trigger)
    rows = landing.coin_raw_rows(stream) if source == "coin" else landing.gold_raw_rows(stream)
    held = landing.quarantined_responses(stream.where(F.col("source") == source))
    return [
        _file_sink(rows, target, f"{checkpoint_root}/raw", available_now),
        _file_sink(held, quarantine, f"{checkpoint_root}/quarantine", available_now),
    ]


def stream_land_fx(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                   pattern: str = LANDED_FILES, available_now: bool = True,
                   max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> StreamingQuery:
    """Land FX snapshots continuously; each micro-batch is merged into the snapshot store.

    The merge keeps the newest response of a key across batches and only
    replaces the days in which a key is written, so replaying a batch after a
    restart leaves the store unchanged.
    """
    cands = landing.fx_snapshot_candidates(landed_stream(spark, landing_dir, pattern, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        land_snapshots(batch.sparkSession, batch, target)

    w = cands.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
