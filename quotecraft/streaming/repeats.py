"""Responses that were landed more than once, found while they stream in.

Copies of a response share its fetch time, so they fall on the same day however
far apart they arrive. Every micro-batch adds its own counts to the days it
touches and reports those days anew from their stored counts: the stream keeps
nothing in memory, and older days are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotecraft import schemas
from quotecraft.functions.time import utc_date

SAME = ("source", "endpoint", "status", "fetched_at")
COUNTS = "response_id long, source string, endpoint string, status int, fetched_at timestamp, body_sha256 string, landings long, day date, batch long"
REPORT = "response_id long, source string, endpoint string, status int, fetched_at timestamp, landings long, day date"


def _add_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store a batch's rows and counts under its own number, then report the days it touches.

    Everything written depends only on the batch and on counts stored before
    it, so a batch that was cut short is simply written again.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{store}/landed/batch={batch_id}")
    rows = spark.read.schema(schemas.LANDED).parquet(f"{store}/landed/batch={batch_id}")
    counts = rows.groupBy(*SAME, F.sha2("body", 256).alias("body_sha256")).agg(
        F.min("response_id").alias("response_id"), F.count("*").alias("landings")).withColumn("day", utc_date(F.col("fetched_at")))
    (counts.withColumn("batch", F.lit(batch_id)).write.partitionBy("day", "batch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{store}/counts"))
    days = [r.day for r in rows.select(utc_date(F.col("fetched_at")).alias("day")).distinct().collect()]
    known = spark.read.schema(COUNTS).parquet(f"{store}/counts").where(F.col("day").isin(days)) if days else None
    if known is not None:
        found = known.groupBy(*SAME, "body_sha256", "day").agg(
            F.min("response_id").alias("response_id"), F.sum("landings").alias("landings")).where("landings > 1")
        (found.select("response_id", *SAME, "landings", "day").write.partitionBy("day").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{store}/repeats"))


def stream_repeated_landings(landed: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every landed row of a stream in ``store``, and a report of those landed more than once."""
    w = landed.writeStream.foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, store)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def repeated_landings(spark: SparkSession, store: str) -> DataFrame:
    """The stored report: one row per response with several landings, under its smallest id."""
    return spark.read.schema(REPORT).parquet(f"{store}/repeats").drop("day")
