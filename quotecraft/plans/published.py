"""Runs of the market marts, published as a whole.

Every transform run writes its marts to a folder of its own. A single row then
names the folder that readers use, so they see all marts of one run or all of
the one before, also while a run is under way or after one has broken off.
Earlier runs stay readable until the storage's own retention removes them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quotecraft.functions.time import as_utc
from quotecraft.plans.marts import MART_NAMES
from quotecraft.sources.sinks import append_raw
from quotecraft.sources.tables import table_exists

POINTER = StructType([
    StructField("number", LongType(), True),
    StructField("folder", StringType(), True),
    StructField("as_of", TimestampType(), True),
])


def current_run(spark: SparkSession, publish_root: str) -> Row | None:
    """``number, folder, as_of`` of the run that readers see; None before the first one."""
    path = f"{publish_root}/_published"
    if not table_exists(spark, path, POINTER):
        return None
    return spark.read.schema(POINTER).parquet(path).orderBy(F.desc("number"), F.desc("as_of"), "folder").first()


def publish_run(spark: SparkSession, publish_root: str, folder: str, as_of: datetime) -> None:
    """Make the finished run in ``folder`` (a path below ``publish_root``) the one that readers see.

    The row also tells jobs that start after a transform that one has succeeded.
    One transform publishes at a time.
    """
    last = current_run(spark, publish_root)
    row = spark.createDataFrame([((last.number if last else 0) + 1, folder, as_utc(as_of))], POINTER)
    append_raw(row.coalesce(1), f"{publish_root}/_published")


def published_marts(spark: SparkSession, publish_root: str) -> dict[str, DataFrame]:
    """All marts of the published run; empty before the first one."""
    run = current_run(spark, publish_root)
    return {name: spark.read.parquet(f"{publish_root}/{run.folder}/{name}") for name in MART_NAMES} if run else {}
