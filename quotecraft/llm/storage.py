"""Reading corpus tables and cutting long plans with tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecraft.sources.tables import new_run_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table by name; ``root`` may be any location Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared working folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats its own tasks and not the steps before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
