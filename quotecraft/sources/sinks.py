"""Writing tables: appends, full replacement, partition replacement and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_raw(df: DataFrame, target: str) -> None:
    """Append rows to a raw Parquet table, creating it if absent. No deduplication."""
    df.write.mode("append").parquet(target)


def replace_table(df: DataFrame, target: str, order_by: list | None = None) -> None:
    """Replace a mart with new content.

    With ``order_by`` the rows are range-partitioned and sorted, so the files
    hold them in ascending order. The input must not read ``target`` itself.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(target)


def append_partitions(df: DataFrame, target: str, partition_by: list[str], split_by: str, splits: int = 2) -> None:
    """Append rows to a partitioned table, creating it if absent.

    Each partition is written by up to ``splits`` tasks, which share its rows
    by the hash of ``split_by``: few files, and no task holds a whole partition.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism * 4, 8)
    dealt = df.repartition(tasks, *partition_by, F.pmod(F.hash(split_by), F.lit(splits)))
    dealt.write.partitionBy(*partition_by).mode("append").parquet(target)


def replace_partitions(df: DataFrame, target: str, partition_by: list[str], spread: bool = False) -> None:
    """Replace only the partitions present in ``df``; all others are kept.

    With ``spread`` the rows are first hashed on the partition columns into
    a fixed multiple of the cluster's cores, so each folder is written by one
    task and many small folders are written in parallel (adaptive coalescing
    would otherwise pack them into one task). Use it only when every
    partition is small, since one partition then lands in one task.
    """
    if spread:
        parts = max(df.sparkSession.sparkContext.defaultParallelism * 4, 8)
        df = df.repartition(parts, *partition_by)
    (df.write.partitionBy(*partition_by)
       .option("partitionOverwriteMode", "dynamic")
       .mode("overwrite")
       .parquet(target))


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, root: str | None = None,
                order_by: list | None = None) -> DataFrame:
    """Publish a relation: a temp view for staging, a replaced table for a mart.

    Returns the published relation (the view, or the table read back).
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table" or root is None:
        raise ValueError("kind must be 'view', or 'table' with a root folder")
    path = f"{root.rstrip('/')}/{name}"
    replace_table(df, path, order_by)
    return spark.read.parquet(path)


# Texts keep their outer blanks, times their microseconds, and quotes are doubled.
CSV_EXACT = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, destination: str) -> None:
    """Write a table to a destination with a header row, replacing earlier content."""
    df.write.mode("overwrite").options(**CSV_EXACT).csv(destination)


def read_export(spark: SparkSession, destination: str, schema) -> DataFrame:
    """Read an exported table back with its known schema."""
    return spark.read.schema(schema).options(**CSV_EXACT, multiLine=True).csv(destination)
