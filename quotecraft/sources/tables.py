"""Reading stored tables and locating the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecraft import schemas

# Declared schemas of the tables this library reads by name.
KNOWN_SCHEMAS: dict[str, StructType] = {
    "raw_gold": schemas.RAW_GOLD,
    "raw_coin": schemas.RAW_COIN,
    "landed_responses": schemas.LANDED,
    "interval_bounds": schemas.INTERVAL_BOUNDS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of tables."""
    direct = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(direct):
        return direct
    return os.path.join(root, name)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole raw table or mart by name from a folder of Parquet tables.

    Tables with a declared schema are read with it, so a file written with a
    slightly different type cannot change the columns downstream.
    """
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as e:
        if "://" not in root or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.parquet(os.path.join(root, name))


def file_provenance(df: DataFrame, column: str = "file_name") -> DataFrame:
    """Add the base name of the data file each row was read from.

    ``df`` must be a direct file scan; the name comes from Spark's hidden
    ``_metadata`` column, so no extra pass over the data is made.
    """
    return df.withColumn(column, F.col("_metadata.file_name"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    private folder, the way a test would set it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # The context appends a random sub-folder; its parent is the named folder.
        return os.path.dirname(ctx_dir.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="quotecraft-")
    # Later calls find it through the context's checkpoint folder.
    spark.sparkContext.setCheckpointDir(path)
    return path


def table_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether a Parquet table exists at ``path`` (read with a known schema, no inference)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs, under the shared working folder."""
    return os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
