"""Session settings these jobs are designed for.

Nothing here changes a running session; pass the settings to the builder of
the application that runs the jobs (or to ``spark-submit --conf``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and switch to a broadcast join only when a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Results never depend on the session zone; UTC keeps printed instants readable.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder(app_name: str, checkpoint_dir: str, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings and a shared checkpoint folder.

    ``checkpoint_dir`` must be storage every executor can reach (HDFS, an
    object store, a shared mount); merges and streams keep their state there.
    """
    b = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
