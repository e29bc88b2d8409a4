"""Session helpers: shared work folders and recommended settings.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder lives on
shared storage, so the files survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, splits skewed
    # join partitions, and turns a join into a broadcast join only after the
    # smaller side has been measured.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir``. Only when the session names none does it
    fall back to a ``_checkpoints`` folder under ``spark.sql.warehouse.dir``,
    the session's table location, and registers that as the checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job's output.

    Each call returns a new path, so a job never overwrites the table it reads.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tessera-work/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return max(spark.sparkContext.defaultParallelism, 1)
