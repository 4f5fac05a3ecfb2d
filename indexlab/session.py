"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for intermediate data: every folder a
job writes by itself lives under the session's ``spark.checkpoint.dir``, which
on a cluster names shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings that the jobs are designed for.  Adaptive execution re-plans joins
#: at run time: a side whose measured shuffle output is under the adaptive
#: broadcast threshold is broadcast, larger sides stay sort-merge joins, and
#: skewed partitions of a sort-merge join are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # shuffle partitions are sized by adaptive coalescing toward this size, so
    # the initial spark.sql.shuffle.partitions can be set high for large inputs
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "indexlab",
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="2000"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    Raises if the session names none: a job must not fall back to a local
    temporary folder, which would not survive the loss of an executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return directory.rstrip("/")


def shuffle_tasks(spark: SparkSession) -> int:
    """Number of tasks for a shuffle whose rows are then sorted or counted in memory.

    Adaptive execution joins partitions up to a compressed size, and repetitive rows
    take many times that in memory.  With this number given to ``repartition``, it
    leaves the partitions as the session set them.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A new session with the same settings, where names that differ only in case are different columns."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
