"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Readings are stored as UTC wall-clock times; the session must agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered, so that tests and one-machine runs work.  On a
    cluster the setting is required: a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="tidecast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for tables a job writes."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over at least four tasks a core, for groups that are small but take long to compute.

    Adaptive execution would merge such partitions by their size and leave most cores idle; it keeps a number that is
    given.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
