"""Writing a stage as a Parquet table and reading it back.

Reading the written table back cuts the lineage, so later actions neither
recompute the stage nor depend on executors that held it.  Writes always
replace the target, so a rerun over the same input never appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read from ``path``."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def input_identity(spark, folder: str, names=("observations.parquet", "late_observations.parquet")) -> str:
    """Names, sizes and modification times of the input tables: changes whenever the input does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [folder.rstrip("/")]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))


def remove_own_folder(spark, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
