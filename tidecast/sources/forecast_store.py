"""The current-forecast table: stored model runs merged as an upsert on the cell key.

The table lives in numbered version folders below one root.  A merge reads
the newest complete version, unions the new runs, keeps the latest run of
every (series, model, anchor, h), and writes the next version.  A version
without Spark's ``_SUCCESS`` marker (a merge that stopped half way) is
ignored, so replaying a batch after a stop is safe, and because the merge
keeps the latest run per key, merging the same runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.operators.forecasts import FORECAST_KEY, latest_runs

CURRENT_COLUMNS = (*FORECAST_KEY, "yhat", "fitted_at")


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the table, or None before the first merge."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/version={versions[-1]:06d}").select(*CURRENT_COLUMNS)


def upsert_runs(spark: SparkSession, runs: DataFrame, root: str) -> DataFrame:
    """Merge ``runs`` (raw stored-forecast rows) into the table at ``root``; returns the new table."""
    incoming = latest_runs(runs).select(*CURRENT_COLUMNS)
    current = read_current(spark, root)
    merged = incoming if current is None else latest_runs(current.unionByName(incoming))
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{root}/version={nxt:06d}"
    merged.select(*CURRENT_COLUMNS).repartition("series_id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*CURRENT_COLUMNS)
