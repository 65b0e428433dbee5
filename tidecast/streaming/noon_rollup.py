"""Streaming roll-up of readings into noon-to-noon daily sensor medians.

1. The feature rows of every micro-batch go to a folder of their own, sorted by
   noon day; a replayed batch replaces that folder, so a restart after a stop
   never counts a row twice, and earlier readings are never rewritten.
2. Once all files present are read, the medians of the days that the new batches
   touched are recomputed from all readings of those days and written over those
   day partitions only.  That happens once a run, as every file may hold readings
   of every day: doing it after each batch would read the same days again and again.
3. A day is flagged closed once it lies more than the allowed lateness before
   the newest day seen.  A row that arrives even later still updates its day.

The stream's checkpoint records which files are done, so a restart resumes
where it stopped; a table that missed its update gets it in the next run.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.functions.names import sensor_key
from tidecast.functions.timefns import noon_day
from tidecast.session import spread_groups, work_path
from tidecast.sources.stage import path_exists, remove_own_folder
from tidecast.streaming.common import raw_log_stream, type_batch


READINGS = "series_id string, sensor string, dt timestamp_ntz, value double, batch bigint, date date"


def store_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the feature rows of one micro-batch to the readings."""
    rows = type_batch(batch).filter(F.col("variable_type") == "feature").select(
        "series_id", sensor_key(F.col("metric_name"), F.col("coverage")).alias("sensor"), "dt", "value",
        noon_day(F.col("dt")).alias("date"),
    )
    # Sorted files let later runs skip the days they don't touch, without a folder for each day.
    rows.sortWithinPartitions("date", "series_id", "sensor").write.mode("overwrite").parquet(f"{root}/readings/batch={batch_id}")


def update_daily(spark: SparkSession, root: str, lateness_days: int) -> None:
    """Bring the daily table up to date with the batches stored since its last update."""
    daily_path, staging, done_path = f"{root}/daily", f"{root}/staging", f"{root}/updated"
    if not path_exists(spark, f"{root}/readings"):
        return
    readings = spark.read.schema(READINGS).parquet(f"{root}/readings")
    done = spark.read.parquet(done_path).first()[0] if path_exists(spark, f"{done_path}/_SUCCESS") else -1
    new = readings.filter(F.col("batch") > done)
    # The touched days are bounded by the calendar span.
    touched_days = new.groupBy("date").agg(F.max("batch").alias("batch")).collect()
    days = [r["date"] for r in touched_days]
    if not days:
        return
    touched = readings.filter(F.col("date").isin(days)).repartition("series_id", "sensor", "date")
    per_instant = touched.groupBy("series_id", "sensor", "date", "dt").agg(F.avg("value").alias("value"))
    changed = per_instant.groupBy("series_id", "sensor", "date").agg(F.median("value").alias("value"))
    newest = max(days)
    if path_exists(spark, daily_path):
        stored = spark.read.parquet(daily_path)
        newest = max(newest, stored.agg(F.max("date")).first()[0])
        closing = ~F.col("closed") & (F.col("date") < newest - timedelta(days=lateness_days)) & ~F.col("date").isin(days)
        changed = changed.unionByName(stored.filter(closing).drop("closed"))
    closed = F.col("date") < F.lit(newest - timedelta(days=lateness_days))
    changed.withColumn("closed", closed).write.mode("overwrite").parquet(staging)
    # A day's rows are few, but every day is a file: many tasks write them.
    spread_groups(spark.read.parquet(staging), "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date"
    ).parquet(daily_path)
    remove_own_folder(spark, staging)
    last = max(r["batch"] for r in touched_days)
    spark.range(1).select(F.lit(last).cast("bigint").alias("batch")).write.mode("overwrite").parquet(done_path)


def run_noon_rollup(spark: SparkSession, folder: str, root: str, lateness_days: int = 45) -> DataFrame:
    """Run the stream over every release file now present, then return the daily table with its flag ``closed``."""
    stream = raw_log_stream(spark, folder)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: store_batch(df, bid, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    update_daily(spark, root, lateness_days)
    return spark.read.parquet(f"{root}/daily")


def stream_noon_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sensor medians built by the stream; a rerun resumes from the folder's checkpoint and reads new files only."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    out = run_noon_rollup(spark, folder, work_path(spark, "noon_rollup", key))
    return out.select("series_id", "sensor", "date", "value")
