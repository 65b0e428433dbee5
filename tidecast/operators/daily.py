"""Daily roll-ups of the typed log.

* the outcome, by calendar date (no noon shift);
* sensors (metric + site), as the exact median over instants of per-instant
  means, per noon-to-noon day;
* metric means pooling all sites, with a second-precision noon cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidecast.functions.names import sensor_key
from tidecast.functions.timefns import noon_day

READINGS_PER_TASK = 250_000


def outcome_rows(log: DataFrame) -> DataFrame:
    """Every outcome row: ``series_id, date, y``; repeated dates stay separate."""
    return log.filter(F.col("variable_type") == "outcome").select(
        "series_id", F.to_date("dt").alias("date"), F.col("value").alias("y")
    )


def daily_outcome(log: DataFrame) -> DataFrame:
    """One row per series and outcome date: ``y`` = mean of non-NULL values (NULL if none)."""
    return outcome_rows(log).groupBy("series_id", "date").agg(F.avg("y").alias("y"))


def outcome_series(log: DataFrame) -> DataFrame:
    """Distinct series that have at least one outcome row."""
    return log.filter(F.col("variable_type") == "outcome").select("series_id").distinct()


def feature_readings(log: DataFrame) -> DataFrame:
    """Feature rows keyed by sensor: ``series_id, sensor, dt, value``."""
    return log.filter(F.col("variable_type") == "feature").select(
        "series_id", sensor_key(F.col("metric_name"), F.col("coverage")).alias("sensor"), "dt", "value"
    )


def mean_per_timestamp(log: DataFrame) -> DataFrame:
    """Repeated readings of a sensor at one instant merged into their mean.

    ``n_rows`` counts the merged rows, copies from both releases included.
    """
    return (
        feature_readings(log)
        .groupBy("series_id", "sensor", "dt")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_rows"))
    )


def daily_sensor_values(
    log: DataFrame, sensors: Sequence[str] | None = None, precision: str = "minute", n_rows: int | None = None
) -> DataFrame:
    """Exact daily median of per-instant means per series, sensor and noon day.

    Only days with a reading appear.  The readings are hash-partitioned once by
    (series, sensor, day); both aggregations then run inside that partitioning,
    so the raw rows cross the network a single time.  Where the log's number of rows is given, there are as many tasks as
    it takes for each to hold no more than ``READINGS_PER_TASK`` on average, so that a task's memory doesn't grow with the log.
    """
    tasks = [] if n_rows is None else [max(log.sparkSession.sparkContext.defaultParallelism, -(-n_rows // READINGS_PER_TASK))]
    readings = feature_readings(log)
    if sensors is not None:
        readings = readings.filter(F.col("sensor").isin(list(sensors)))
    readings = readings.withColumn("date", noon_day(F.col("dt"), precision))
    per_instant = (
        readings.repartition(*tasks, "series_id", "sensor", "date")
        .groupBy("series_id", "sensor", "date", "dt")
        .agg(F.avg("value").alias("value"))
    )
    return per_instant.groupBy("series_id", "sensor", "date").agg(F.median("value").alias("value"))


def series_calendar(days: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per series and day between its ``lo`` and ``hi`` columns (inclusive).

    Rows with ``lo > hi`` give no days (a reversed sequence would count down).
    """
    return days.filter(F.col(lo) <= F.col(hi)).select(
        "series_id", F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def densify_sensors(values: DataFrame) -> DataFrame:
    """Dense calendar of daily sensor values.

    For each series, every day from its first to its last sensor day, with a
    row for each of its sensors; NULL where nothing was observed.
    """
    bounds = values.groupBy("series_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = series_calendar(bounds)
    sensors = values.select("series_id", "sensor").distinct()
    grid = days.join(sensors, "series_id")
    return grid.join(values, ["series_id", "sensor", "date"], "left").select("series_id", "sensor", "date", "value")


def daily_sensor_panel(log: DataFrame, precision: str = "minute") -> DataFrame:
    """Long dense panel ``series_id, sensor, date, value`` of daily sensor medians."""
    return densify_sensors(daily_sensor_values(log, precision=precision))


def pivot_slots(values: DataFrame, sensors: Sequence[str], prefix: str = "s") -> DataFrame:
    """Wide rows per series and date with one column per sensor slot.

    Sensor names stay values: the columns are named by slot number, so names
    with dots or spaces never become column references.
    """
    slot_cols = [
        F.max(F.when(F.col("sensor") == F.lit(name), F.col("value"))).alias(f"{prefix}{i}")
        for i, name in enumerate(sensors)
    ]
    return values.filter(F.col("sensor").isin(list(sensors))).groupBy("series_id", "date").agg(*slot_cols)


def pivot_sensor_panel(panel: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """One row per series and calendar day of the dense panel, slots ``s0..``."""
    days = panel.select("series_id", "date").distinct()
    wide = pivot_slots(panel, sensors)
    return days.join(wide, ["series_id", "date"], "left").select(
        "series_id", "date", *[f"s{i}" for i in range(len(sensors))]
    )


def daily_metric_means(log: DataFrame, precision: str = "second") -> DataFrame:
    """Daily mean per series, metric and noon day over all sites and duplicates.

    All variable types are used, the outcome included; the outcome rows shift
    by the noon rule like any other.  Only days with a row appear.
    """
    return (
        log.withColumn("date", noon_day(F.col("dt"), precision))
        .groupBy("series_id", "date", "metric_name")
        .agg(F.avg("value").alias("value"))
    )


def marked_metric_means(log: DataFrame, precision: str = "second") -> DataFrame:
    """:func:`daily_metric_means` with ``is_outcome``: whether the series' metric carries outcome rows on any day.

    Both come from one pass over the log.
    """
    days = (
        log.withColumn("date", noon_day(F.col("dt"), precision))
        .groupBy("series_id", "date", "metric_name")
        .agg(F.avg("value").alias("value"), F.max(F.col("variable_type") == "outcome").alias("is_outcome"))
    )
    anywhere = F.max("is_outcome").over(Window.partitionBy("series_id", "metric_name"))
    return days.withColumn("is_outcome", F.coalesce(anywhere, F.lit(False)))
