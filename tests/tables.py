"""Small made-up logs for tests, written as the tables that jobs read."""

from __future__ import annotations

import datetime as dt

COLUMNS = ("series_id", "dt", "metric_name", "value", "coverage", "coverage_label", "variable_type")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def outcome(series: str, day: dt.date, value) -> tuple:
    """The outcome of one day."""
    return (series, str(day), "occupancy", None if value is None else str(value), "all", "system", "outcome")


def reading(series: str, when: dt.date | dt.datetime, sensor: str, value) -> tuple:
    """A reading of the sensor ``metric__site``."""
    metric, site = sensor.split("__")
    return (series, str(when), metric, None if value is None else str(value), site, "system", "feature")


def write_log(spark, folder: str, rows: list[tuple], late: list[tuple] = ()) -> str:
    """Both releases of the log below a new folder; returns the folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame(list(late), SCHEMA).coalesce(1).write.parquet(f"{folder}/late_observations.parquet")
    return folder
