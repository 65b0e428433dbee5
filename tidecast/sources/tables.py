"""Load the project's Parquet tables from a folder, by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.session import ensure_utc

LOG_COLUMNS = ("series_id", "dt", "metric_name", "value", "coverage", "coverage_label", "variable_type")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_release(spark: SparkSession, path: str, release: str) -> DataFrame:
    """One release of the raw log, columns selected by name, tagged with ``release``."""
    ensure_utc(spark)
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(c) for c in LOG_COLUMNS], F.lit(release).alias("release"))


def read_raw_log(spark: SparkSession, folder: str, include_late: bool = True) -> DataFrame:
    """Both releases of the raw text log as one UNION ALL; overlapping rows are kept."""
    main = read_release(spark, os.path.join(folder, "observations.parquet"), "main")
    if not include_late:
        return main
    late = read_release(spark, os.path.join(folder, "late_observations.parquet"), "late")
    return main.unionByName(late)


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_forecasts")


def read_submission_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submission_files")
