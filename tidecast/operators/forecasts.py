"""Stored model runs: keep the latest run of each forecast cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FORECAST_KEY = ("series_id", "model", "anchor", "h")


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per (series, model, anchor, h): yhat and fitted_at of the latest run.

    Exact copies count once.  NaN becomes NULL, and a NULL in the latest run is
    kept: an earlier valid run never replaces it.  The result does not depend
    on row order or on how the input is split into batches.
    """
    clean = runs.select(
        *FORECAST_KEY,
        F.when(~F.isnan("yhat"), F.col("yhat")).alias("yhat"),
        "fitted_at",
    ).filter(F.col("fitted_at").isNotNull())
    latest = F.max_by(F.struct(F.col("yhat").alias("yhat")), F.col("fitted_at"))
    return (
        clean.groupBy(*FORECAST_KEY)
        .agg(latest.alias("_run"), F.max("fitted_at").alias("fitted_at"))
        .select(*FORECAST_KEY, F.col("_run.yhat").alias("yhat"), "fitted_at")
    )


def with_actuals(forecasts: DataFrame, y_daily: DataFrame) -> DataFrame:
    """Adds ``actual`` = y on anchor + h (NULL if that day is absent or NULL)."""
    y = y_daily.select("series_id", F.col("date").alias("target_date"), F.col("y").alias("actual"))
    return forecasts.withColumn("target_date", F.date_add("anchor", F.col("h"))).join(
        y, ["series_id", "target_date"], "left"
    )


def in_anchor_range(df: DataFrame, first, last) -> DataFrame:
    return df.filter(F.col("anchor").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
