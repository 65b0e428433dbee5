"""Shared loading steps of the jobs, and the shared part of their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import SELECTED_SENSORS
from tidecast.functions.names import sensor_key
from tidecast.operators.daily import daily_outcome, daily_sensor_values, densify_sensors
from tidecast.operators.forecasts import latest_runs
from tidecast.session import fresh_work_path
from tidecast.sources.observations import typed_log
from tidecast.sources.stage import materialize
from tidecast.sources.tables import read_forecasts, read_raw_log


def load_log(spark: SparkSession, folder: str, include_late: bool = True) -> DataFrame:
    """The typed log of both releases (placeholders and unparseable times left out)."""
    return typed_log(read_raw_log(spark, folder, include_late))


def load_model_log(spark: SparkSession, folder: str) -> DataFrame:
    """The few rows of the log that model features are made of: the outcome and the selected sensors.

    They are stored, so that a job which needs them in several places reads and parses each release once.
    """
    sensor = sensor_key(F.col("metric_name"), F.col("coverage"))
    used = (F.col("variable_type") == "outcome") | sensor.isin(list(SELECTED_SENSORS))
    return materialize(load_log(spark, folder).filter(used), fresh_work_path(spark, "model_log"))


def load_sensor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily medians of all sensors on a dense calendar, from one pass over the log."""
    values = materialize(daily_sensor_values(load_log(spark, folder)), fresh_work_path(spark, "daily_sensors"))
    return densify_sensors(values)


def load_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Daily outcome ``series_id, date, y`` from both releases."""
    return daily_outcome(load_log(spark, folder))


def load_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest run of every stored forecast cell."""
    return latest_runs(read_forecasts(spark, folder))


# DuckDB statement of the shared steps: the typed log of both releases, the
# daily outcome, and the latest stored forecasts.  Queries append their own
# common table expressions after these.
LOG_CTES_SQL = r"""
raw_log AS (
    SELECT series_id, dt, metric_name, value, coverage, coverage_label, variable_type, 'main' AS release
    FROM observations
    UNION ALL
    SELECT series_id, dt, metric_name, value, coverage, coverage_label, variable_type, 'late' AS release
    FROM late_observations
),
parsed AS (
    SELECT
        series_id, metric_name, coverage, coverage_label, variable_type, release,
        dt AS dt_text,
        CASE
            WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')
            WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?')
                THEN try_strptime(replace(replace(dt, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                THEN try_strptime(left(dt, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST((CASE WHEN substr(dt, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(dt, 21, 2) AS INTEGER) * 60 + CAST(substr(dt, 24, 2) AS INTEGER)) AS BIGINT))
        END AS ts,
        try_cast(trim(value) AS DOUBLE) AS v0
    FROM raw_log
),
typed AS (
    SELECT series_id, ts AS dt, metric_name,
           CASE WHEN isnan(v0) OR isinf(v0) THEN NULL ELSE v0 END AS value,
           coverage, coverage_label, variable_type, release, dt_text
    FROM parsed
),
log AS (
    SELECT * FROM typed WHERE dt IS NOT NULL AND (value IS NULL OR value <> -9999)
),
y_daily AS (
    SELECT series_id, CAST(dt AS DATE) AS date, avg(value) AS y
    FROM log WHERE variable_type = 'outcome' GROUP BY ALL
),
outcome_series AS (
    SELECT DISTINCT series_id FROM log WHERE variable_type = 'outcome'
),
latest AS (
    SELECT DISTINCT series_id, model, anchor, h,
           CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat, fitted_at
    FROM model_forecasts
    QUALIFY fitted_at = max(fitted_at) OVER (PARTITION BY series_id, model, anchor, h)
),
paired AS (
    SELECT f.*, y.y AS actual
    FROM latest f LEFT JOIN y_daily y ON y.series_id = f.series_id AND y.date = f.anchor + f.h
),
assessment AS (
    SELECT s.series_id, CAST(d.generate_series AS DATE) AS anchor,
           CAST(datediff('day', DATE '2025-09-30', CAST(d.generate_series AS DATE)) + 1 AS INTEGER) AS forecast_id
    FROM outcome_series s, generate_series(TIMESTAMP '2025-09-30', TIMESTAMP '2026-03-21', INTERVAL 1 DAY) d
),
horizons AS (
    SELECT CAST(range AS INTEGER) AS h FROM range(1, 11)
),
odates AS (
    SELECT DISTINCT series_id, CAST(dt AS DATE) AS date FROM log WHERE variable_type = 'outcome'
),
training AS (
    SELECT o.series_id, o.date AS anchor,
           CAST(row_number() OVER (PARTITION BY o.series_id ORDER BY o.date) AS INTEGER) AS forecast_id
    FROM odates o JOIN (SELECT series_id, max(date) AS last FROM odates GROUP BY ALL) l USING (series_id)
    WHERE o.date >= DATE '2023-03-16' AND o.date <= least(l.last, DATE '2025-09-30') - 10
),
anchors_all AS (
    SELECT series_id, anchor FROM training
    UNION
    SELECT series_id, anchor FROM assessment
)
"""


def with_log(body: str) -> str:
    """A complete DuckDB statement: the shared CTEs followed by ``body``'s CTEs and SELECT.

    ``body`` starts with either ``, name AS (...)`` (more CTEs) or ``SELECT``.
    """
    body = body.strip()
    if body.startswith(","):
        return "WITH " + LOG_CTES_SQL + body
    return "WITH " + LOG_CTES_SQL + "\n" + body
