"""Watching the inputs of a running forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import DEFAULT_CALENDAR
from tidecast.operators import drift
from tidecast.operators.daily import daily_sensor_values
from tidecast.plans.common import load_log, with_log
from tidecast.plans.ingest import SENSOR_DAYS_SQL
from tidecast.session import fresh_work_path
from tidecast.sources.stage import materialize

CAL = DEFAULT_CALENDAR


def sensor_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose daily values in the assessment period no longer look like the training period.

    A rescaled or corrupt sensor has values outside the usual range, a drifting one a shifted mean or a large gap between
    the two distributions, and a silent one no new values.  Every sensor with a reading has a row.
    """
    daily = daily_sensor_values(load_log(spark, folder)).select("series_id", "sensor", "date", F.round("value", 9).alias("value"))
    daily = materialize(daily, f"{fresh_work_path(spark, 'sensor_shift')}/daily")
    inside = F.col("date").between(F.lit(CAL.training_start), F.lit(CAL.assessment_end)) & F.col("value").isNotNull()
    values = daily.filter(inside).select("series_id", "sensor", "value", (F.col("date") >= F.lit(CAL.assessment_start)).alias("is_new"))
    sensors = daily.select("series_id", "sensor").distinct()
    return sensors.join(drift.sensor_shift(values), ["series_id", "sensor"], "left").fillna(0, ["n_train", "n_new"])


SENSOR_SHIFT_REPORT_SQL = with_log(
    SENSOR_DAYS_SQL
    + """
, v AS (
    SELECT series_id, sensor, round(value, 9) AS value, date >= DATE '2025-10-01' AS is_new
    FROM panel WHERE value IS NOT NULL AND date BETWEEN DATE '2023-03-16' AND DATE '2026-03-31'
),
st AS (
    SELECT series_id, sensor, count(*) FILTER (WHERE NOT is_new) AS n_train, count(*) FILTER (WHERE is_new) AS n_new,
           avg(value) FILTER (WHERE is_new) AS new_mean, avg(value) FILTER (WHERE NOT is_new) AS m,
           CASE WHEN min(value) FILTER (WHERE NOT is_new) < max(value) FILTER (WHERE NOT is_new)
                THEN stddev_samp(value) FILTER (WHERE NOT is_new) END AS s
    FROM v GROUP BY ALL
),
far AS (
    SELECT series_id, sensor, avg(CASE WHEN abs(value - m) > 5 * s THEN 1.0 WHEN s IS NOT NULL THEN 0.0 END) AS share_outside
    FROM v JOIN st USING (series_id, sensor) WHERE is_new GROUP BY ALL
),
shares AS (
    SELECT a.series_id, a.sensor, a.value,
           count(*) FILTER (WHERE b.value <= a.value AND NOT b.is_new) / nullif(count(*) FILTER (WHERE NOT b.is_new), 0)
           - count(*) FILTER (WHERE b.value <= a.value AND b.is_new) / nullif(count(*) FILTER (WHERE b.is_new), 0) AS gap
    FROM (SELECT DISTINCT series_id, sensor, value FROM v) a JOIN v b USING (series_id, sensor) GROUP BY ALL
),
gaps AS (SELECT series_id, sensor, max(abs(gap)) AS max_gap FROM shares GROUP BY ALL)
SELECT p.series_id, p.sensor, coalesce(n_train, 0) AS n_train, coalesce(n_new, 0) AS n_new,
       (new_mean - m) / s AS mean_shift, share_outside, max_gap
FROM (SELECT DISTINCT series_id, sensor FROM panel) p
LEFT JOIN st USING (series_id, sensor) LEFT JOIN far USING (series_id, sensor) LEFT JOIN gaps USING (series_id, sensor)
"""
)
