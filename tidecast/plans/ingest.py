"""Loading the log and the daily tables built from it."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import SELECTED_SENSORS
from tidecast.functions.names import sensor_key
from tidecast.functions.parse import is_placeholder
from tidecast.operators import daily
from tidecast.session import work_path
from tidecast.sources.observations import TYPED_COLUMNS, as_of, parse_log, quarantined_rows, typed_log
from tidecast.sources.stage import materialize
from tidecast.sources.tables import read_raw_log
from tidecast.plans.common import load_log, load_sensor_panel, with_log

ROWS_PER_TASK = 1_000_000


def _folder_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def ingest_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Type both releases into one log table and quarantine unparseable times.

    The typed log is written partitioned by release and variable type (so
    outcome-only reads prune most files) and the quarantine beside it, with
    the raw text kept.  Both writes replace earlier output for the same input.
    Returns the typed log as read back from the written table.
    """
    out = out or work_path(spark, "ingest", _folder_key(folder))
    raw = read_raw_log(spark, folder)
    materialize(quarantined_rows(raw), f"{out}/quarantine")
    return materialize(
        typed_log(raw), f"{out}/typed_log", partition_by=("release", "variable_type"), sort_within=("series_id", "dt")
    ).select(*TYPED_COLUMNS)


def daily_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Every outcome row as ``series_id, date, y`` (calendar date, no noon shift, no merging)."""
    return daily.outcome_rows(load_log(spark, folder))


def daily_sensor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily panel of noon-day sensor medians per series."""
    return load_sensor_panel(spark, folder)


def daily_metric_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean per metric over all sites, second-precision noon day."""
    return daily.daily_metric_means(load_log(spark, folder)).select("series_id", "date", "metric_name", "value")


def mean_per_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated readings of one sensor at one instant merged into their mean."""
    return daily.mean_per_timestamp(load_log(spark, folder))


def pivot_sensor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Wide daily panel with the three selected sensors as slots s0, s1, s2."""
    return daily.pivot_sensor_panel(load_sensor_panel(spark, folder), SELECTED_SENSORS)


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of days each sensor reports per calendar month of the series' calendar."""
    panel = load_sensor_panel(spark, folder)
    return (
        panel.withColumn("month", F.trunc("date", "month"))
        .groupBy("series_id", "sensor", "month")
        .agg(F.count(F.lit(1)).alias("n_days"), F.count("value").alias("n_reported"))
        .withColumn("coverage", F.col("n_reported") / F.col("n_days"))
    )


def release_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that the later release restates, and whether it revises the value.

    One grouping on the reading key with per-release aggregates; no join.  Few readings share a key, so they are dealt by it
    before they are grouped, about a million to a task: a task's memory doesn't grow with the log.
    """
    keys = ["series_id", "metric_name", "coverage", "dt"]
    tasks = read_raw_log(spark, folder).count() // ROWS_PER_TASK
    more = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    log = load_log(spark, folder).repartition(*more, *keys)
    main = F.col("release") == "main"
    late = F.col("release") == "late"
    per_key = log.groupBy(*keys).agg(
        F.avg(F.when(main, F.col("value"))).alias("main_value"),
        F.avg(F.when(late, F.col("value"))).alias("late_value"),
        F.count_if(main).alias("n_main"),
        F.count_if(late).alias("n_late"),
    )
    mv, lv = F.col("main_value"), F.col("late_value")
    revised = (mv.isNotNull() & lv.isNotNull() & (mv != lv)) | (mv.isNull() != lv.isNull())
    return per_key.filter((F.col("n_main") > 0) & (F.col("n_late") > 0)).withColumn("revised", revised)


def profile_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and sensor: rows, unparseable times, time range, missing share, placeholders, range."""
    parsed = parse_log(read_raw_log(spark, folder))
    placeholder = is_placeholder(F.col("value"))
    usable = F.when(~placeholder, F.col("value"))
    return (
        parsed.withColumn("sensor", sensor_key(F.col("metric_name"), F.col("coverage")))
        .groupBy("series_id", "sensor")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("dt").isNull()).alias("n_bad_time"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("missing_frac"),
            F.count_if(placeholder).alias("n_placeholder"),
            F.min(usable).alias("min_value"),
            F.max(usable).alias("max_value"),
        )
    )


def history_as_of(spark: SparkSession, folder: str, anchor: _dt.date = _dt.date(2026, 1, 15)) -> DataFrame:
    """Leakage-safe snapshot for one anchor day: readings to noon on D, outcomes to D - 4."""
    return as_of(load_log(spark, folder), anchor).select(
        "series_id", "dt", "metric_name", "value", "coverage", "variable_type"
    )


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which every variable of the series has a non-NULL daily mean."""
    means = daily.daily_metric_means(load_log(spark, folder))
    n_vars = means.groupBy("series_id").agg(F.count_distinct("metric_name").alias("n_variables"))
    per_day = means.groupBy("series_id", "date").agg(F.count("value").alias("n_present"))
    return (
        per_day.join(n_vars, "series_id")
        .filter(F.col("n_present") == F.col("n_variables"))
        .select("series_id", "date", "n_variables")
    )


INGEST_OBSERVATIONS_SQL = with_log(
    "SELECT series_id, dt, metric_name, value, coverage, coverage_label, variable_type, release FROM log"
)

DAILY_OUTCOME_SQL = with_log(
    "SELECT series_id, CAST(dt AS DATE) AS date, value AS y FROM log WHERE variable_type = 'outcome'"
)

SENSOR_DAYS_SQL = """
, per_instant AS (
    SELECT series_id, metric_name || '__' || coverage AS sensor, dt, avg(value) AS value, count(*) AS n_rows
    FROM log WHERE variable_type = 'feature' GROUP BY ALL
),
sensor_days AS (
    SELECT series_id, sensor, CAST(dt + INTERVAL 719 MINUTE AS DATE) AS date, median(value) AS value
    FROM per_instant GROUP BY ALL
),
bounds AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM sensor_days GROUP BY ALL),
grid AS (
    SELECT b.series_id, s.sensor, CAST(d.generate_series AS DATE) AS date
    FROM bounds b
    JOIN (SELECT DISTINCT series_id, sensor FROM sensor_days) s ON s.series_id = b.series_id,
    generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) d
),
panel AS (
    SELECT g.series_id, g.sensor, g.date, v.value
    FROM grid g LEFT JOIN sensor_days v ON v.series_id = g.series_id AND v.sensor = g.sensor AND v.date = g.date
)
"""

DAILY_SENSOR_PANEL_SQL = with_log(SENSOR_DAYS_SQL + "SELECT series_id, sensor, date, value FROM panel")

MEAN_PER_TIMESTAMP_SQL = with_log(SENSOR_DAYS_SQL + "SELECT series_id, sensor, dt, value, n_rows FROM per_instant")

PIVOT_SENSOR_PANEL_SQL = with_log(
    SENSOR_DAYS_SQL
    + """
SELECT series_id, date,
       max(CASE WHEN sensor = 'bed.occupancy__all' THEN value END) AS s0,
       max(CASE WHEN sensor = 'handover.delay mins__all' THEN value END) AS s1,
       max(CASE WHEN sensor = 'calls 111 (triage)__all' THEN value END) AS s2
FROM panel GROUP BY ALL
"""
)

SENSOR_COVERAGE_SQL = with_log(
    SENSOR_DAYS_SQL
    + """
SELECT series_id, sensor, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS n_days, count(value) AS n_reported, count(value) / count(*) AS coverage
FROM panel GROUP BY ALL
"""
)

DAILY_METRIC_MEANS_SQL = with_log(
    """
SELECT series_id, CAST(dt + INTERVAL 43199 SECOND AS DATE) AS date, metric_name, avg(value) AS value
FROM log GROUP BY ALL
"""
)

RELEASE_REVISIONS_SQL = with_log(
    """
, k AS (
    SELECT series_id, metric_name, coverage, dt,
           avg(value) FILTER (WHERE release = 'main') AS main_value,
           avg(value) FILTER (WHERE release = 'late') AS late_value,
           count(*) FILTER (WHERE release = 'main') AS n_main,
           count(*) FILTER (WHERE release = 'late') AS n_late
    FROM log GROUP BY ALL
)
SELECT *, (main_value IS NOT NULL AND late_value IS NOT NULL AND main_value <> late_value)
          OR ((main_value IS NULL) <> (late_value IS NULL)) AS revised
FROM k WHERE n_main > 0 AND n_late > 0
"""
)

PROFILE_OBSERVATIONS_SQL = with_log(
    """
SELECT series_id, metric_name || '__' || coverage AS sensor,
       count(*) AS n_rows,
       count(*) FILTER (WHERE dt IS NULL) AS n_bad_time,
       min(dt) AS first_dt, max(dt) AS last_dt,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_frac,
       count(*) FILTER (WHERE value = -9999) AS n_placeholder,
       min(value) FILTER (WHERE value <> -9999) AS min_value,
       max(value) FILTER (WHERE value <> -9999) AS max_value
FROM typed GROUP BY ALL
"""
)

HISTORY_AS_OF_SQL = with_log(
    """
SELECT series_id, dt, metric_name, value, coverage, variable_type FROM log
WHERE (variable_type = 'feature' AND dt <= TIMESTAMP '2026-01-15 12:00:59')
   OR (variable_type = 'outcome' AND CAST(dt AS DATE) <= DATE '2026-01-11')
"""
)

COMPLETE_DAYS_SQL = with_log(
    """
, m AS (
    SELECT series_id, CAST(dt + INTERVAL 43199 SECOND AS DATE) AS date, metric_name, avg(value) AS value
    FROM log GROUP BY ALL
),
nv AS (SELECT series_id, count(DISTINCT metric_name) AS n_variables FROM m GROUP BY ALL)
SELECT m.series_id, m.date, nv.n_variables
FROM m JOIN nv USING (series_id)
GROUP BY m.series_id, m.date, nv.n_variables
HAVING count(m.value) = nv.n_variables
"""
)
