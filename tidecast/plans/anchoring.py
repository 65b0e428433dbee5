"""Anchors, lags, targets and the two Gaussian-process feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import (
    CALENDAR_FEATURES,
    DEFAULT_CALENDAR,
    INFORMED_FEATURES,
    SELECTED_SENSORS,
    Calendar,
    FeatureSpec,
)
from tidecast.functions.timefns import calendar_encoding as encode_calendar
from tidecast.operators import anchors as anchor_ops
from tidecast.operators import features as feature_ops
from tidecast.operators import lookups
from tidecast.operators.daily import daily_outcome, daily_sensor_values, outcome_series
from tidecast.plans.common import load_log, load_model_log, load_sensor_panel, with_log

OUTCOME_LAGS = (4, 5, 6, 7, 13, 14, 20, 21, 28)
SENSOR_LAGS = (0, 1, 2, 4, 6, 7, 11, 13, 14, 20, 21, 32)


def anchor_sets(log: DataFrame, cal: Calendar = DEFAULT_CALENDAR):
    """Training anchors, assessment anchors and both together (with ``batch``)."""
    training = anchor_ops.training_anchors(log, cal)
    assessment = anchor_ops.assessment_anchors(outcome_series(log), cal)
    return training, assessment, anchor_ops.all_anchors(training, assessment)


def training_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Training origins per series with an outcome row and room for ten target days."""
    return anchor_ops.training_anchors(load_log(spark, folder), DEFAULT_CALENDAR)


def assessment_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """All 173 assessment origins per series with an outcome, numbered 1..173."""
    return anchor_ops.assessment_anchors(outcome_series(load_log(spark, folder)), DEFAULT_CALENDAR)


def last_anchor_audit_set(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The ``n`` latest training anchors per series."""
    return anchor_ops.last_n_anchors(training_anchors(spark, folder), n)


def sample_inducing_rows(spark: SparkSession, folder: str, n: int = 100, seed: int = 0) -> DataFrame:
    """A seeded sample of up to ``n`` training anchors per series, shared by all horizons."""
    return anchor_ops.sample_anchors(training_anchors(spark, folder), n, seed)


def calendar_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Cyclic weekday and month encodings and the normalised year of every anchor."""
    _, _, both = anchor_sets(load_log(spark, folder))
    return both.select("series_id", "anchor", *encode_calendar(F.col("anchor")))


def outcome_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome on D - k for k = 4, 5, 6, 7, 13, 14, 20, 21, 28 at every anchor."""
    log = load_log(spark, folder)
    _, _, both = anchor_sets(log)
    return lookups.outcome_lags(both, daily_outcome(log), OUTCOME_LAGS)


def sensor_lags(spark: SparkSession, folder: str) -> DataFrame:
    """The three selected sensors on D - k at every anchor, one row per slot and lag."""
    log = load_model_log(spark, folder)
    _, _, both = anchor_sets(log)
    values = daily_sensor_values(log, sensors=SELECTED_SENSORS)
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(s).alias("sensor")) for i, s in enumerate(SELECTED_SENSORS)])
    cells = (
        both.select("series_id", "anchor", F.explode(slots).alias("s"))
        .select("series_id", "anchor", "s.slot", "s.sensor")
        .select("*", F.explode(F.array(*[F.lit(k) for k in SENSOR_LAGS])).alias("lag"))
    )
    cells = cells.withColumn("date", F.date_sub("anchor", F.col("lag")))
    return cells.join(values, ["series_id", "sensor", "date"], "left").select(
        "series_id", "anchor", F.col("slot").cast("int"), F.col("lag").cast("int"), "value"
    )


def rolling_at_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing outcome means over 7, 14 and 28 observed rows, read on D - 4."""
    log = load_log(spark, folder)
    _, _, both = anchor_sets(log)
    rolled = feature_ops.rolling_means(daily_outcome(log), (7, 14, 28)).select(
        "series_id", F.col("date").alias("source_date"), "rolling_mean_7", "rolling_mean_14", "rolling_mean_28"
    )
    cells = both.withColumn("source_date", F.date_sub("anchor", DEFAULT_CALENDAR.outcome_lag))
    return cells.join(rolled, ["series_id", "source_date"], "left").select(
        "series_id", "anchor", "rolling_mean_7", "rolling_mean_14", "rolling_mean_28"
    )


def training_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the ten days after each training anchor, as target_day_1..10."""
    log = load_log(spark, folder)
    training = anchor_ops.training_anchors(log, DEFAULT_CALENDAR)
    return lookups.training_targets(training, daily_outcome(log), DEFAULT_CALENDAR)


def target_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation + 1e-8 of each horizon's training targets."""
    log = load_log(spark, folder)
    training = anchor_ops.training_anchors(log, DEFAULT_CALENDAR)
    return feature_ops.target_scaler(lookups.long_targets(training, daily_outcome(log), DEFAULT_CALENDAR))


def feature_table(log: DataFrame, spec: FeatureSpec, fill: bool = True, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One feature set for training and assessment anchors, filled unless told otherwise."""
    _, _, both = anchor_sets(log, cal)
    sensors = daily_sensor_values(log, sensors=SELECTED_SENSORS, n_rows=log.count())
    frame = feature_ops.daily_frame(both, daily_outcome(log), sensors)
    table = feature_ops.build_features(spec, both, frame, cal)
    if fill:
        table = feature_ops.fill_features(table, spec.columns()[5:])
    return table.select("series_id", "anchor", "batch", *spec.columns())


def features_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-column calendar feature set per series and anchor (not yet filled)."""
    return feature_table(load_model_log(spark, folder), CALENDAR_FEATURES, fill=False)


def features_informed(spark: SparkSession, folder: str) -> DataFrame:
    """The 44-column informed-lag feature set per series and anchor (not yet filled)."""
    return feature_table(load_model_log(spark, folder), INFORMED_FEATURES, fill=False)


def feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the filled non-calendar features over training anchors."""
    log = load_model_log(spark, folder)
    out = []
    for spec in (CALENDAR_FEATURES, INFORMED_FEATURES):
        table = feature_table(log, spec).filter(F.col("batch") == "training")
        out.append(feature_ops.feature_scaler(table, spec.columns()).withColumn("feature_set", F.lit(spec.name)))
    return out[0].unionByName(out[1]).select("series_id", "feature_set", "feature", "position", "mean", "scale")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The dense sensor panel filled forward, then backward, then with zero, per series and sensor."""
    panel = load_sensor_panel(spark, folder).withColumn("filled", F.col("value").isNull())
    return feature_ops.fill_forward_backward(panel, ["value"], ["series_id", "sensor"], "date").select(
        "series_id", "sensor", "date", "value", "filled"
    )


TRAINING_ANCHORS_SQL = with_log("SELECT series_id, anchor, forecast_id FROM training")

ASSESSMENT_ANCHORS_SQL = with_log("SELECT series_id, anchor, forecast_id FROM assessment")

LAST_ANCHOR_AUDIT_SET_SQL = with_log(
    """
SELECT series_id, anchor, rank_from_end FROM (
    SELECT series_id, anchor,
           CAST(row_number() OVER (PARTITION BY series_id ORDER BY anchor DESC) AS INTEGER) AS rank_from_end
    FROM training
) WHERE rank_from_end <= 30
"""
)

CALENDAR_ENCODING_SQL = with_log(
    """
SELECT series_id, anchor,
       sin(2 * pi() * (isodow(anchor) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(anchor) - 1) / 7) AS dow_cos,
       sin(2 * pi() * (month(anchor) - 1) / 12) AS month_sin,
       cos(2 * pi() * (month(anchor) - 1) / 12) AS month_cos,
       (year(anchor) - 2020) / 5 AS year_norm
FROM anchors_all
"""
)

OUTCOME_LAGS_SQL = with_log(
    """
, lags AS (SELECT unnest([4, 5, 6, 7, 13, 14, 20, 21, 28]) AS lag)
SELECT a.series_id, a.anchor, CAST(l.lag AS INTEGER) AS lag, y.y AS value
FROM anchors_all a CROSS JOIN lags l
LEFT JOIN y_daily y ON y.series_id = a.series_id AND y.date = CAST(a.anchor - l.lag AS DATE)
"""
)

_SENSOR_VALUES_SQL = """
, per_instant AS (
    SELECT series_id, metric_name || '__' || coverage AS sensor, dt, avg(value) AS value
    FROM log WHERE variable_type = 'feature' GROUP BY ALL
),
sensor_days AS (
    SELECT series_id, sensor, CAST(dt + INTERVAL 719 MINUTE AS DATE) AS date, median(value) AS value
    FROM per_instant GROUP BY ALL
),
slots AS (
    SELECT * FROM (VALUES (0, 'bed.occupancy__all'), (1, 'handover.delay mins__all'),
                          (2, 'calls 111 (triage)__all')) t(slot, sensor)
)
"""

SENSOR_LAGS_SQL = with_log(
    _SENSOR_VALUES_SQL
    + """
, lags AS (SELECT unnest([0, 1, 2, 4, 6, 7, 11, 13, 14, 20, 21, 32]) AS lag),
cells AS (
    SELECT a.series_id, a.anchor, s.slot, s.sensor, l.lag, CAST(a.anchor - l.lag AS DATE) AS date
    FROM anchors_all a CROSS JOIN slots s CROSS JOIN lags l
)
SELECT c.series_id, c.anchor, CAST(c.slot AS INTEGER) AS slot, CAST(c.lag AS INTEGER) AS lag, v.value
FROM cells c LEFT JOIN sensor_days v ON v.series_id = c.series_id AND v.sensor = c.sensor AND v.date = c.date
"""
)

ROLLING_AT_ANCHOR_SQL = with_log(
    """
, rolled AS (
    SELECT series_id, date,
           avg(y) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7,
           avg(y) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_mean_14,
           avg(y) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_mean_28
    FROM y_daily
),
cells AS (SELECT series_id, anchor, CAST(anchor - 4 AS DATE) AS source_date FROM anchors_all)
SELECT c.series_id, c.anchor, r.rolling_mean_7, r.rolling_mean_14, r.rolling_mean_28
FROM cells c LEFT JOIN rolled r ON r.series_id = c.series_id AND r.date = c.source_date
"""
)

_TARGET_CELLS_SQL = """
, tcells AS (
    SELECT t.series_id, t.anchor, hz.h, CAST(t.anchor + hz.h AS DATE) AS target_date
    FROM training t CROSS JOIN horizons hz
),
targets AS (
    SELECT c.series_id, c.anchor, c.h, y.y
    FROM tcells c LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = c.target_date
)
"""

TRAINING_TARGETS_SQL = with_log(
    _TARGET_CELLS_SQL
    + "SELECT series_id, anchor, "
    + ", ".join(f"max(y) FILTER (WHERE h = {h}) AS target_day_{h}" for h in range(1, 11))
    + " FROM targets GROUP BY ALL"
)

TARGET_SCALER_SQL = with_log(
    _TARGET_CELLS_SQL
    + "SELECT series_id, h, avg(y) AS y_mean, stddev_pop(y) + 1e-8 AS y_std FROM targets GROUP BY ALL"
)
