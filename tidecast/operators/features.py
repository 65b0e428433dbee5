"""Wide feature tables per series and anchor.

All lags are exact-day lookups, computed as window lags on a dense daily
calendar per series: one sort per series serves every lag of every column.
Rolling means count observed outcome rows, not days, so they are computed on
the outcome dates first and only then placed on the dense calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidecast.config import CALENDAR_COLUMNS, DEFAULT_CALENDAR, SELECTED_SENSORS, Calendar, FeatureSpec
from tidecast.functions.timefns import calendar_encoding
from tidecast.operators.daily import pivot_slots, series_calendar


def rolling_means(y_daily: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Trailing mean of non-NULL y over each outcome date and the ``w - 1`` dates before it.

    Rows, not days; one value is enough; NULL if the whole window is NULL.
    """
    order = Window.partitionBy("series_id").orderBy("date")
    cols = [F.avg("y").over(order.rowsBetween(1 - w, 0)).alias(f"rolling_mean_{w}") for w in windows]
    return y_daily.select("series_id", "date", "y", F.lit(True).alias("has_outcome"), *cols)


def daily_frame(
    anchors: DataFrame,
    y_daily: DataFrame,
    sensor_values: DataFrame,
    sensors: Sequence[str] = SELECTED_SENSORS,
    windows: Sequence[int] = (7, 14, 28),
    max_lag: int = 32,
) -> DataFrame:
    """Dense daily rows per series from ``max_lag`` days before its first anchor to its last.

    Columns: y, has_outcome, rolling means and the sensor slots ``s0..``.
    """
    bounds = anchors.groupBy("series_id").agg(
        F.date_sub(F.min("anchor"), max_lag).alias("lo"), F.max("anchor").alias("hi")
    )
    days = series_calendar(bounds)
    rolled = rolling_means(y_daily, windows)
    slots = pivot_slots(sensor_values, sensors)
    return days.join(rolled, ["series_id", "date"], "left").join(slots, ["series_id", "date"], "left")


def _lagged(col: str, k: int, order) -> F.Column:
    return F.col(col) if k == 0 else F.lag(col, k).over(order)


def build_features(
    spec: FeatureSpec,
    anchors: DataFrame,
    frame: DataFrame,
    cal: Calendar = DEFAULT_CALENDAR,
    n_sensors: int = len(SELECTED_SENSORS),
) -> DataFrame:
    """The feature set ``spec`` per series and anchor, columns in the spec's order.

    Rolling means are read on D - outcome_lag (NULL when that day has no
    outcome row); sensors on D - lag; outcomes on D - lag.  ``anchors`` may
    carry a ``batch`` column, which is kept.
    """
    order = Window.partitionBy("series_id").orderBy("date")
    cols = []
    for w in spec.rolling_windows:
        cols.append(F.lag(f"rolling_mean_{w}", cal.outcome_lag).over(order).alias(f"rolling_mean_{w}"))
    for s in range(n_sensors):
        for k in spec.total_sensor_lags:
            cols.append(_lagged(f"s{s}", k, order).alias(f"sensor_{s}_lag_{k}"))
    for k in spec.outcome_lags:
        cols.append(_lagged("y", k, order).alias(f"outcome_lag_{k}"))
    if spec.lag_delta is not None:
        a, b = spec.lag_delta
        cols.append((F.lag("y", a).over(order) - F.lag("y", b).over(order)).alias(f"outcome_delta_{a}_{b}"))
    lagged = frame.select("series_id", "date", *cols)
    keep = [c for c in anchors.columns if c not in ("series_id", "anchor")]
    out = anchors.join(lagged.withColumnRenamed("date", "anchor"), ["series_id", "anchor"], "inner")
    return out.select("series_id", "anchor", *keep, *calendar_encoding(F.col("anchor")), *spec.columns(n_sensors)[5:])


def fill_forward_backward(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order_col: str) -> DataFrame:
    """Forward fill, then backward fill, then zero, per ``keys`` in ``order_col`` order.

    Non-NULL cells never change; an all-NULL column becomes 0.  Only cells before the first value are filled backward, so
    one frame over all rows serves them, where a frame from each row to the end would take quadratic time.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [
        F.coalesce(
            F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(whole), F.lit(0.0)
        ).alias(c)
        for c in columns
    ]
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, *filled)


def fill_features(features: DataFrame, columns: Sequence[str], otherwise: float | None = 0.0) -> DataFrame:
    """Fill a feature table: a missing value takes the latest earlier one of its series, and ``otherwise`` if there is none.

    Training anchors before the first value take that one, as all of them are known when a model is fitted; a forecast
    never reads a later value.
    """
    series = Window.partitionBy("series_id").orderBy("anchor").rowsBetween(Window.unboundedPreceding, 0)
    batch = Window.partitionBy("series_id", "batch").orderBy("anchor").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    training = F.col("batch") == "training"
    filled = [
        F.coalesce(F.last(c, True).over(series), F.when(training, F.first(c, True).over(batch)), F.lit(otherwise)).alias(c) for c in columns
    ]
    return features.select(*[c for c in features.columns if c not in columns], *filled)


def unpivot_features(features: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Long form ``keys..., feature, position, value`` of the feature columns."""
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("f")
    return features.select(*keys, stack).select(*keys, "f.feature", "f.position", "f.value")


def feature_scaler(features: DataFrame, spec_columns: Sequence[str]) -> DataFrame:
    """Mean and population deviation of every non-calendar feature per series.

    A constant feature gets scale 1, so standardising leaves it at zero.
    """
    scaled = [c for c in spec_columns if c not in CALENDAR_COLUMNS]
    long = unpivot_features(features, scaled, ["series_id"])
    stats = long.groupBy("series_id", "feature", "position").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")
    )
    return stats.select(
        "series_id",
        "feature",
        "position",
        "mean",
        F.when((F.col("sd").isNull()) | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def target_scaler(long_targets: DataFrame) -> DataFrame:
    """Mean and population deviation + 1e-8 of each horizon's non-NULL targets."""
    return long_targets.groupBy("series_id", "h").agg(
        F.avg("y").alias("y_mean"), (F.stddev_pop("y") + F.lit(1e-8)).alias("y_std")
    )
