"""Baseline forecasts over the assessment anchors, and their score.

The seasonal-naive forecast reads the outcome one week (h <= 3) or two weeks
before the target day, the persistence baseline repeats y on D - 4, and the
constant baseline is the mean outcome before the first assessment anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import DEFAULT_CALENDAR
from tidecast.operators import lookups
from tidecast.operators.anchors import assessment_anchors
from tidecast.operators.daily import daily_outcome, outcome_series
from tidecast.operators.scoring import with_band
from tidecast.plans.common import load_log, with_log


def _inputs(spark: SparkSession, folder: str):
    log = load_log(spark, folder)
    return assessment_anchors(outcome_series(log), DEFAULT_CALENDAR), daily_outcome(log)


def seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive forecast per series, assessment anchor and horizon."""
    anchors, y = _inputs(spark, folder)
    return lookups.seasonal_naive(anchors, y, DEFAULT_CALENDAR)


def baseline_last(spark: SparkSession, folder: str) -> DataFrame:
    """Persistence baseline: y on D - 4 for every horizon."""
    anchors, y = _inputs(spark, folder)
    return lookups.baseline_last(anchors, y, DEFAULT_CALENDAR)


def baseline_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Constant baseline: mean y before the first assessment anchor."""
    anchors, y = _inputs(spark, folder)
    return lookups.baseline_mean(anchors, y, DEFAULT_CALENDAR)


def horizon_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Every assessment anchor and horizon with the actual outcome on the target day."""
    anchors, y = _inputs(spark, folder)
    return lookups.horizon_actuals(anchors, y, DEFAULT_CALENDAR)


def seasonal_naive_score(spark: SparkSession, folder: str) -> DataFrame:
    """Band MSE of the seasonal-naive forecast per series over the assessment anchors."""
    anchors, y = _inputs(spark, folder)
    naive = lookups.seasonal_naive(anchors, y, DEFAULT_CALENDAR)
    paired = lookups.lookup_outcome(
        naive.withColumn("target_date", F.date_add("anchor", F.col("h"))), y, out="actual"
    )
    ok = F.col("yhat").isNotNull() & F.col("actual").isNotNull()
    err = (F.col("yhat") - F.col("actual")) * (F.col("yhat") - F.col("actual"))
    return (
        with_band(paired.filter(ok))
        .groupBy("series_id", "band")
        .agg(F.avg(err).alias("mse"), F.count(F.lit(1)).alias("n"))
    )


_NAIVE_CELLS_SQL = """
, cells AS (
    SELECT a.series_id, a.anchor, hz.h,
           CAST(a.anchor + hz.h AS DATE) AS target_date,
           CAST(a.anchor + hz.h - (CASE WHEN hz.h <= 3 THEN 7 ELSE 14 END) AS DATE) AS source_date
    FROM assessment a CROSS JOIN horizons hz
),
naive AS (
    SELECT c.series_id, c.anchor, c.h, c.target_date, y.y AS yhat
    FROM cells c LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = c.source_date
)
"""

SEASONAL_NAIVE_SQL = with_log(_NAIVE_CELLS_SQL + "SELECT series_id, anchor, h, yhat FROM naive")

BASELINE_LAST_SQL = with_log(
    """
SELECT a.series_id, a.anchor, hz.h, y.y AS yhat
FROM assessment a CROSS JOIN horizons hz
LEFT JOIN y_daily y ON y.series_id = a.series_id AND y.date = a.anchor - 4
"""
)

BASELINE_MEAN_SQL = with_log(
    """
, c AS (SELECT series_id, avg(y) AS c FROM y_daily WHERE date < DATE '2025-09-30' GROUP BY ALL)
SELECT a.series_id, a.anchor, hz.h, c.c AS yhat
FROM assessment a CROSS JOIN horizons hz LEFT JOIN c ON c.series_id = a.series_id
"""
)

HORIZON_ACTUALS_SQL = with_log(
    """
SELECT a.series_id, a.anchor, hz.h, CAST(a.anchor + hz.h AS DATE) AS target_date, y.y AS actual
FROM assessment a CROSS JOIN horizons hz
LEFT JOIN y_daily y ON y.series_id = a.series_id AND y.date = a.anchor + hz.h
"""
)

SEASONAL_NAIVE_SCORE_SQL = with_log(
    _NAIVE_CELLS_SQL
    + """
, paired_naive AS (
    SELECT n.*, y.y AS actual, CASE WHEN n.h <= 5 THEN '1_5' ELSE '6_10' END AS band
    FROM naive n LEFT JOIN y_daily y ON y.series_id = n.series_id AND y.date = n.target_date
)
SELECT series_id, band, avg((yhat - actual) * (yhat - actual)) AS mse, count(*) AS n
FROM paired_naive WHERE yhat IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
"""
)
