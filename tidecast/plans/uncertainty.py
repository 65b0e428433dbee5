"""How far stored forecasts can be trusted: ranges from known errors, and warnings of days above the usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidecast.config import DEFAULT_CALENDAR
from tidecast.operators.forecasts import in_anchor_range, with_actuals
from tidecast.plans.common import load_latest, load_outcome, with_log
from tidecast.session import fresh_work_path

CAL = DEFAULT_CALENDAR
KEYS = ["series_id", "model", "h"]


def finite_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run of every stored forecast cell; an infinite value counts as missing."""
    return load_latest(spark, folder).withColumn("yhat", F.when(F.abs("yhat") < float("inf"), F.col("yhat")))


def forecast_intervals(spark: SparkSession, folder: str, coverage: float = 0.9, least: int = 30) -> DataFrame:
    """A range for every stored forecast from the errors of the same series, model and horizon known on its day.

    An error is known once its outcome is reported, four days after the target day.  With fewer than ``least`` of them
    there is no range.  ``inside`` tells whether the outcome fell into it.
    """
    paired = with_actuals(finite_forecasts(spark, folder), load_outcome(spark, folder))
    # Errors enter on their target day and forecasts ask on the last day that is reported by then: one sort serves all.
    errors = paired.select(*KEYS, F.col("target_date").alias("day"), (F.col("actual") - F.col("yhat")).alias("error")).filter("error IS NOT NULL")
    asked = paired.select(*KEYS, F.date_sub("anchor", CAL.outcome_lag).alias("day"), "anchor", "yhat", "actual")
    so_far = Window.partitionBy(*KEYS).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    tail = (1 - coverage) / 2
    known = asked.unionByName(errors, allowMissingColumns=True).select(
        *KEYS, "anchor", "yhat", "actual", F.count("error").over(so_far).alias("n_known"),
        F.percentile("error", F.array(F.lit(tail), F.lit(1 - tail))).over(so_far).alias("bounds"),
    )
    known = known.filter("anchor IS NOT NULL")
    usable = F.col("n_known") >= least
    lo, hi = (F.when(usable, F.col("yhat") + F.col("bounds")[i]) for i in (0, 1))
    ranged = known.withColumn("lo", lo).withColumn("hi", hi)
    inside = F.round("actual", 9).between(F.round("lo", 9), F.round("hi", 9))
    return ranged.select("series_id", "model", "anchor", "h", "yhat", "n_known", "lo", "hi", inside.alias("inside"))


def advance_warnings(spark: SparkSession, folder: str, share: float = 0.9, out: str | None = None) -> DataFrame:
    """Hits, misses and false alarms of warnings by lead time.

    A day is hard if its outcome lies above the ``share`` quantile of the training period, and a forecast above that value
    warns of it.  Every warning, also of days whose outcome isn't known yet, is written to ``warnings`` in the new folder
    ``out``.
    """
    y = load_outcome(spark, folder)
    usual = y.filter(F.col("date").between(F.lit(CAL.training_start), F.lit(CAL.training_end))).groupBy("series_id").agg(
        F.percentile("y", F.lit(share)).alias("threshold")
    ).filter("threshold IS NOT NULL")
    ranged = in_anchor_range(finite_forecasts(spark, folder), CAL.first_assessment_anchor, CAL.last_assessment_anchor)
    cells = with_actuals(ranged.filter("yhat IS NOT NULL"), y).join(usual, "series_id")
    limit = F.round("threshold", 9)
    cells = cells.withColumn("warned", F.round("yhat", 9) > limit).withColumn("hard", F.round("actual", 9) > limit)
    path = f"{out or fresh_work_path(spark, 'advance_warnings')}/warnings"
    cells.filter("warned").select("series_id", "model", "anchor", "target_date", "yhat").write.parquet(path)
    return cells.filter("actual IS NOT NULL").groupBy(*KEYS).agg(
        F.first("threshold").alias("threshold"), F.count("*").alias("n"), F.count_if(F.col("hard") & F.col("warned")).alias("n_hit"),
        F.count_if(F.col("hard") & ~F.col("warned")).alias("n_missed"), F.count_if(~F.col("hard") & F.col("warned")).alias("n_false"),
    )


FORECAST_INTERVALS_SQL = with_log(
    """
, f AS (SELECT series_id, model, anchor, h, CASE WHEN NOT isinf(yhat) THEN yhat END AS yhat, anchor + h AS target, actual FROM paired),
e AS (SELECT series_id, model, h, target, actual - yhat AS err FROM f WHERE yhat IS NOT NULL AND actual IS NOT NULL),
k AS (
    SELECT f.series_id, f.model, f.anchor, f.h, count(e.err) AS n_known, quantile_cont(e.err, 0.05) AS q5, quantile_cont(e.err, 0.95) AS q95
    FROM f LEFT JOIN e ON e.series_id = f.series_id AND e.model = f.model AND e.h = f.h AND e.target <= f.anchor - 4
    GROUP BY ALL
),
r AS (
    SELECT f.*, k.n_known, CASE WHEN k.n_known >= 30 THEN yhat + q5 END AS lo, CASE WHEN k.n_known >= 30 THEN yhat + q95 END AS hi
    FROM f JOIN k USING (series_id, model, anchor, h)
)
SELECT series_id, model, anchor, h, yhat, n_known, lo, hi, round(actual, 9) BETWEEN round(lo, 9) AND round(hi, 9) AS inside FROM r
"""
)

ADVANCE_WARNINGS_SQL = with_log(
    """
, u AS (
    SELECT series_id, quantile_cont(y, 0.9) AS threshold FROM y_daily
    WHERE y IS NOT NULL AND date BETWEEN DATE '2023-03-16' AND DATE '2025-09-30' GROUP BY ALL
),
c AS (
    SELECT p.series_id, model, h, threshold, round(actual, 9) > round(threshold, 9) AS hard, round(yhat, 9) > round(threshold, 9) AS warned
    FROM paired p JOIN u USING (series_id)
    WHERE anchor BETWEEN DATE '2025-09-30' AND DATE '2026-03-21' AND yhat IS NOT NULL AND NOT isinf(yhat) AND actual IS NOT NULL
)
SELECT series_id, model, h, threshold, count(*) AS n, count(*) FILTER (WHERE hard AND warned) AS n_hit,
       count(*) FILTER (WHERE hard AND NOT warned) AS n_missed, count(*) FILTER (WHERE NOT hard AND warned) AS n_false
FROM c GROUP BY ALL
"""
)
