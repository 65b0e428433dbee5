"""Forecast origins (anchors) per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidecast.config import DEFAULT_CALENDAR, Calendar
from tidecast.operators.daily import outcome_rows


def _lit_date(d) -> F.Column:
    return F.lit(d).cast("date")


def training_anchors(log: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Training origins: days with an outcome row and room for the horizon.

    Per series, every day D from the training start to
    ``min(last outcome date, training end) - horizon`` on which an outcome row
    exists (a NULL value still counts).  A reversed range gives no anchors.
    ``forecast_id`` numbers a series' anchors from 1 in date order.
    """
    dates = outcome_rows(log).select("series_id", "date").distinct()
    last = F.max("date").over(Window.partitionBy("series_id"))
    hi = F.date_sub(F.least(last, _lit_date(cal.training_end)), cal.horizon)
    kept = dates.withColumn("hi", hi).filter(
        (F.col("date") >= _lit_date(cal.training_start)) & (F.col("date") <= F.col("hi"))
    )
    order = Window.partitionBy("series_id").orderBy("date")
    return kept.select(
        "series_id", F.col("date").alias("anchor"), F.row_number().over(order).cast("int").alias("forecast_id")
    )


def assessment_anchors(series: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every assessment origin per series, whatever data exists.

    From the day before the assessment period to ``horizon`` days before its
    end; ``forecast_id`` is the day number from 1.
    """
    first = _lit_date(cal.first_assessment_anchor)
    days = F.sequence(first, _lit_date(cal.last_assessment_anchor), F.expr("INTERVAL 1 DAY"))
    return series.select("series_id", F.explode(days).alias("anchor")).select(
        "series_id", "anchor", (F.datediff("anchor", first) + 1).cast("int").alias("forecast_id")
    )


def all_anchors(training: DataFrame, assessment: DataFrame) -> DataFrame:
    """Training and assessment anchors together; a day in both appears once.

    ``batch`` is 'training' or 'assessment' (training wins on overlap).
    """
    t = training.select("series_id", "anchor", F.lit("training").alias("batch"))
    a = assessment.join(training.select("series_id", "anchor"), ["series_id", "anchor"], "left_anti").select(
        "series_id", "anchor", F.lit("assessment").alias("batch")
    )
    return t.unionByName(a)


def last_n_anchors(anchors: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest anchors per series (all if fewer); ``rank_from_end`` 1 is the latest."""
    order = Window.partitionBy("series_id").orderBy(F.col("anchor").desc())
    return (
        anchors.select("series_id", "anchor")
        .withColumn("rank_from_end", F.row_number().over(order).cast("int"))
        .filter(F.col("rank_from_end") <= n)
    )


def sample_anchors(anchors: DataFrame, n: int, seed: int, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """A seeded sample of ``min(n, count)`` distinct anchors per group, without replacement.

    Each anchor gets a hash of (seed, group keys, anchor); the ``n`` smallest
    are kept.  The choice is repeatable and does not depend on other groups.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys] + [F.col("anchor").cast("string")]
    draw = F.xxhash64(*parts)
    order = Window.partitionBy(*keys).orderBy(draw, "anchor")
    return (
        anchors.select(*keys, "anchor")
        .distinct()
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )
