"""Exact-day lookups of the daily outcome relative to each anchor.

These are equi-joins on (series, date): a day that has no outcome, or a NULL
one, gives NULL.  Nothing is carried over from earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidecast.config import DEFAULT_CALENDAR, BlendParams, Calendar


def _explode_ints(values: Sequence[int]) -> F.Column:
    return F.explode(F.array(*[F.lit(int(v)) for v in values]))


def lookup_outcome(
    cells: DataFrame, y_daily: DataFrame, date_col: str = "target_date", out: str = "value"
) -> DataFrame:
    """Left-join ``y`` on (series_id, ``date_col``)."""
    y = y_daily.select("series_id", F.col("date").alias(date_col), F.col("y").alias(out))
    return cells.join(y, ["series_id", date_col], "left")


def outcome_lags(anchors: DataFrame, y_daily: DataFrame, lags: Sequence[int]) -> DataFrame:
    """``series_id, anchor, lag, value`` with value = y on anchor - lag."""
    cells = anchors.select("series_id", "anchor", _explode_ints(lags).alias("lag")).withColumn(
        "target_date", F.date_sub("anchor", F.col("lag"))
    )
    return lookup_outcome(cells, y_daily).select("series_id", "anchor", F.col("lag").cast("int"), "value")


def horizon_cells(anchors: DataFrame, horizon: int) -> DataFrame:
    """One row per anchor and h = 1..horizon with ``target_date`` = anchor + h."""
    return anchors.select(
        "series_id", "anchor", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("target_date", F.date_add("anchor", F.col("h")))


def horizon_actuals(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``series_id, anchor, h, target_date, actual``: y on anchor + h."""
    cells = horizon_cells(anchors, cal.horizon)
    return lookup_outcome(cells, y_daily, out="actual").select(
        "series_id", "anchor", F.col("h").cast("int"), "target_date", "actual"
    )


def naive_source_date(anchor: F.Column, h: F.Column, blend: BlendParams = BlendParams()) -> F.Column:
    """The day the seasonal-naive forecast reads: D + h - 7 for short h, else D + h - 14."""
    lag = F.when(h <= blend.short_horizon, F.lit(blend.short_lag)).otherwise(F.lit(blend.long_lag))
    return F.date_add(anchor, h - lag)


def seasonal_naive(
    anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR, blend: BlendParams = BlendParams()
) -> DataFrame:
    """``series_id, anchor, h, yhat``: the outcome one or two weeks before the target day.

    With the default lags no value later than D - 4 is read.
    """
    cells = anchors.select(
        "series_id", "anchor", F.explode(F.sequence(F.lit(1), F.lit(cal.horizon))).alias("h")
    ).withColumn("source_date", naive_source_date(F.col("anchor"), F.col("h"), blend))
    return lookup_outcome(cells, y_daily, date_col="source_date", out="yhat").select(
        "series_id", "anchor", F.col("h").cast("int"), "yhat"
    )


def baseline_last(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``series_id, anchor, h, yhat``: y on D - outcome_lag repeated for every h."""
    last = anchors.withColumn("source_date", F.date_sub("anchor", cal.outcome_lag))
    looked = lookup_outcome(last, y_daily, date_col="source_date", out="yhat")
    return looked.select(
        "series_id", "anchor", F.explode(F.sequence(F.lit(1), F.lit(cal.horizon))).alias("h"), "yhat"
    )


def training_mean(y_daily: DataFrame, before) -> DataFrame:
    """Per series, the mean of non-NULL daily y strictly before ``before``."""
    return (
        y_daily.filter(F.col("date") < F.lit(before).cast("date"))
        .groupBy("series_id")
        .agg(F.avg("y").alias("c"))
    )


def baseline_mean(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``series_id, anchor, h, yhat``: the mean outcome before the first assessment anchor."""
    means = training_mean(y_daily, cal.first_assessment_anchor)
    cells = anchors.join(means, "series_id", "left")
    return cells.select(
        "series_id",
        "anchor",
        F.explode(F.sequence(F.lit(1), F.lit(cal.horizon))).alias("h"),
        F.col("c").alias("yhat"),
    )


def known_mean(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``series_id, anchor, known_mean``: the mean of what is known of the outcome on each anchor day.

    Outcomes count up to ``outcome_lag`` days before the anchor.  A series
    without any by then gets the mean over all series, and 0 if there is none.
    """
    asked = anchors.select("series_id", "anchor", F.date_sub("anchor", cal.outcome_lag).alias("date"))
    days = asked.select("date").distinct()
    known = y_daily.filter(F.col("y").isNotNull())
    # Both running means have at most one row per calendar day in a window.
    everywhere = known.groupBy("date").agg(F.sum("y").alias("total"), F.count("y").alias("n"))
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    everywhere = everywhere.unionByName(days, allowMissingColumns=True).select(
        "date", (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("overall")
    ).distinct()
    own_so_far = Window.partitionBy("series_id").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    own = known.select("series_id", "date", "y").unionByName(asked, allowMissingColumns=True)
    own = own.withColumn("own", F.avg("y").over(own_so_far)).filter(F.col("anchor").isNotNull())
    return own.join(everywhere, "date", "left").select(
        "series_id", "anchor", F.coalesce("own", "overall", F.lit(0.0)).alias("known_mean")
    )


def training_targets(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Wide targets ``target_day_1..target_day_H`` per series and anchor.

    The long (anchor, h) lookups are pivoted back with one grouping on
    (series, anchor), which the join already partitioned the rows by.
    """
    cells = horizon_cells(anchors, cal.horizon)
    looked = lookup_outcome(cells, y_daily, out="actual")
    cols = [F.max(F.when(F.col("h") == h, F.col("actual"))).alias(f"target_day_{h}") for h in range(1, cal.horizon + 1)]
    return looked.groupBy("series_id", "anchor").agg(*cols)


def long_targets(anchors: DataFrame, y_daily: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Long targets ``series_id, anchor, h, y`` (NULL where the day is missing)."""
    return horizon_actuals(anchors, y_daily, cal).select("series_id", "anchor", "h", F.col("actual").alias("y"))
