"""Comparing the distribution of each sensor in a new period with that of the training period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

KEYS = ["series_id", "sensor"]


def largest_gap(values: DataFrame) -> DataFrame:
    """The largest difference between the two cumulative distributions of each sensor: ``series_id, sensor, max_gap``.

    ``values`` holds ``value`` and ``is_new``.  Equal values are counted first, so that the running shares step once for
    each distinct value and ties on both sides move together.  NULL if either period has no value.
    """
    steps = values.groupBy(*KEYS, "value").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    sensor = Window.partitionBy(*KEYS)
    up_to = sensor.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(column: str) -> Column:
        return F.try_divide(F.sum(column).over(up_to), F.sum(column).over(sensor))

    return steps.select(*KEYS, F.abs(share("old") - share("new")).alias("gap")).groupBy(*KEYS).agg(F.max("gap").alias("max_gap"))


def sensor_shift(values: DataFrame, width: float = 5.0) -> DataFrame:
    """Shift of the mean, share outside ``width`` training deviations and largest gap, per sensor with any value.

    The first two are NULL without new values and where the training values don't vary.
    """
    x, new = F.col("value"), F.col("is_new")
    old_x = F.when(~new, x)
    stats = values.groupBy(*KEYS).agg(
        F.count(old_x).alias("n_train"), F.count_if(new).alias("n_new"), F.avg(F.when(new, x)).alias("new_mean"),
        F.avg(old_x).alias("m"), F.when(F.min(old_x) < F.max(old_x), F.stddev_samp(old_x)).alias("s"),
    )
    outside = (x < F.col("m") - width * F.col("s")) | (x > F.col("m") + width * F.col("s"))
    beyond = values.filter(new).join(stats.select(*KEYS, "m", "s"), KEYS).groupBy(*KEYS).agg(F.avg(outside.cast("double")).alias("share_outside"))
    shift = (F.col("new_mean") - F.col("m")) / F.col("s")
    return stats.join(beyond, KEYS, "left").join(largest_gap(values), KEYS).select(
        *KEYS, "n_train", "n_new", shift.alias("mean_shift"), "share_outside", "max_gap"
    )
