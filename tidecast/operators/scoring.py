"""Forecast scores: squared errors grouped by band, horizon, anchor or week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidecast.functions.numeric import band_of
from tidecast.functions.timefns import week_start


def squared_error(yhat: Column, actual: Column) -> Column:
    """(yhat - actual)^2, NULL if either is NULL."""
    return (yhat - actual) * (yhat - actual)


def valid_pair(yhat: Column, actual: Column) -> Column:
    return yhat.isNotNull() & actual.isNotNull()


def mse_by(paired: DataFrame, keys: Sequence[str], yhat: str = "yhat", actual: str = "actual") -> DataFrame:
    """MSE over valid pairs per ``keys``: ``mse``, ``n_pairs`` and ``n_missing``.

    Every input row is one pair; those with a NULL side count in ``n_missing``.
    ``mse`` is NULL when a group has no valid pair.
    """
    ok = valid_pair(F.col(yhat), F.col(actual))
    return paired.groupBy(*keys).agg(
        F.avg(F.when(ok, squared_error(F.col(yhat), F.col(actual)))).alias("mse"),
        F.count_if(ok).alias("n_pairs"),
        F.count_if(~ok).alias("n_missing"),
    )


def with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", band_of(F.col("h")))


def score_forecasts(paired: DataFrame) -> DataFrame:
    """The contest score per series, model and band."""
    return mse_by(with_band(paired), ["series_id", "model", "band"]).select(
        "series_id", "model", "band", "mse", "n_pairs", "n_missing"
    )


def band_mse_wide(paired: DataFrame, keys: Sequence[str], yhat: str = "yhat", actual: str = "actual") -> DataFrame:
    """``mse_1_5`` and ``mse_6_10`` side by side per ``keys`` (NULL without valid pairs)."""
    ok = valid_pair(F.col(yhat), F.col(actual))
    err = squared_error(F.col(yhat), F.col(actual))
    return paired.groupBy(*keys).agg(
        F.avg(F.when(ok & (F.col("h") <= 5), err)).alias("mse_1_5"),
        F.avg(F.when(ok & (F.col("h") > 5), err)).alias("mse_6_10"),
    )


def band_errors_of(groups: DataFrame, paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``groups`` with ``mse_1_5``, ``mse_6_10`` and ``n``, the valid pairs of both bands; groups without one stay."""
    counts = paired.filter(valid_pair(F.col("yhat"), F.col("actual"))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.join(band_mse_wide(paired, keys), list(keys), "left").join(counts, list(keys), "left").fillna(0, ["n"])


def mse_valid_only(paired: DataFrame, keys: Sequence[str], yhat: str = "yhat", actual: str = "actual") -> DataFrame:
    """MSE and count per ``keys``, over valid pairs only; groups without one vanish."""
    ok = valid_pair(F.col(yhat), F.col(actual))
    return (
        paired.filter(ok)
        .groupBy(*keys)
        .agg(F.avg(squared_error(F.col(yhat), F.col(actual))).alias("mse"), F.count(F.lit(1)).alias("n"))
    )


def weekly_difficulty(paired: DataFrame, hard_pct: float = 0.9) -> DataFrame:
    """Weekly MSE per series and model with its percent rank; ``hard`` for the top weeks."""
    weekly = mse_valid_only(paired.withColumn("week", week_start(F.col("anchor"))), ["series_id", "model", "week"])
    order = Window.partitionBy("series_id", "model").orderBy("mse")
    pct = F.percent_rank().over(order)
    return weekly.withColumn("pct", pct).withColumn("hard", F.col("pct") >= hard_pct).select(
        "series_id", "model", "week", "mse", "n", "pct", "hard"
    )
