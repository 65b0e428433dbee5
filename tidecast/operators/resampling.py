"""Block bootstrap of weekly means.

Spark reduces the loss differences to one mean per series and week; the
weeks of one series (a few dozen rows, bounded by the calendar span, not by
the data volume) are resampled inside one pandas task per series.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BOOTSTRAP_SCHEMA = "series_id string, point double, lo double, hi double, n_weeks bigint"


def series_rng(seed: int, series_id: str) -> np.random.Generator:
    """A random stream that depends only on the seed and the series, not on other series."""
    return np.random.default_rng([int(seed), zlib.crc32(series_id.encode("utf-8"))])


def bootstrap_quantiles(values: np.ndarray, replicates: int, rng: np.random.Generator, level: float = 0.95):
    """Point estimate and percentile interval of the mean under resampling with replacement."""
    w = len(values)
    draws = rng.integers(0, w, size=(replicates, w))
    means = values[draws].mean(axis=1)
    tail = (1 - level) / 2 * 100
    return float(values.mean()), float(np.percentile(means, tail)), float(np.percentile(means, 100 - tail))


def weekly_bootstrap(weekly: DataFrame, replicates: int = 20_000, seed: int = 0) -> DataFrame:
    """``series_id, point, lo, hi, n_weeks`` from ``series_id, week, wmean`` rows."""

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        values = pdf["wmean"].to_numpy(dtype=float)
        sid = str(pdf["series_id"].iloc[0])
        point, lo, hi = bootstrap_quantiles(values, replicates, series_rng(seed, sid))
        return pd.DataFrame({"series_id": [sid], "point": [point], "lo": [lo], "hi": [hi], "n_weeks": [len(values)]})

    return weekly.select("series_id", "week", "wmean").groupBy("series_id").applyInPandas(per_series, BOOTSTRAP_SCHEMA)
