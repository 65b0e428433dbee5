"""Numerical checks of the model code, on inputs built here with fixed seeds."""

from __future__ import annotations

import datetime as dt
import inspect

import numpy as np
import pytest
from tidecast.operators.resampling import bootstrap_quantiles, weekly_bootstrap


def test_bootstrap_point_is_exact_and_interval_covers_it():
    values = np.array([0.1, -0.2, 0.3, 0.05, 0.0, -0.1, 0.2, 0.15])
    point, lo, hi = bootstrap_quantiles(values, 2000, np.random.default_rng(0))
    assert point == values.mean()
    se = values.std(ddof=1) / np.sqrt(len(values))
    assert lo < point < hi
    assert abs((hi - lo) - 2 * 1.96 * se * np.sqrt((len(values) - 1) / len(values))) < 0.5 * se


def test_bootstrap_bounds_hardly_depend_on_the_seed():
    values = np.random.default_rng(5).gamma(2.0, size=25)
    allowed = 0.1 * values.std(ddof=1) / np.sqrt(len(values))
    _, lo, hi = bootstrap_quantiles(values, 400_000, np.random.default_rng(99))
    default = inspect.signature(weekly_bootstrap).parameters["replicates"].default
    bounds = np.array([bootstrap_quantiles(values, default, np.random.default_rng(seed))[1:] for seed in range(100)])
    assert (np.abs(bounds - [lo, hi]) < allowed).mean() >= 0.99
