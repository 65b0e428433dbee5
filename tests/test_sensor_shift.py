"""Largest gap between distributions on small made-up values, ties included."""

from __future__ import annotations

import numpy as np
import pytest

from tidecast.operators.drift import sensor_shift


def test_gap_equals_comparing_every_value(spark):
    rng = np.random.default_rng(0)
    sets = {"ties": (rng.integers(0, 5, 40), rng.integers(1, 7, 25)), "apart": (rng.random(9), 5 + rng.random(4)), "same": ([1, 2, 2], [1, 1, 2, 2, 2, 2]),
            "silent": ([1, 2], []), "fresh": ([], [1, 2]), "flat": ([3, 3, 3], [3, 4])}
    rows = [("A", name, float(v), new) for name, both in sets.items() for new, side in enumerate(both) for v in side]
    df = spark.createDataFrame([(*r[:3], bool(r[3])) for r in rows], "series_id string, sensor string, value double, is_new boolean")
    got = {r["sensor"]: r for r in sensor_shift(df).collect()}
    for name, (old, new) in sets.items():
        old, new, row = np.array(old, float), np.array(new, float), got[name]
        assert (row["n_train"], row["n_new"]) == (len(old), len(new))
        if len(old) and len(new):
            assert row["max_gap"] == pytest.approx(max(abs((old <= x).mean() - (new <= x).mean()) for x in [*old, *new]))
        else:
            assert row["max_gap"] is None
        if len(new) and len(old) > 1 and np.ptp(old):
            assert row["mean_shift"] == pytest.approx((new.mean() - old.mean()) / old.std(ddof=1))
            assert row["share_outside"] == pytest.approx((abs(new - old.mean()) > 5 * old.std(ddof=1)).mean())
        else:
            assert row["mean_shift"] is None and row["share_outside"] is None
    assert got["same"]["max_gap"] == pytest.approx(0) and got["apart"]["max_gap"] == 1
