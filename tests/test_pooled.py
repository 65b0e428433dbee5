"""The pooled fit from sums equals a fit on the rows themselves, whatever the number of partitions."""

from __future__ import annotations

import numpy as np

from tidecast.operators.pooled import fit_pooled


def test_sums_give_the_fit_of_all_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 5))
    y = np.column_stack([3 + 2 * x[:, 0] - x[:, 3] + 0.1 * rng.normal(size=400), rng.normal(size=400)])
    y[::7, 0] = np.nan
    rows = [(a.tolist(), [None if np.isnan(v) else float(v) for v in b], i % 5) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, y array<double>, fold int")
    one, many, twice = (fit_pooled(d, 5).orderBy("h").collect() for d in (df.coalesce(1), df.repartition(7), df.union(df)))
    known = ~np.isnan(y[:, 0])
    assert [r["n_all"] for r in one] == [known.sum(), 400] and [r["n_all"] for r in twice] == [2 * known.sum(), 800]
    for a, b, c in zip(one, many, twice):
        for other in (b, c):
            assert np.allclose(a["coefficients"], other["coefficients"], rtol=1e-6, atol=1e-9) and np.isclose(a["cv_mse"], other["cv_mse"])
    model = one[0]
    b, centred = np.array(model["coefficients"]), x[known] - x[known].mean(0)
    slope = centred.T @ (y[known, 0] - y[known, 0].mean() - centred @ b) / known.sum() - 0.5 * model["lambda"] * b
    assert np.allclose(slope[b != 0], 0.5 * model["lambda"] * np.sign(b[b != 0]), atol=1e-7)
    assert (np.abs(slope) <= 0.5 * model["lambda"] + 1e-7).all()
    held_out = model["intercept"] + x[known] @ b - y[known, 0]
    assert np.mean(held_out**2) <= model["cv_mse"] < 0.02
