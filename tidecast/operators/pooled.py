"""One elastic net over the rows of all series, however many there are.

A fit needs no more of its rows than the sums of their products.  Every partition adds these up for each horizon and fold,
Spark adds the partitions, and the small sums that are left are solved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidecast.operators.elastic_net import penalty_path, settle

SUMS_SCHEMA = "h int, fold int, sums array<double>"


def product_sums(rows: DataFrame, n_folds: int) -> DataFrame:
    """``h, fold, sums``: the products of (1, predictors, outcome), added over all rows with an outcome for h.

    ``rows`` holds ``x`` (array of predictors without gaps), ``y`` (array of outcomes by horizon) and ``fold``.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.array(batch.column(c).to_pylist(), float) for c in ("x", "y"))
            fold = batch.column("fold").to_numpy()
            for h in range(y.shape[1]):
                for f in range(n_folds):
                    own = (fold == f) & ~np.isnan(y[:, h])
                    table = np.column_stack([np.ones(own.sum()), x[own], y[own, h]])
                    total[h + 1, f] = total.get((h + 1, f), 0.0) + table.T @ table
        if total:
            keys = np.array(list(total), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array([m.ravel() for m in total.values()])], ["h", "fold", "sums"])

    def combine(table: pa.Table) -> pa.Table:
        sums = np.sum(table["sums"].to_pylist(), axis=0)
        return pa.table([table["h"][:1], table["fold"][:1], pa.array([sums])], names=["h", "fold", "sums"])

    return rows.select("x", "y", "fold").mapInArrow(add, SUMS_SCHEMA).groupBy("h", "fold").applyInArrow(combine, SUMS_SCHEMA)


def solve(folds: np.ndarray, alpha: float, n_lambdas: int) -> tuple[float, float, float, np.ndarray]:
    """Penalty with the least cross-validated error, that error, intercept and coefficients, from the sums of every fold."""
    whole = folds.sum(0)
    parts = np.concatenate([whole - folds, whole[None]])  # the last one leaves nothing out
    n = np.maximum(parts[:, 0, 0], 1)
    means = parts[:, 0] / n[:, None]
    centred = parts / n[:, None, None] - means[:, :, None] * means[:, None, :]
    gram, cov = centred[:, 1:-1, 1:-1], centred[:, 1:-1, -1]
    beta, best = np.zeros_like(cov), (np.nan, np.inf, means[-1, -1], np.zeros(cov.shape[1]))
    for penalty in penalty_path(cov[-1], int(n[-1]), cov.shape[1], alpha, n_lambdas):
        settled = settle(gram, cov, beta, np.full(len(cov), penalty * alpha), np.full(len(cov), penalty * (1 - alpha))).all()
        intercepts = means[:, -1] - np.einsum("fq,fq->f", means[:, 1:-1], beta)
        residual = np.column_stack([-intercepts, -beta, np.ones(len(beta))])
        error = np.einsum("fi,fij,fj->", residual[:-1], folds, residual[:-1]) / n[-1]
        if settled and error < best[1]:
            best = float(penalty), float(error), float(intercepts[-1]), beta[-1].copy()
    return best


def fit_pooled(rows: DataFrame, n_folds: int = 10, alpha: float = 0.5, n_lambdas: int = 100) -> DataFrame:
    """``h, n_all, lambda, cv_mse, intercept, coefficients`` of every horizon with an outcome; see :func:`product_sums`."""
    # At most one small matrix for each horizon and fold reaches the driver.
    found = {(r["h"], r["fold"]): np.array(r["sums"]) for r in product_sums(rows, n_folds).collect()}
    models = []
    for h in sorted({h for h, _ in found}):
        size = int(np.sqrt(len(found[h, 0])))
        folds = np.array([found[h, f].reshape(size, size) for f in range(n_folds)])
        if n := int(folds[:, 0, 0].sum()):
            penalty, error, intercept, beta = solve(folds, alpha, n_lambdas)
            models.append((h, n, penalty, error, intercept, beta.tolist()))
    schema = "h int, n_all bigint, lambda double, cv_mse double, intercept double, coefficients array<double>"
    return rows.sparkSession.createDataFrame(models, schema)


def standardiser(rows: DataFrame, columns: list[str]) -> F.Column:
    """Column with the standardised predictors, by the mean and deviation over ``rows``; a missing one is at its mean."""
    stats = rows.select(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).head()
    scaled = []
    for c in columns:
        mean, deviation = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        usable = deviation > 1e-9 * abs(mean)
        scaled.append(F.coalesce((F.col(c) - mean) / deviation, F.lit(0.0)) if usable else F.lit(0.0))
    return F.array(*scaled)
