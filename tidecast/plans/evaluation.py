"""Scoring, combining and comparing stored forecasts against actual outcomes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidecast.config import DEFAULT_CALENDAR, ELASTIC_NET, GP_CALENDAR, GP_INFORMED, BlendParams
from tidecast.operators import ensemble, lookups, scoring
from tidecast.operators.anchors import sample_anchors
from tidecast.operators.daily import daily_outcome
from tidecast.operators.anchors import assessment_anchors
from tidecast.operators.forecasts import in_anchor_range, latest_runs, with_actuals
from tidecast.plans.common import load_log, with_log
from tidecast.session import work_path
from tidecast.sources.forecast_store import upsert_runs
from tidecast.sources.tables import read_forecasts

CAL = DEFAULT_CALENDAR


def _paired(spark: SparkSession, folder: str):
    y = daily_outcome(load_log(spark, folder))
    latest = latest_runs(read_forecasts(spark, folder))
    return with_actuals(latest, y), y


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Band MSE per series and model of the latest runs against actual outcomes."""
    paired, _ = _paired(spark, folder)
    return scoring.score_forecasts(paired)


def mse_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """MSE per series, model and horizon over the assessment anchors."""
    paired, _ = _paired(spark, folder)
    ranged = in_anchor_range(paired, CAL.first_assessment_anchor, CAL.last_assessment_anchor)
    return scoring.mse_valid_only(ranged, ["series_id", "model", "h"])


def mse_by_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """MSE over the horizons of each anchor, per series and model."""
    paired, _ = _paired(spark, folder)
    return scoring.mse_valid_only(paired, ["series_id", "model", "anchor"])


def weekly_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly MSE per series and model with its percent rank and a hard-week flag."""
    paired, _ = _paired(spark, folder)
    return scoring.weekly_difficulty(paired)


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Valid (actual, yhat) pairs by horizon and band, with a shared range per band."""
    paired, _ = _paired(spark, folder)
    valid = scoring.with_band(paired.filter(F.col("yhat").isNotNull() & F.col("actual").isNotNull()))
    w = Window.partitionBy("series_id", "model", "band")
    return valid.select(
        "series_id",
        "model",
        "anchor",
        "h",
        "band",
        "actual",
        "yhat",
        F.min(F.least("actual", "yhat")).over(w).alias("lo"),
        F.max(F.greatest("actual", "yhat")).over(w).alias("hi"),
    )


def sample_trajectories(spark: SparkSession, folder: str, n: int = 15, seed: int = 42) -> DataFrame:
    """Up to ``n`` seeded anchors per series and model with actual and predicted paths."""
    paired, y = _paired(spark, folder)
    chosen = sample_anchors(paired.select("series_id", "model", "anchor"), n, seed, keys=("series_id", "model"))
    cells = chosen.select("series_id", "model", "anchor", F.explode(F.sequence(F.lit(1), F.lit(CAL.horizon))).alias("h"))
    with_yhat = cells.join(paired.select("series_id", "model", "anchor", "h", "yhat"), ["series_id", "model", "anchor", "h"], "left")
    return lookups.lookup_outcome(with_yhat.withColumn("target_date", F.date_add("anchor", F.col("h"))), y, out="actual").select(
        "series_id", "model", "anchor", "h", "yhat", "actual"
    )


def merge_forecast_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored runs of a folder into its current-forecast table, which holds the latest run of every cell.

    The table stays below the shared work folder: the next merge starts from it.
    """
    store = work_path(spark, "current_forecasts", hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16])
    return upsert_runs(spark, read_forecasts(spark, folder), store)


def inverse_mse_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and band, gp_calendar and gp_informed weights from their MSE on the last 30 anchors."""
    paired, _ = _paired(spark, folder)
    return ensemble.inverse_mse_weights(paired, GP_CALENDAR, GP_INFORMED, CAL.first_assessment_anchor, 30)


def weighted_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The two Gaussian-process forecasts combined with the per-band inverse-MSE weights."""
    paired, _ = _paired(spark, folder)
    weights = ensemble.inverse_mse_weights(paired, GP_CALENDAR, GP_INFORMED, CAL.first_assessment_anchor, 30)
    return ensemble.weighted_ensemble(paired, weights, GP_CALENDAR, GP_INFORMED)


def _blend_cells(spark: SparkSession, folder: str, model: str):
    y = daily_outcome(load_log(spark, folder))
    latest = latest_runs(read_forecasts(spark, folder)).filter(F.col("model") == model)
    cells = latest.withColumn("source_date", lookups.naive_source_date(F.col("anchor"), F.col("h"), BlendParams()))
    return lookups.lookup_outcome(cells, y, date_col="source_date", out="naive"), y


def persistence_blend(spark: SparkSession, folder: str, model: str = GP_INFORMED, weight: float = 0.25) -> DataFrame:
    """A stored model blended with the seasonal-naive forecast at ``weight``, then clamped at zero."""
    cells, _ = _blend_cells(spark, folder, model)
    return ensemble.persistence_blend(cells, weight).select("series_id", "anchor", "h", "blended", "final")


def postprocess_counts(spark: SparkSession, folder: str, model: str = GP_INFORMED, weight: float = 0.25) -> DataFrame:
    """Per series, cells without a naive value, clamped cells and NULL results of the blend."""
    cells, _ = _blend_cells(spark, folder, model)
    return ensemble.postprocess_counts(ensemble.persistence_blend(cells, weight))


def blend_weight_sweep(spark: SparkSession, folder: str, model: str = GP_INFORMED) -> DataFrame:
    """MSE of the blended forecast for each weight 0, 0.05, .., 0.5; ``best`` marks the least."""
    cells, y = _blend_cells(spark, folder, model)
    grid = F.explode(F.array(*[F.lit(i / 20) for i in range(11)])).alias("weight")
    swept = cells.select("*", grid)
    w = F.col("weight")
    mix = F.when(F.col("naive").isNotNull(), (1 - w) * F.col("yhat") + w * F.col("naive")).otherwise(F.col("yhat"))
    blended = swept.withColumn("final", F.when(mix < 0, F.lit(0.0)).otherwise(mix))
    paired = lookups.lookup_outcome(blended.withColumn("target_date", F.date_add("anchor", F.col("h"))), y, out="actual")
    per_w = scoring.mse_valid_only(paired, ["series_id", "weight"], yhat="final")
    order = Window.partitionBy("series_id").orderBy("mse", "weight")
    return per_w.withColumn("best", F.row_number().over(order) == 1).select("series_id", "weight", "mse", "n", "best")


def stored_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Assessment forecasts of every stored model and of the equal mix: ``candidate, series_id, anchor, h, yhat``."""
    latest = in_anchor_range(latest_runs(read_forecasts(spark, folder)), CAL.first_assessment_anchor, CAL.last_assessment_anchor)
    stored = latest.select(F.col("model").alias("candidate"), "series_id", "anchor", "h", "yhat")
    halves = latest.select("series_id").distinct().select(
        "series_id", F.explode(F.array(F.lit("1_5"), F.lit("6_10"))).alias("band")
    ).select("series_id", "band", F.explode(F.array(F.lit(GP_CALENDAR), F.lit(GP_INFORMED))).alias("model"), F.lit(0.5).alias("weight"))
    mix = ensemble.weighted_ensemble(latest, halves, GP_CALENDAR, GP_INFORMED)
    return stored.unionByName(mix.select(F.lit("equal_mix").alias("candidate"), "series_id", "anchor", "h", "yhat"))


def baseline_candidates(series: DataFrame, y: DataFrame) -> DataFrame:
    """Assessment forecasts of the three baselines for the given series, in the same columns."""
    anchors = assessment_anchors(series, CAL)
    makers = {"seasonal_naive": lookups.seasonal_naive, "last_value": lookups.baseline_last, "train_mean": lookups.baseline_mean}
    made = [make(anchors, y, CAL).select(F.lit(name).alias("candidate"), "series_id", "anchor", "h", "yhat") for name, make in makers.items()]
    return made[0].unionByName(made[1]).unionByName(made[2])


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Band MSE of every stored model, their equal mix and three baselines over the assessment anchors."""
    y = daily_outcome(load_log(spark, folder))
    series = read_forecasts(spark, folder).select("series_id").union(y.select("series_id")).distinct()
    everything = stored_candidates(spark, folder).unionByName(baseline_candidates(series, y))
    paired = lookups.lookup_outcome(everything.withColumn("target_date", F.date_add("anchor", F.col("h"))), y, out="actual")
    table = scoring.band_mse_wide(paired, ["series_id", "candidate"])
    rank = F.dense_rank().over(Window.partitionBy("series_id").orderBy(F.col("mse_6_10").asc_nulls_last()))
    return table.withColumn("rank_6_10", rank.cast("int"))


def holdout_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Best stored model per series by band MSE on the held-out anchors 2025-10-01..2026-03-21."""
    paired, _ = _paired(spark, folder)
    models = paired.select("series_id", "model").distinct()
    held = in_anchor_range(paired, CAL.assessment_start, CAL.last_assessment_anchor)
    table = models.join(scoring.band_mse_wide(held, ["series_id", "model"]), ["series_id", "model"], "left")
    order = Window.partitionBy("series_id").orderBy(F.col("mse_6_10").asc_nulls_last(), "model")
    return table.withColumn("best", (F.row_number().over(order) == 1) & F.col("mse_6_10").isNotNull()).select(
        "series_id", "model", "mse_1_5", "mse_6_10", "best"
    )


def _two_model_cells(spark: SparkSession, folder: str, model_a: str, model_b: str) -> DataFrame:
    paired, _ = _paired(spark, folder)
    two = paired.filter(F.col("model").isin(model_a, model_b))
    return two.groupBy("series_id", "anchor", "h").agg(
        F.max(F.when(F.col("model") == model_a, F.col("yhat"))).alias("ya"),
        F.max(F.when(F.col("model") == model_b, F.col("yhat"))).alias("yb"),
        F.max("actual").alias("actual"),
    ).filter(F.col("ya").isNotNull() & F.col("yb").isNotNull() & F.col("actual").isNotNull())


def error_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Dispersion ratios of both GP models' forecasts and the correlation of their errors, per horizon."""
    cells = _two_model_cells(spark, folder, GP_CALENDAR, GP_INFORMED)
    ea = F.col("ya") - F.col("actual")
    eb = F.col("yb") - F.col("actual")
    agg = cells.groupBy("series_id", "h").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("ya").alias("sa"),
        F.stddev_samp("yb").alias("sb"),
        F.stddev_samp("actual").alias("sy"),
        F.covar_samp(ea, eb).alias("cab"),
        F.stddev_samp(ea).alias("sea"),
        F.stddev_samp(eb).alias("seb"),
    )
    enough = F.col("n") >= 3

    def ratio(num, den):
        return F.when(enough & (F.col(den) > 0) & (F.col(num) > 0), F.col(num) / F.col(den))

    corr = F.when(enough & (F.col("sea") > 0) & (F.col("seb") > 0), F.col("cab") / (F.col("sea") * F.col("seb")))
    return agg.select(
        "series_id", "h", "n", ratio("sa", "sy").alias("ratio_a"), ratio("sb", "sy").alias("ratio_b"), corr.alias("err_corr")
    )


def loss_differences(spark: SparkSession, folder: str, model_a: str, model_b: str) -> DataFrame:
    """d = (yhat_a - y)^2 - (yhat_b - y)^2 per series, anchor and h where all three exist."""
    cells = _two_model_cells(spark, folder, model_a, model_b)
    d = (F.col("ya") - F.col("actual")) ** 2 - (F.col("yb") - F.col("actual")) ** 2
    return cells.select("series_id", "anchor", "h", d.alias("d"))


def diebold_mariano(
    spark: SparkSession, folder: str, model_a: str = GP_INFORMED, model_b: str = ELASTIC_NET
) -> DataFrame:
    """Diebold-Mariano statistic of squared-error loss differences per series and horizon.

    Autocovariances up to lag h - 1 use consecutive valid anchors, computed
    with window lags in one sort per (series, h).
    """
    d = loss_differences(spark, folder, model_a, model_b)
    w_all = Window.partitionBy("series_id", "h")
    w = w_all.orderBy("anchor")
    centred = d.withColumn("dc", F.col("d") - F.avg("d").over(w_all))
    max_lag = CAL.horizon - 1
    prods = [F.col("dc") * F.lag("dc", j).over(w) for j in range(1, max_lag + 1)]
    rows = centred.select("series_id", "h", "d", "dc", *[p.alias(f"p{j}") for j, p in enumerate(prods, start=1)])
    sums = [F.sum(F.when(F.col("h") - 1 >= j, F.col(f"p{j}"))).alias(f"g{j}") for j in range(1, max_lag + 1)]
    agg = rows.groupBy("series_id", "h").agg(
        F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_diff"), F.sum(F.col("dc") * F.col("dc")).alias("g0"), *sums
    )
    T = F.col("n")
    var = F.col("g0") / T
    for j in range(1, max_lag + 1):
        var = var + 2 * F.coalesce(F.col(f"g{j}"), F.lit(0.0)) / T
    dm = F.when((T >= 2) & (var > 0), F.col("mean_diff") / F.sqrt(var / T))
    return agg.select("series_id", "h", "mean_diff", dm.alias("dm"), "n")


def bootstrap_interval(
    spark: SparkSession,
    folder: str,
    model_a: str = GP_INFORMED,
    model_b: str = ELASTIC_NET,
    replicates: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Block-bootstrap 95% interval of the mean loss difference, resampling whole weeks.

    Weekly means are computed in Spark; each series' weeks (a few dozen rows)
    are resampled in one pandas task per series.
    """
    from tidecast.operators.resampling import weekly_bootstrap
    from tidecast.functions.timefns import week_start

    d = loss_differences(spark, folder, model_a, model_b)
    weekly = d.withColumn("week", week_start(F.col("anchor"))).groupBy("series_id", "week").agg(F.avg("d").alias("wmean"))
    return weekly_bootstrap(weekly, replicates, seed)


_MODEL_CELLS_SQL = """
, cells2 AS (
    SELECT series_id, anchor, h,
           max(yhat) FILTER (WHERE model = 'gp_calendar') AS ya,
           max(yhat) FILTER (WHERE model = 'gp_informed') AS yb,
           max(actual) AS actual
    FROM paired WHERE model IN ('gp_calendar', 'gp_informed') GROUP BY ALL
    HAVING ya IS NOT NULL AND yb IS NOT NULL AND max(actual) IS NOT NULL
)
"""

SCORE_FORECASTS_SQL = with_log(
    """
SELECT series_id, model, CASE WHEN h <= 5 THEN '1_5' ELSE '6_10' END AS band,
       avg((yhat - actual) ^ 2) FILTER (WHERE yhat IS NOT NULL AND actual IS NOT NULL) AS mse,
       count(*) FILTER (WHERE yhat IS NOT NULL AND actual IS NOT NULL) AS n_pairs,
       count(*) FILTER (WHERE yhat IS NULL OR actual IS NULL) AS n_missing
FROM paired GROUP BY ALL
"""
)

MSE_BY_HORIZON_SQL = with_log(
    """
SELECT series_id, model, h, avg((yhat - actual) ^ 2) AS mse, count(*) AS n
FROM paired WHERE yhat IS NOT NULL AND actual IS NOT NULL
  AND anchor BETWEEN DATE '2025-09-30' AND DATE '2026-03-21'
GROUP BY ALL
"""
)

MSE_BY_ANCHOR_SQL = with_log(
    """
SELECT series_id, model, anchor, avg((yhat - actual) ^ 2) AS mse, count(*) AS n
FROM paired WHERE yhat IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
"""
)

WEEKLY_DIFFICULTY_SQL = with_log(
    """
, wk AS (
    SELECT series_id, model, CAST(date_trunc('week', anchor) AS DATE) AS week,
           avg((yhat - actual) ^ 2) AS mse, count(*) AS n
    FROM paired WHERE yhat IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
)
SELECT *, percent_rank() OVER (PARTITION BY series_id, model ORDER BY mse) AS pct,
       percent_rank() OVER (PARTITION BY series_id, model ORDER BY mse) >= 0.9 AS hard
FROM wk
"""
)

ACTUAL_VS_PREDICTED_SQL = with_log(
    """
, v AS (
    SELECT series_id, model, anchor, h, CASE WHEN h <= 5 THEN '1_5' ELSE '6_10' END AS band, actual, yhat
    FROM paired WHERE yhat IS NOT NULL AND actual IS NOT NULL
)
SELECT *, min(least(actual, yhat)) OVER (PARTITION BY series_id, model, band) AS lo,
          max(greatest(actual, yhat)) OVER (PARTITION BY series_id, model, band) AS hi
FROM v
"""
)

INVERSE_MSE_WEIGHTS_SQL = with_log(
    """
, two AS (SELECT * FROM paired WHERE model IN ('gp_calendar', 'gp_informed')),
tune AS (
    SELECT series_id, anchor FROM (
        SELECT series_id, anchor, row_number() OVER (PARTITION BY series_id ORDER BY anchor DESC) AS r
        FROM two WHERE anchor < DATE '2025-09-30'
        GROUP BY series_id, anchor HAVING count(DISTINCT model) = 2
    ) WHERE r <= 30
),
m AS (
    SELECT t.series_id, CASE WHEN h <= 5 THEN '1_5' ELSE '6_10' END AS band,
           avg((yhat - actual) ^ 2) FILTER (WHERE model = 'gp_calendar' AND yhat IS NOT NULL AND actual IS NOT NULL) AS ma,
           avg((yhat - actual) ^ 2) FILTER (WHERE model = 'gp_informed' AND yhat IS NOT NULL AND actual IS NOT NULL) AS mb
    FROM two t SEMI JOIN tune u ON u.series_id = t.series_id AND u.anchor = t.anchor
    GROUP BY ALL
),
b AS (SELECT DISTINCT series_id, band FROM two, (VALUES ('1_5'), ('6_10')) bb(band)),
w AS (
    SELECT b.series_id, b.band,
           coalesce(CASE WHEN m.ma + m.mb > 0 THEN m.mb / (m.ma + m.mb) ELSE 0.5 END, 0.5) AS wa
    FROM b LEFT JOIN m ON m.series_id = b.series_id AND m.band = b.band
)
SELECT series_id, band, 'gp_calendar' AS model, wa AS weight FROM w
UNION ALL
SELECT series_id, band, 'gp_informed' AS model, 1 - wa AS weight FROM w
"""
)

_BLEND_SQL = """
, bcells AS (
    SELECT f.series_id, f.anchor, f.h, f.yhat,
           CAST(f.anchor + f.h - (CASE WHEN f.h <= 3 THEN 7 ELSE 14 END) AS DATE) AS source_date,
           CAST(f.anchor + f.h AS DATE) AS target_date
    FROM latest f WHERE f.model = 'gp_informed'
),
bnaive AS (
    SELECT c.*, y.y AS naive FROM bcells c
    LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = c.source_date
),
blend AS (
    SELECT *, CASE WHEN naive IS NOT NULL THEN 0.75 * yhat + 0.25 * naive ELSE yhat END AS blended FROM bnaive
),
blend2 AS (SELECT *, CASE WHEN blended < 0 THEN 0.0 ELSE blended END AS final FROM blend)
"""

PERSISTENCE_BLEND_SQL = with_log(_BLEND_SQL + "SELECT series_id, anchor, h, blended, final FROM blend2")

POSTPROCESS_COUNTS_SQL = with_log(
    _BLEND_SQL
    + """
SELECT series_id, count(*) AS n_cells,
       count(*) FILTER (WHERE yhat IS NOT NULL AND naive IS NULL) AS n_no_naive,
       count(*) FILTER (WHERE blended < 0) AS n_clamped,
       count(*) FILTER (WHERE final IS NULL) AS n_null
FROM blend2 GROUP BY ALL
"""
)

BLEND_WEIGHT_SWEEP_SQL = with_log(
    _BLEND_SQL
    + """
, grid AS (SELECT range / 20 AS weight FROM range(0, 11)),
swept AS (
    SELECT b.series_id, g.weight, b.target_date,
           CASE WHEN b.naive IS NOT NULL THEN (1 - g.weight) * b.yhat + g.weight * b.naive ELSE b.yhat END AS mix
    FROM bnaive b CROSS JOIN grid g
),
sp AS (
    SELECT s.series_id, s.weight, CASE WHEN s.mix < 0 THEN 0.0 ELSE s.mix END AS final, y.y AS actual
    FROM swept s LEFT JOIN y_daily y ON y.series_id = s.series_id AND y.date = s.target_date
),
agg AS (
    SELECT series_id, weight, avg((final - actual) ^ 2) AS mse, count(*) AS n
    FROM sp WHERE final IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY mse, weight) = 1 AS best FROM agg
"""
)

HOLDOUT_SELECTION_SQL = with_log(
    """
, models AS (SELECT DISTINCT series_id, model FROM paired),
held AS (
    SELECT series_id, model,
           avg((yhat - actual) ^ 2) FILTER (WHERE h <= 5 AND yhat IS NOT NULL AND actual IS NOT NULL) AS mse_1_5,
           avg((yhat - actual) ^ 2) FILTER (WHERE h > 5 AND yhat IS NOT NULL AND actual IS NOT NULL) AS mse_6_10
    FROM paired WHERE anchor BETWEEN DATE '2025-10-01' AND DATE '2026-03-21' GROUP BY ALL
),
t AS (SELECT m.series_id, m.model, h.mse_1_5, h.mse_6_10 FROM models m LEFT JOIN held h USING (series_id, model))
SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY mse_6_10 ASC NULLS LAST, model) = 1)
          AND mse_6_10 IS NOT NULL AS best
FROM t
"""
)

ERROR_DIAGNOSTICS_SQL = with_log(
    _MODEL_CELLS_SQL
    + """
, g AS (
    SELECT series_id, h, count(*) AS n, stddev_samp(ya) AS sa, stddev_samp(yb) AS sb, stddev_samp(actual) AS sy,
           covar_samp(ya - actual, yb - actual) AS cab, stddev_samp(ya - actual) AS sea, stddev_samp(yb - actual) AS seb
    FROM cells2 GROUP BY ALL
)
SELECT series_id, h, n,
       CASE WHEN n >= 3 AND sy > 0 AND sa > 0 THEN sa / sy END AS ratio_a,
       CASE WHEN n >= 3 AND sy > 0 AND sb > 0 THEN sb / sy END AS ratio_b,
       CASE WHEN n >= 3 AND sea > 0 AND seb > 0 THEN cab / (sea * seb) END AS err_corr
FROM g
"""
)

MODEL_LEADERBOARD_SQL = with_log(
    """
, lr AS (SELECT * FROM latest WHERE anchor BETWEEN DATE '2025-09-30' AND DATE '2026-03-21'),
fs AS (SELECT series_id FROM latest UNION SELECT series_id FROM outcome_series),
fa AS (
    SELECT s.series_id, CAST(d.generate_series AS DATE) AS anchor
    FROM fs s, generate_series(TIMESTAMP '2025-09-30', TIMESTAMP '2026-03-21', INTERVAL 1 DAY) d
),
cellz AS (SELECT a.series_id, a.anchor, hz.h FROM fa a CROSS JOIN horizons hz),
tm AS (SELECT series_id, avg(y) AS c FROM y_daily WHERE date < DATE '2025-09-30' GROUP BY ALL),
cand AS (
    SELECT model AS candidate, series_id, anchor, h, yhat FROM lr
    UNION ALL
    SELECT 'equal_mix', series_id, anchor, h,
           0.5 * max(yhat) FILTER (WHERE model = 'gp_calendar') + 0.5 * max(yhat) FILTER (WHERE model = 'gp_informed')
    FROM lr WHERE model IN ('gp_calendar', 'gp_informed') GROUP BY series_id, anchor, h
    UNION ALL
    SELECT 'seasonal_naive', c.series_id, c.anchor, c.h, y.y FROM cellz c
    LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = CAST(c.anchor + c.h - (CASE WHEN c.h <= 3 THEN 7 ELSE 14 END) AS DATE)
    UNION ALL
    SELECT 'last_value', c.series_id, c.anchor, c.h, y.y FROM cellz c
    LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = CAST(c.anchor - 4 AS DATE)
    UNION ALL
    SELECT 'train_mean', c.series_id, c.anchor, c.h, tm.c FROM cellz c LEFT JOIN tm ON tm.series_id = c.series_id
),
cp AS (
    SELECT c.*, y.y AS actual FROM cand c
    LEFT JOIN y_daily y ON y.series_id = c.series_id AND y.date = CAST(c.anchor + c.h AS DATE)
),
t AS (
    SELECT series_id, candidate,
           avg((yhat - actual) ^ 2) FILTER (WHERE h <= 5 AND yhat IS NOT NULL AND actual IS NOT NULL) AS mse_1_5,
           avg((yhat - actual) ^ 2) FILTER (WHERE h > 5 AND yhat IS NOT NULL AND actual IS NOT NULL) AS mse_6_10
    FROM cp GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY series_id ORDER BY mse_6_10 ASC NULLS LAST) AS INTEGER) AS rank_6_10 FROM t
"""
)

DIEBOLD_MARIANO_SQL = with_log(
    """
, dd AS (
    SELECT series_id, anchor, h,
           (max(yhat) FILTER (WHERE model = 'gp_informed') - max(actual)) ^ 2
           - (max(yhat) FILTER (WHERE model = 'elastic_net') - max(actual)) ^ 2 AS d
    FROM paired WHERE model IN ('gp_informed', 'elastic_net') GROUP BY ALL
),
dv AS (
    SELECT series_id, anchor, h, d, row_number() OVER (PARTITION BY series_id, h ORDER BY anchor) AS t
    FROM dd WHERE d IS NOT NULL
),
dm0 AS (SELECT series_id, h, avg(d) AS mean_diff, count(*) AS n FROM dv GROUP BY ALL),
dc AS (SELECT v.*, v.d - m.mean_diff AS c FROM dv v JOIN dm0 m USING (series_id, h)),
lagsj AS (SELECT range AS j FROM range(0, 10)),
gam AS (
    SELECT a.series_id, a.h, l.j, sum(a.c * b.c) AS s
    FROM dc a CROSS JOIN lagsj l
    JOIN dc b ON b.series_id = a.series_id AND b.h = a.h AND b.t = a.t - l.j
    WHERE l.j <= a.h - 1
    GROUP BY ALL
),
var AS (
    SELECT m.series_id, m.h, m.mean_diff, m.n,
           (coalesce(sum(g.s) FILTER (WHERE g.j = 0), 0) + 2 * coalesce(sum(g.s) FILTER (WHERE g.j > 0), 0)) / m.n AS v
    FROM dm0 m LEFT JOIN gam g ON g.series_id = m.series_id AND g.h = m.h
    GROUP BY m.series_id, m.h, m.mean_diff, m.n
)
SELECT series_id, h, mean_diff, CASE WHEN n >= 2 AND v > 0 THEN mean_diff / sqrt(v / n) END AS dm, n FROM var
"""
)
