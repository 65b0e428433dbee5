"""Forecasting all series with one model, also those without a history of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidecast.config import DEFAULT_CALENDAR, INFORMED_FEATURES
from tidecast.operators import lookups, pooled
from tidecast.operators.daily import daily_outcome
from tidecast.operators.features import fill_features
from tidecast.plans.anchoring import anchor_sets, feature_table
from tidecast.plans.common import load_model_log
from tidecast.session import fresh_work_path
from tidecast.sources.stage import materialize

CAL = DEFAULT_CALENDAR


def pooled_forecast(spark: SparkSession, folder: str, out: str | None = None, n_folds: int = 10) -> DataFrame:
    """One elastic net per horizon, fitted on the training anchors of all series, forecasts every series.

    All rows of one date share a fold.  A missing predictor takes its latest earlier value, or else the mean over all
    series.  The coefficients and penalties are written to ``models`` in the new folder ``out``.
    """
    target = out or fresh_work_path(spark, "pooled_forecast")
    log = load_model_log(spark, folder)
    columns = INFORMED_FEATURES.columns()
    features = fill_features(feature_table(log, INFORMED_FEATURES, fill=False), columns[5:], None)
    features = materialize(features, f"{target}/features")
    training = features.filter("batch = 'training'")
    x = pooled.standardiser(training, columns)
    outcomes = lookups.training_targets(anchor_sets(log)[0], daily_outcome(log), CAL)
    y = F.array(*[f"target_day_{h}" for h in range(1, CAL.horizon + 1)])
    rows = training.join(outcomes, ["series_id", "anchor"]).select("series_id", x.alias("x"), y.alias("y"), F.pmod(F.xxhash64("anchor"), F.lit(n_folds)).cast("int").alias("fold"))
    rows = materialize(rows, f"{target}/rows")
    models = materialize(pooled.fit_pooled(rows, n_folds), f"{target}/models")
    own = rows.select("series_id", F.posexplode("y").alias("position", "y")).groupBy("series_id", (F.col("position") + 1).alias("h")).agg(F.count("y").alias("n_own"))
    asked = features.filter((F.col("batch") == "assessment")).select("series_id", "anchor", x.alias("x"))
    horizons = spark.range(1, CAL.horizon + 1).select(F.col("id").cast("int").alias("h"))
    made = horizons.join(models, "h", "left")  # ten rows
    sum_of = F.aggregate(F.zip_with("x", "coefficients", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    yhat = F.greatest(F.coalesce(F.col("intercept") + sum_of, F.lit(0.0)), F.lit(0.0))
    cells = asked.crossJoin(F.broadcast(made)).withColumn("yhat", yhat).join(own, ["series_id", "h"], "left")
    return cells.select("series_id", "anchor", "h", "yhat", F.coalesce("n_own", F.lit(0)).alias("n_own"), F.coalesce("n_all", F.lit(0)).alias("n_all"))
