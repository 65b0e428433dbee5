"""Scoring uploaded forecasts: from the text of checked files back to numbers, errors and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidecast.operators import submissions as sub
from tidecast.operators.scoring import band_mse_wide
from tidecast.sources.stage import materialize


def latest_files(files: DataFrame) -> DataFrame:
    """The newest upload of every file name in a submission, by time and then by the highest file id."""
    order = Window.partitionBy("submission_id", "file_name").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    return files.withColumn("_newest", F.row_number().over(order)).filter("_newest = 1").drop("_newest")


def file_rows(cells: DataFrame, file_name: str, columns: tuple[str, ...]) -> DataFrame:
    """The rows of one kind of file as numbers, columns found by their name in the header."""
    numbers = [F.max(F.when(F.col("col") == c, F.col("cell").try_cast("double"))).alias(c) for c in columns]
    return cells.filter(F.col("file_name") == file_name).groupBy("submission_id", "row_number").agg(*numbers)


def complete_submissions(forecasts: DataFrame, n_forecasts: int) -> DataFrame:
    """Submissions whose ``forecast_id`` are the numbers 1 to ``n_forecasts``, once each, in any order."""
    k = F.col("forecast_id")
    proper = (k == F.floor(k)) & k.between(1, n_forecasts)
    counts = forecasts.groupBy("submission_id").agg(
        F.count("*").alias("n"), F.count_distinct(F.when(proper, k)).alias("different")
    )
    return counts.filter((F.col("n") == n_forecasts) & (F.col("different") == n_forecasts)).select("submission_id")


def forecast_errors(forecasts: DataFrame, y: DataFrame, first_anchor, horizon: int) -> DataFrame:
    """Band errors per submission; forecast k was made k - 1 days after ``first_anchor``.  ``y`` holds ``date, y``."""
    cells = forecasts.select(
        "submission_id", "forecast_id", F.posexplode(F.array(*[f"day_{h}" for h in range(1, horizon + 1)])).alias("position", "yhat")
    ).withColumn("h", F.col("position") + 1)
    target = F.date_add(F.lit(first_anchor), (F.col("forecast_id") - 1 + F.col("h")).cast("int"))
    paired = cells.withColumn("date", target).join(y.withColumnRenamed("y", "actual"), "date", "left")
    return band_mse_wide(paired, ["submission_id"])


def ranks(scores: DataFrame, column: str, path: str) -> DataFrame:
    """``submission_id, rank``: 1 + the number of lower scores after rounding to ten decimals; none without a score.

    The scores are sorted into ranges that hold all equal ones, and each range is numbered on its own, after the number
    of scores in the ranges before it.
    """
    rounded = scores.select("submission_id", F.round(column, 10).alias("score")).filter(F.col("score").isNotNull())
    dealt = materialize(rounded.repartitionByRange("score").withColumn("part", F.spark_partition_id()), path)
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row for each range
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.rank().over(Window.partitionBy("part").orderBy("score"))
    return dealt.withColumn("own", own).join(F.broadcast(offsets), "part").select(
        "submission_id", (F.col("before") + F.col("own")).cast("bigint").alias("rank")
    )


def contest_results(files: DataFrame, y: DataFrame, first_anchor, horizon: int, work: str) -> DataFrame:
    """One row per submission: whether it counts, its errors, the errors it reported and its ranks."""
    latest = latest_files(files)
    cells = materialize(sub.cells(latest).select("submission_id", "file_name", "row_number", "col", "cell"), f"{work}/cells")
    verdict = materialize(sub.verdicts(latest), f"{work}/verdicts")
    passed = verdict.filter("pred_ok").select("submission_id")
    forecasts = file_rows(cells, sub.PRED_MATRIX, sub.PRED_COLUMNS).join(passed, "submission_id", "left_semi")
    scored = materialize(complete_submissions(forecasts, sub.EXPECTED_ROWS), f"{work}/scored")
    errors = forecast_errors(forecasts.join(scored, "submission_id", "left_semi"), y, first_anchor, horizon)
    errors = materialize(errors, f"{work}/errors")
    summaries = file_rows(cells, sub.MSE_SUMMARY, sub.MSE_COLUMNS).join(verdict.filter("mse_ok").select("submission_id"), "submission_id", "left_semi")
    reported = summaries.groupBy("submission_id").agg(F.avg("mse_1_5").alias("reported_1_5"), F.avg("mse_6_10").alias("reported_6_10"))
    out = verdict.select("submission_id").join(scored.withColumn("scored", F.lit(True)), "submission_id", "left").join(errors, "submission_id", "left")
    out = out.join(reported, "submission_id", "left").withColumn("scored", F.coalesce("scored", F.lit(False)))
    for band in ("1_5", "6_10"):
        own = ranks(errors, f"mse_{band}", f"{work}/ranks_{band}").withColumnRenamed("rank", f"rank_{band}")
        out = out.join(own, "submission_id", "left")
    return out.select("submission_id", "scored", "mse_1_5", "mse_6_10", "reported_1_5", "reported_6_10", "rank_1_5", "rank_6_10")
