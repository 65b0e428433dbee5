"""Jobs that keep state: a stop and a replay, tables stored as folders, and files that arrive later."""

from __future__ import annotations

import datetime as dt

import pytest

from tidecast.plans import evaluation
from tidecast.operators import daily
from tidecast.plans.common import load_log
from tidecast.streaming import noon_rollup

COLUMNS = ("series_id", "dt", "metric_name", "value", "coverage", "coverage_label", "variable_type")


def write_release(spark, path: str, first: dt.date, days: int, value: float) -> None:
    """Made-up readings of two series, three a day, stored as a folder of two part files."""
    rows = [
        (s, f"{first + dt.timedelta(days=d)} {hour}:00:00", "beds", str(value + d + int(hour)), "all", "system", "feature")
        for s in ("A", "B") for d in range(days) for hour in ("03", "09", "15")
    ]
    rows += [("A", f"{first + dt.timedelta(days=d)}", "occupancy", "1.5", "all", "system", "outcome") for d in range(days)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).repartition(2).write.parquet(path)


def as_set(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def medians(spark, folder: str) -> set[tuple]:
    return as_set(daily.daily_sensor_values(load_log(spark, folder)).select("series_id", "sensor", "date", "value"))


def test_stream_reads_folders_and_continues_with_new_files(spark, tmp_path):
    folder = str(tmp_path)
    write_release(spark, f"{folder}/observations.parquet", dt.date(2025, 9, 1), 8, 10)
    first = as_set(noon_rollup.stream_noon_day_rollup(spark, folder))
    assert {r[0] for r in first} == {"A", "B"} and len(first) == 18
    write_release(spark, f"{folder}/late_observations.parquet", dt.date(2025, 9, 6), 8, 20)
    assert as_set(noon_rollup.stream_noon_day_rollup(spark, folder)) == medians(spark, folder)
    assert as_set(noon_rollup.stream_noon_day_rollup(spark, folder)) == medians(spark, folder)


def test_stream_flags_days_past_the_lateness_bound(spark, tmp_path):
    folder, root = f"{tmp_path}/in", f"{tmp_path}/state"
    write_release(spark, f"{folder}/observations.parquet", dt.date(2025, 9, 1), 4, 10)
    assert not noon_rollup.run_noon_rollup(spark, folder, root).where("closed").count()
    write_release(spark, f"{folder}/late_observations.parquet", dt.date(2025, 10, 17), 2, 20)
    table = noon_rollup.run_noon_rollup(spark, folder, root)
    # The newest noon day is 19 October; 45 days before it is 4 September.
    assert {r[0] for r in table.where("closed").select("date").collect()} == {dt.date(2025, 9, d) for d in (1, 2, 3)}
    assert as_set(table.select("series_id", "sensor", "date", "value")) == medians(spark, folder)


def test_many_batches_update_the_daily_table_once(spark, tmp_path, monkeypatch):
    folder, root = f"{tmp_path}/in", f"{tmp_path}/state"
    write_release(spark, f"{folder}/observations.parquet", dt.date(2025, 9, 1), 4, 10)
    write_release(spark, f"{folder}/late_observations.parquet", dt.date(2025, 9, 3), 4, 20)
    stream, spread, updates = noon_rollup.raw_log_stream, noon_rollup.spread_groups, []
    monkeypatch.setattr(noon_rollup, "raw_log_stream", lambda *args: stream(*args, files_per_batch=1))
    monkeypatch.setattr(noon_rollup, "spread_groups", lambda *args: updates.append(args) or spread(*args))
    table = noon_rollup.run_noon_rollup(spark, folder, root)
    assert spark.read.parquet(f"{root}/readings").select("batch").distinct().count() == 4 and len(updates) == 1
    assert as_set(table.select("series_id", "sensor", "date", "value")) == medians(spark, folder)


def test_a_second_merge_starts_from_the_table_of_the_first(spark, tmp_path):
    """Made-up runs: the first file's newer run survives a later file that holds an older one."""
    def write(day: int, yhat: float, h: int) -> None:
        rows = [("A", "m", dt.date(2026, 1, 1), h, yhat, dt.datetime(2026, 1, day))]
        kinds = "series_id string, model string, anchor date, h int, yhat double, fitted_at timestamp_ntz"
        spark.createDataFrame(rows, kinds).write.mode("overwrite").parquet(f"{tmp_path}/model_forecasts.parquet")

    found = []
    for day, yhat, h in ((5, 1.0, 1), (3, 2.0, 1), (4, 3.0, 2)):
        write(day, yhat, h)
        found = {(r["h"], r["yhat"]) for r in evaluation.merge_forecast_runs(spark, str(tmp_path)).collect()}
    assert found == {(1, 1.0), (2, 3.0)}
