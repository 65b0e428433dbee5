"""Literal edge cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.functions.parse import coerce_numeric, parse_timestamp
from tidecast.functions.timefns import calendar_encoding, noon_day
from tidecast.operators.daily import daily_sensor_values
from tidecast.operators.features import fill_forward_backward
from tidecast.operators.forecasts import latest_runs
from tidecast.operators.lookups import seasonal_naive


def test_timestamps_and_numbers(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "1"), ("2024-06-01T12:30:00+01:00", "n/a"), ("2024-02-30 10:00:00", " 1.5e1 "), ("TBC", "NaN")],
        "dt string, value string",
    )
    rows = df.select(parse_timestamp(F.col("dt")).alias("t"), coerce_numeric(F.col("value")).alias("v")).collect()
    assert rows[0]["t"] == dt.datetime(2024, 1, 1) and rows[0]["v"] == 1.0
    assert rows[1]["t"] == dt.datetime(2024, 6, 1, 11, 30) and rows[1]["v"] is None
    assert rows[2]["t"] is None and rows[2]["v"] == 15.0
    assert rows[3]["t"] is None and rows[3]["v"] is None


def test_noon_day_minute_and_second_precision(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12, 0, 0),), (dt.datetime(2024, 1, 1, 12, 0, 30),), (dt.datetime(2024, 1, 1, 12, 1, 0),)],
        "t timestamp_ntz",
    )
    out = df.select(noon_day(F.col("t"), "minute").alias("m"), noon_day(F.col("t"), "second").alias("s")).collect()
    d, d1 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert [r["m"] for r in out] == [d, d, d1]
    assert [r["s"] for r in out] == [d, d1, d1]


def test_daily_value_is_median_of_instant_means(spark):
    rows = [(8, 1.0), (8, 3.0), (9, 10.0), (10, 20.0)]
    log = spark.createDataFrame(
        [("S", dt.datetime(2024, 1, 1, h), "m", v, "all", "feature") for h, v in rows],
        "series_id string, dt timestamp_ntz, metric_name string, value double, coverage string, variable_type string",
    )
    assert daily_sensor_values(log).collect()[0]["value"] == 10.0


def test_fill_forward_then_backward_then_zero(spark):
    data = [("a", i, v) for i, v in enumerate([None, 2.0, None, 5.0, None])] + [("b", i, None) for i in range(3)]
    df = spark.createDataFrame(data, "series_id string, i int, value double")
    out = fill_forward_backward(df, ["value"], ["series_id"], "i").orderBy("series_id", "i").collect()
    assert [r["value"] for r in out] == [2.0, 2.0, 2.0, 5.0, 5.0, 0.0, 0.0, 0.0]


def test_calendar_encoding_of_a_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    r = df.select(*calendar_encoding(F.col("d"))).collect()[0]
    assert [round(x, 9) + 0.0 for x in r] == [0.0, 1.0, 0.0, 1.0, 0.8]


def test_seasonal_naive_offsets(spark):
    anchor = dt.date(2024, 3, 1)
    y = spark.createDataFrame(
        [("S", anchor + dt.timedelta(days=k), float(k)) for k in range(-20, 1)], "series_id string, date date, y double"
    )
    anchors = spark.createDataFrame([("S", anchor)], "series_id string, anchor date")
    out = {r["h"]: r["yhat"] for r in seasonal_naive(anchors, y).collect()}
    assert [out[h] for h in range(1, 11)] == [-6, -5, -4, -10, -9, -8, -7, -6, -5, -4]


def test_latest_run_wins_even_when_null(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [("S", "m", dt.date(2025, 1, 1), 1, 5.0, t1), ("S", "m", dt.date(2025, 1, 1), 1, float("nan"), t2),
         ("S", "m", dt.date(2025, 1, 1), 1, float("nan"), t2)],
        "series_id string, model string, anchor date, h int, yhat double, fitted_at timestamp_ntz",
    )
    rows = latest_runs(df).collect()
    assert len(rows) == 1 and rows[0]["yhat"] is None and rows[0]["fitted_at"] == t2
