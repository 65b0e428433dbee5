"""Daily sensor values on a small made-up log."""

from __future__ import annotations

import datetime as dt

from tests.tables import outcome, reading, write_log
from tidecast.operators import daily
from tidecast.plans import anchoring
from tidecast.plans.common import load_log


def test_sensor_readings_are_dealt_over_more_tasks_as_the_log_grows(spark, tmp_path, monkeypatch):
    days = [dt.date(2025, 10, 1) + dt.timedelta(days=d) for d in range(60)]
    sensor = anchoring.SELECTED_SENSORS[0]
    rows = [reading("A", day, sensor, number) for number, day in enumerate(days)] + [outcome("A", day, 1) for day in days]
    folder = write_log(spark, str(tmp_path), rows)
    asked, run = [], anchoring.daily_sensor_values
    monkeypatch.setattr(anchoring, "daily_sensor_values", lambda *a, **k: asked.append(run(*a, **k)) or asked[-1])
    monkeypatch.setattr(daily, "READINGS_PER_TASK", 1)
    anchoring.feature_table(load_log(spark, folder), anchoring.CALENDAR_FEATURES, fill=False)
    assert asked[0].rdd.getNumPartitions() == 120
    assert {r.date: r.value for r in asked[0].collect()} == {day: float(number) for number, day in enumerate(days)}
