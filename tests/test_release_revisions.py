"""Restated readings on a small made-up log."""

from __future__ import annotations

import datetime as dt

from tests.tables import reading, write_log
from tidecast.plans import ingest


def test_readings_are_dealt_over_more_tasks_as_the_log_grows(spark, tmp_path, monkeypatch):
    days = [dt.date(2025, 10, 1) + dt.timedelta(days=d) for d in range(20)]
    folder = write_log(spark, str(tmp_path), [reading("A", day, "beds__all", 1) for day in days], [reading("A", day, "beds__all", 1 + (day == days[3])) for day in days])
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 2)
    found = ingest.release_revisions(spark, folder)
    assert found.rdd.getNumPartitions() == 20
    assert [r.dt.date() for r in found.collect() if r.revised] == [days[3]] and found.count() == 20
