"""A backfill over several months, on requests made up for the test."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from derivscreen.plans import refresh
from derivscreen.plans.screen import DailyScreen, ScreenInputs
from derivscreen.sources.history import MonthlyHistory
from table_checks import tables


def test_one_screen_serves_all_months_of_a_backfill(spark, tmp_path, monkeypatch):
    days = [dt.date(2025, 1, 2), dt.date(2025, 2, 3)]
    requests = spark.createDataFrame(
        [(k, day, dt.datetime(2025, 3, 1), day) for k, day in enumerate(days)],
        "request_id bigint, request_date date, requested_at timestamp, run_date date",
    )
    screens = []
    monkeypatch.setattr(refresh, "DailyScreen", lambda *args: screens.append(DailyScreen(*args)) or screens[-1])
    stores = [MonthlyHistory(spark, f"{tmp_path}/{fmt}", fmt) for fmt in ("csv", "parquet")]
    inputs = replace(ScreenInputs.load(spark, tables("sf0.001")), requests=requests)
    refresh.resume_backfill(spark, inputs, *stores, f"{tmp_path}/ledger")
    assert len(screens) == 1
    assert refresh.finished_months(spark, f"{tmp_path}/ledger") == {"202501", "202502"}
