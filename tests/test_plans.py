"""Physical plans: no Python evaluation, pruned scans, partition-filtered history reads."""

from __future__ import annotations

import io
import contextlib

from table_checks import tables
from derivscreen.plans import history_jobs, screen


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_screen_plan_stays_in_the_jvm_and_prunes_columns(spark):
    plan = formatted_plan(screen.daily_screen(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan
    trades_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "tckr_symb" in line]
    assert trades_scans, "the trades feed is scanned"
    for line in trades_scans:
        assert "rmks" not in line and "opn_pric" not in line


def test_month_read_filters_before_parsing(spark):
    plan = formatted_plan(history_jobs.read_month_history(spark, tables("sf0.001"), "202501"))
    assert "PushedFilters" in plan and "year_month" in plan.split("PushedFilters", 1)[1].splitlines()[0]


def test_requested_dates_are_resolved_once(spark):
    plan = formatted_plan(screen.daily_screen(spark, tables("sf0.001")))
    assert "fo_trades" in plan and "screen_requests" not in plan


def test_file_names_are_read_once_per_file(spark):
    run = screen.DailyScreen(spark, screen.ScreenInputs.load(spark, tables("sf0.001")))
    plan = run.trade_files._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "fo_trades" in line]
    assert scans and not any("regexp_extract" in line for line in scans)
