"""Past screens against later files, and outcomes of screened symbols, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from derivscreen.plans import outcome_jobs
from derivscreen.plans.screen import ScreenInputs

MONDAY, THURSDAY = dt.date(2025, 4, 7), dt.date(2025, 4, 24)
EVENING = dt.datetime(2025, 4, 7, 19)
TRADES = "src_file string, line_no int, landed_at timestamp, tckr_symb string, fin_instrm_tp string, xpry_dt string, ttl_tradg_vol long"
VOLATILITY = "src_file string, line_no int, landed_at timestamp, symbol string, applicable_daily_vol double"


def inputs(spark, trades, volatility, bans, asked):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    return ScreenInputs(
        trades=table([(*row[:4], "STF", "2025-04-24", row[4]) for row in trades], TRADES),
        volatility=table(volatility, VOLATILITY),
        ban_lines=table(bans, "src_file string, line_no int, landed_at timestamp, line string"),
        holidays=table([], "holiday date"),
        requests=table(
            [(k, day, at, at.date()) for k, (day, at) in enumerate(asked)],
            "request_id long, request_date date, requested_at timestamp, run_date date",
        ),
    )


def test_only_files_that_landed_later_revise_a_screen(spark):
    early, late = EVENING - dt.timedelta(hours=1), EVENING + dt.timedelta(days=1)
    first, second, third = "trades_20250407_a.zip", "trades_20250407_b.zip", "trades_20250408_a.zip"
    trades = [(first, 1, early, "KEPT", 9000), (first, 2, early, "GONE", 8000), (first, 3, early, "BANNED", 7000)]
    # The restated file lists another volume and no longer GONE; a second file comes late.
    trades += [(first, 1, late, "KEPT", 4000), (first, 3, late, "BANNED", 7000), (second, 1, late, "NEW", 5000)]
    trades += [(third, 1, early, "KEPT", 9000)]
    symbols = [("KEPT", 0.5), ("GONE", 0.4), ("BANNED", 0.45), ("NEW", 0.6), ("CALM", 0.0), ("FLAT", 0.0)]
    volatility = [(f"volatility_{d}042025_a.csv", k, early, *row) for d in ("07", "08") for k, row in enumerate(symbols)]
    bans = [("banlist_08042025_a.csv", k, late, line) for k, line in enumerate(["title", "1,SKIPPED", "2,BANNED"])]
    sunday, tuesday = MONDAY - dt.timedelta(1), MONDAY + dt.timedelta(1)
    asked = [(MONDAY, EVENING - dt.timedelta(days=9)), (MONDAY, EVENING), (sunday, late), (tuesday, EVENING)]
    found = outcome_jobs.revised_screens(spark, inputs(spark, trades, volatility, bans, asked)).collect()
    # Sunday was asked for when everything had landed, and nothing that Tuesday reads came later.
    assert {(r.symbol, r.change, r.then_average, r.now_average) for r in found} == {
        ("KEPT", "rescored", 100, 50),
        ("GONE", "left", 51, None),
        ("BANNED", "left", 51, None),
        ("NEW", "entered", None, 100),
    }
    assert {(r.request_date, r.requested_at) for r in found} == {(MONDAY, EVENING)}


def test_the_last_close_before_expiry_counts(spark):
    days = [MONDAY + dt.timedelta(k) for k in (0, 1, 14, 17, 18)]  # the last but one is the expiry
    closes = spark.createDataFrame(
        [("A", day, 100.0 + k) for k, day in enumerate(days)] + [("B", days[0], 5.0), ("B", days[4], 6.0), ("C", days[2], 7.0)],
        "symbol string, close_date date, close double",
    )
    periods = spark.createDataFrame(
        [(s, MONDAY, THURSDAY) for s in "ABCD"] + [("A", THURSDAY, THURSDAY)],
        "symbol string, trade_date date, expiry_date date",
    )
    found = {(r.symbol, r.trade_date): (r.exit_date, r.exit_close) for r in outcome_jobs.last_close_within(periods, closes).collect()}
    assert found == {("A", MONDAY): (THURSDAY, 103.0), ("C", MONDAY): (days[2], 7.0)}


def test_moves_are_measured_in_open_days(spark, tmp_path):
    volatility = [("volatility_07042025_a.csv", k, EVENING, s, v, c) for k, (s, v, c) in enumerate(
        [("UP", 0.02, 100.0), ("LOST", 0.03, None), ("CALM", 0.0, 1.0), ("FLAT", 0.0, 1.0)])]
    volatility += [("volatility_17042025_a.csv", 1, EVENING, "UP", 0.02, 110.0)]
    made = inputs(spark, [("trades_20250407_a.zip", k, EVENING, s, 5000) for k, s in enumerate(["UP", "LOST"])], [], [], [(MONDAY, EVENING)])
    made.trades.write.parquet(str(tmp_path / "fo_trades.parquet"))
    spark.createDataFrame(volatility, VOLATILITY + ", underlying_close double").write.parquet(str(tmp_path / "fo_volatility.parquet"))
    made.ban_lines.write.parquet(str(tmp_path / "fo_ban_lines.parquet"))
    made.requests.write.parquet(str(tmp_path / "screen_requests.parquet"))
    holidays = spark.createDataFrame([("2025-04-10",)], "holiday_date string")
    holidays.write.parquet(str(tmp_path / "market_holidays.parquet"))
    found = {r.symbol: r for r in outcome_jobs.screen_outcomes(spark, str(tmp_path)).collect()}
    up, lost = found["UP"], found["LOST"]
    assert (up.exit_date, up.n_days, up.expiry_date) == (dt.date(2025, 4, 17), 7, THURSDAY)
    assert up.move_ratio == pytest.approx(math.log(1.1) / (0.02 * math.sqrt(7)))
    assert (lost.entry_close, lost.exit_date, lost.n_days, lost.move_ratio) == (None, None, None, None)
