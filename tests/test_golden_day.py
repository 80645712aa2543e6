"""A hand-worked screening day, built from rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from derivscreen.plans.screen import DailyScreen, ScreenInputs
from derivscreen.sources.feeds import holiday_dates

TRADES_FILE = "trades_20250411_g000.csv.zip"
VOL_FILE = "volatility_11042025_g000.csv"
BAN_FILE = "banlist_15042025_g000.csv"
LANDED = dt.datetime(2025, 4, 11, 19)

# Made-up trades lines in file order: symbol, instrument type, expiry text, volume.
TRADES = [
    ("AAA", "STF", "2025-04-24", 9000),
    ("AAA", "STF", "2025-05-29", 3000),
    ("BBB", " STF ", "2025-04-24", 5000),
    ("CCC", "STF", "2025-04-24", 5000),
    ("DDD", "STF", "2025-04-24", 20000),
    ("EEE", "STF", "2025-04-24", 12000),
    ("FFF", "STF", "2025-04-24", 2999),
    ("GGG", "STF", "2025-04-24", 8000),
    ("HHH", "STO", "2025-04-24", 7000),
    ("III", "STF", "2025-04-17", 7000),
    ("JJJ", "STF", "not-a-date", 7000),
    ("KKK", "STF", "2025-04-24", 7000),
]
# Made-up volatility lines; the day's mean over non-null values is 0.034.
VOLATILITY = [
    ("AAA", 0.04), ("BBB", 0.035), ("CCC", 0.05), ("DDD", 0.06), ("EEE", 0.045), ("FFF", 0.04),
    ("GGG", 0.01), ("HHH", 0.04), ("III", 0.04), ("JJJ", 0.04), ("XXX", 0.005), ("YYY", 0.003),
    ("ZZZ", None),
]
BAN_LINES = ["Securities in ban period for trade date 15-APR-2025:", "1,EEE", "2,DDD"]
HOLIDAYS = ["2025-04-10", "2025-04-14", "2025-04-18"]


def inputs(spark) -> ScreenInputs:
    trades = spark.createDataFrame(
        [(TRADES_FILE, i + 1, LANDED, t, s, x, v) for i, (s, t, x, v) in enumerate(TRADES)],
        "src_file string, line_no int, landed_at timestamp, fin_instrm_tp string, tckr_symb string, "
        "xpry_dt string, ttl_tradg_vol bigint",
    )
    vol = spark.createDataFrame(
        [(VOL_FILE, i + 1, LANDED, s, v) for i, (s, v) in enumerate(VOLATILITY)],
        "src_file string, line_no int, landed_at timestamp, symbol string, applicable_daily_vol double",
    )
    bans = spark.createDataFrame(
        [(BAN_FILE, i + 1, LANDED, line) for i, line in enumerate(BAN_LINES)],
        "src_file string, line_no int, landed_at timestamp, line string",
    )
    holidays = holiday_dates(spark.createDataFrame([(h,) for h in HOLIDAYS], "holiday_date string"))
    requests = spark.createDataFrame(
        [(1, dt.date(2025, 4, 10), dt.datetime(2025, 4, 25, 20), dt.date(2025, 4, 25))],
        "request_id bigint, request_date date, requested_at timestamp, run_date date",
    )
    return ScreenInputs(trades, vol, bans, holidays, requests)


EXPECTED = {
    1: {
        "AAA": (3000, 0.04, 20, 50, 35, "Low"),
        "BBB": (5000, 0.035, 50, 20, 35, "Low"),
        "CCC": (5000, 0.05, 50, 100, 75, "High"),
        "EEE": (12000, 0.045, 100, 80, 90, "Very High"),
    },
    0: {
        "AAA": (3000, 0.04, 25, 63, 44, "Moderate"),
        "BBB": (5000, 0.035, 63, 25, 44, "Moderate"),
        "CCC": (5000, 0.05, 63, 100, 82, "Very High"),
    },
}


@pytest.mark.parametrize("skip_rows", [1, 0])
def test_golden_day(spark, skip_rows):
    run = DailyScreen(spark, inputs(spark), skip_rows=skip_rows)
    got = {
        r.symbol: (
            r.trade_volume, r.daily_volatility, r.percentile_volume, r.percentile_volatility,
            r.average_percentile, r.average_percentile_desc,
        )
        for r in run.result.collect()
    }
    assert got == EXPECTED[skip_rows]
    for r in run.result.collect():
        assert r.request_date == dt.date(2025, 4, 10)
        assert r.processed_timestamp == dt.date(2025, 4, 25)
        assert r.expiry_date == dt.date(2025, 5, 29)
    gate = run.gate.collect()[0]
    assert (gate.trade_date, gate.ban_date, gate.status) == (dt.date(2025, 4, 11), dt.date(2025, 4, 15), "ready")
    assert run.scored.count() == (5 if skip_rows == 1 else 4)


def test_golden_day_expiry_from_request(spark):
    run = DailyScreen(spark, inputs(spark), expiry_from="request_date")
    assert {r.expiry_date for r in run.result.collect()} == {dt.date(2025, 4, 24)}
