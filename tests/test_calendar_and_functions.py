"""Calendar resolution, date arithmetic, ban-entry parsing and score bands."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from derivscreen.functions import ban_symbol, last_weekday_of_month, next_expiry, score_band
from derivscreen.operators.calendar import resolve_feed_dates, trading_calendar
from derivscreen.operators.ranking import average_rank_percentiles, window_rank_percentiles
from derivscreen.sources.feeds import holiday_dates

D = dt.date


def test_feed_dates_roll_forward_over_closed_days(spark):
    holidays = holiday_dates(
        spark.createDataFrame([("2025-04-10",), (" 2025-04-14",), ("2025-04-18",), ("2025-13-01",)], "holiday_date string")
    )
    cal = trading_calendar(spark, holidays, "2025-04-01", "2025-04-30")
    requests = spark.createDataFrame(
        [(D(2025, 4, d),) for d in (9, 10, 11, 12, 17, 18)], "request_date date"
    )
    got = {r.request_date: (r.trade_date, r.ban_date) for r in resolve_feed_dates(requests, cal).collect()}
    assert got == {
        D(2025, 4, 9): (D(2025, 4, 9), D(2025, 4, 11)),
        D(2025, 4, 10): (D(2025, 4, 11), D(2025, 4, 15)),
        D(2025, 4, 11): (D(2025, 4, 11), D(2025, 4, 15)),
        D(2025, 4, 12): (D(2025, 4, 15), D(2025, 4, 16)),
        D(2025, 4, 17): (D(2025, 4, 17), D(2025, 4, 21)),
        D(2025, 4, 18): (D(2025, 4, 21), D(2025, 4, 22)),
    }


def test_next_open_day_crosses_year_end(spark):
    holidays = holiday_dates(spark.createDataFrame([("2025-12-31",), ("2026-01-01",)], "holiday_date string"))
    cal = trading_calendar(spark, holidays, "2025-12-29", "2025-12-31")
    got = {r.cal_date: r.next_open_day for r in cal.days().collect()}
    assert got[D(2025, 12, 30)] == D(2026, 1, 2)
    assert got[D(2025, 12, 31)] == D(2026, 1, 2)


def test_last_thursday_and_next_expiry(spark):
    df = spark.createDataFrame(
        [(D(2025, 7, 1),), (D(2024, 2, 1),), (D(2025, 4, 24),), (D(2025, 4, 25),), (D(2025, 12, 26),)], "d date"
    )
    rows = df.select("d", last_weekday_of_month("d").alias("lt"), next_expiry("d").alias("ne")).collect()
    got = {r.d: (r.lt, r.ne) for r in rows}
    assert got[D(2025, 7, 1)][0] == D(2025, 7, 31)
    assert got[D(2024, 2, 1)][0] == D(2024, 2, 29)
    assert got[D(2025, 4, 24)][1] == D(2025, 4, 24)
    assert got[D(2025, 4, 25)][1] == D(2025, 5, 29)
    assert got[D(2025, 12, 26)][1] == D(2026, 1, 29)


def test_ban_symbol_forms(spark):
    lines = ["1,AAA", "1 AAA ", "1,  AAA\r", "M&M", "", "  ", "NIL", "2,LUX-AAAH"]
    got = [r.s for r in spark.createDataFrame([(x,) for x in lines], "l string").select(ban_symbol("l").alias("s")).collect()]
    assert got == ["AAA", "AAA", "AAA", "M&M", None, None, "NIL", "LUX-AAAH"]


def test_score_bands(spark):
    scores = [19, 20, 39, 40, 59, 60, 79, 80, None]
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    got = [r.b for r in df.select(score_band("s").alias("b")).collect()]
    assert got == ["Very Low", "Low", "Low", "Moderate", "Moderate", "High", "High", "Very High", "Unknown"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sliced_ranking_equals_window_ranking(spark, seed):
    """Slicing a group's value range only splits work: ranks equal the one-window result."""
    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        for _ in range(rnd.randint(1, 300)):
            v = rnd.choice([None, rnd.randint(0, 40), rnd.random()])
            rows.append((g, None if v is None else float(v)))
    rows.append((9, 1.0))
    df = spark.createDataFrame(rows, "g int, v double")
    sliced = average_rank_percentiles(df, {"v": "p"}, "g", buckets=7, group_bound=10)
    window = window_rank_percentiles(df, {"v": "p"}, "g")
    def as_key(t):
        g, v, p = t
        return (g, v is None, v or 0.0, p or 0)

    a = sorted(((r.g, r.v, r.p) for r in sliced.collect()), key=as_key)
    b = sorted(((r.g, r.v, r.p) for r in window.collect()), key=as_key)
    assert a == b
    assert all(p is None or 1 <= p <= 100 for _, _, p in a)
    assert [p for g, _, p in a if g == 9] == [100]


def test_percentile_uses_double_arithmetic(spark):
    """Rank 5.5 of 10 gives 55.00000000000001 in doubles, hence 56."""
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 5, 5, 7, 8, 9, 10]], "g int, v double")
    got = {r.v: r.p for r in window_rank_percentiles(df, {"v": "p"}, "g").collect()}
    assert got[5.0] == 56
