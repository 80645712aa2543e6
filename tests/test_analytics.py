"""Per-symbol analytics checked against a direct pandas computation on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from derivscreen.operators import analytics
from derivscreen.plans import report_jobs
from table_checks import tables


def test_indicators_match_pandas(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    # Made-up closes and volumes for one symbol, plus a second symbol with too few days.
    closes = [100 + ((i * 7) % 11) - i * 0.3 for i in range(30)]
    underlying = spark.createDataFrame(
        [("AAA", d, c, 0.02 + i * 0.001) for i, (d, c) in enumerate(zip(days, closes))]
        + [("BBB", days[0], 50.0, 0.03)],
        "symbol string, trade_date date, close double, daily_volatility double",
    )
    activity = spark.createDataFrame(
        [("AAA", d, 1000 + 10 * i, 5000, 5) for i, d in enumerate(days)],
        "symbol string, trade_date date, futures_volume bigint, open_interest bigint, oi_change bigint",
    )
    got = analytics.technical_indicators(underlying, activity).toPandas().sort_values(["symbol", "trade_date"])
    a = got[got.symbol == "AAA"].reset_index(drop=True)
    s = pd.Series(closes)
    expected_sma20 = s.rolling(20).mean()
    for i in range(30):
        if i < 19:
            assert pd.isna(a.sma_20[i])
        else:
            assert math.isclose(a.sma_20[i], expected_sma20[i], rel_tol=1e-12)
            assert math.isclose(a.bollinger_upper[i], expected_sma20[i] + 2 * s.rolling(20).std()[i], rel_tol=1e-9)
    change = s.diff()
    gain = change.clip(lower=0).rolling(14).mean()
    loss = (-change).clip(lower=0).rolling(14).mean()
    rsi = 100 - 100 / (1 + gain / loss)
    for i in range(15, 30):
        assert math.isclose(a.rsi_14[i], rsi[i], rel_tol=1e-9)
    assert got[got.symbol == "BBB"].sma_5.isna().all()


def test_trends_and_signals_run_on_tables(spark):
    folder = tables("sf0.001")
    trends = report_jobs.volatility_trends(spark, folder).toPandas()
    assert set(trends.trend) <= {"rising", "falling", "flat", "insufficient"}
    signals = report_jobs.trading_signals(spark, folder).toPandas()
    assert set(signals.signal) <= {"enter", "weaken", "strong", "hold"}
    assert len(signals) == report_jobs.band_distribution_daily(spark, folder).toPandas().n_symbols.sum()
    indicators = report_jobs.technical_indicators(spark, folder).toPandas()
    assert indicators.groupby(["symbol", "trade_date"]).size().max() == 1


def test_indicators_accept_zero_closes_and_volumes(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    # Made-up rows: the close drops to 0 and recovers, and the future trades only on the last day.
    underlying = spark.createDataFrame(
        [("AAA", day, close, 0.02) for day, close in zip(days, [5.0, 0.0, 5.0])],
        "symbol string, trade_date date, close double, daily_volatility double",
    )
    activity = spark.createDataFrame(
        [("AAA", day, volume, 10, 0) for day, volume in zip(days, [0, 0, 30])],
        "symbol string, trade_date date, futures_volume bigint, open_interest bigint, oi_change bigint",
    )
    got = analytics.technical_indicators(underlying, activity).orderBy("trade_date").collect()
    assert [row.return_1d for row in got] == [None, None, None]
    assert [row.volume_ratio_20 for row in got] == [None, None, 3.0]
