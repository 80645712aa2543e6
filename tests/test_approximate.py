"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pandas as pd

from table_checks import tables
from derivscreen.plans import feed_jobs, report_jobs, screen


def test_volume_quantiles_within_one_percent_of_rank(spark):
    folder = tables("sf0.01")
    approx = report_jobs.approx_volume_quantiles_daily(spark, folder).toPandas()
    liquid = feed_jobs.liquid_monthly_futures(spark, folder).toPandas()
    assert len(approx) == liquid["trade_date"].nunique()
    for row in approx.itertuples():
        values = sorted(liquid.loc[liquid.trade_date == row.trade_date, "trade_volume"])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, "estimate must be a value of the day"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_symbols_within_five_percent(spark):
    folder = tables("sf0.01")
    approx = report_jobs.approx_distinct_symbols_daily(spark, folder).toPandas()
    lines = feed_jobs.ingest_trades_feed(spark, folder)
    assert len(approx) > 0
    raw = spark.read.parquet(f"{folder}/fo_trades.parquet").toPandas()
    raw["trade_date"] = pd.to_datetime(raw.src_file.str.extract(r"(\d{8})")[0], format="%Y%m%d").dt.date
    latest = raw.groupby("src_file").landed_at.transform("max")
    current = raw[raw.landed_at == latest].drop_duplicates(["src_file", "line_no"])
    exact = current.groupby("trade_date").tckr_symb.nunique()
    n_lines = current.groupby("trade_date").size()
    for row in approx.itertuples():
        assert row.n_lines == n_lines[row.trade_date]
        assert abs(row.n_symbols_est - exact[row.trade_date]) <= 0.05 * exact[row.trade_date]
    assert lines is not None


def test_approximate_screen_within_two_points_and_monotone(spark):
    folder = tables("sf0.01")
    exact = screen.daily_screen(spark, folder).toPandas()
    approx = report_jobs.approx_percentile_screen(spark, folder).toPandas()
    key = ["symbol", "request_date"]
    merged = exact.merge(approx, on=key, suffixes=("_e", "_a"))
    assert len(merged) == len(exact) == len(approx)
    for c in ("trade_volume", "daily_volatility", "expiry_date", "processed_timestamp"):
        assert (merged[f"{c}_e"] == merged[f"{c}_a"]).all()
    for c in ("percentile_volume", "percentile_volatility"):
        assert (merged[f"{c}_e"] - merged[f"{c}_a"]).abs().max() <= 2
        assert merged[f"{c}_a"].between(1, 100).all()
    for value, pct in (("trade_volume", "percentile_volume"), ("daily_volatility", "percentile_volatility")):
        for _, day in approx.groupby("request_date"):
            ordered = day.sort_values(value)
            assert ordered[pct].is_monotonic_increasing
    expected_avg = ((approx.percentile_volume + approx.percentile_volatility) / 2).map(math.ceil)
    assert (approx.average_percentile == expected_avg).all()
