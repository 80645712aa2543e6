"""Properties of the screen: dates are independent; repartitioning changes nothing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from table_checks import assert_same_rows, tables
from derivscreen.plans.screen import DailyScreen, ScreenInputs


def test_multi_date_run_equals_single_date_runs(spark):
    inputs = ScreenInputs.load(spark, tables("sf0.001"))
    full = DailyScreen(spark, inputs).result.toPandas()
    dates = sorted(full.request_date.unique())[:4]
    parts = []
    for d in dates:
        one = replace(inputs, requests=inputs.requests.where(F.col("request_date") == F.lit(d)))
        parts.append(DailyScreen(spark, one).result.toPandas())
    import pandas as pd

    combined = pd.concat(parts, ignore_index=True)
    assert_same_rows(combined, full[full.request_date.isin(dates)].reset_index(drop=True))


def test_repartitioned_inputs_give_the_same_screen(spark):
    inputs = ScreenInputs.load(spark, tables("sf0.001"))
    base = DailyScreen(spark, inputs).result.toPandas()
    shuffled = replace(
        inputs,
        trades=inputs.trades.repartition(7, "line_no"),
        volatility=inputs.volatility.repartition(5),
        ban_lines=inputs.ban_lines.repartition(3),
    )
    assert_same_rows(DailyScreen(spark, shuffled).result.toPandas(), base)
    assert base.percentile_volume.between(1, 100).all() and base.percentile_volatility.between(1, 100).all()
