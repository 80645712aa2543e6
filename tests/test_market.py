"""Market measures against plain loops on made-up prices and returns."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from derivscreen.functions import options
from derivscreen.functions.options import implied_volatility
from derivscreen.operators import returns
from derivscreen.plans import market_jobs
from table_checks import tables

DAY = dt.date(2025, 1, 1)


def black_scholes(underlying, strike, years, volatility, is_call):
    def cdf(x):
        return math.erfc(-x / math.sqrt(2)) / 2

    deviation = volatility * math.sqrt(years)
    d = math.log(underlying / strike) / deviation + deviation / 2
    call = underlying * cdf(d) - strike * cdf(d - deviation)
    return call if is_call else call - underlying + strike


def test_the_formula_at_the_implied_volatility_returns_the_price(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(1500):
        underlying = math.exp(rng.uniform(0, 11))
        strike = underlying * math.exp(rng.gauss(0, 0.6))
        is_call, years = rng.random() < 0.5, rng.randrange(1, 900) / 365
        least = max(underlying - strike if is_call else strike - underlying, 0)
        most = underlying if is_call else strike
        if most - least > 0.02:
            # Anywhere between the bounds, and next to both.
            rows += [(p, underlying, strike, years, is_call) for p in (least + 0.005, most - 0.005, rng.uniform(least + 0.005, most - 0.005))]
    table = spark.createDataFrame(rows, "price double, u double, k double, t double, is_call boolean")
    found = table.withColumn("v", implied_volatility(*(F.col(c) for c in ("price", "u", "k", "t", "is_call")))).collect()
    for row in found:
        assert row.v > 0
        assert black_scholes(row.u, row.k, row.t, row.v, row.is_call) == pytest.approx(row.price, abs=1e-9 * max(row.u, row.k))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_option_lines_have_a_volatility_exactly_where_the_price_tells_one(spark, scale):
    found = market_jobs.option_implied_volatility(spark, tables(scale))
    assert "Python" not in found._jdf.queryExecution().toString()
    lines = spark.read.parquet(tables(scale) + "/fo_trades.parquet").select(
        "src_file", F.col("line_no").alias("source_order"), "landed_at", F.col("undrlyg_pric").alias("u"), F.col("sttlm_pric").alias("p")
    )
    latest = lines.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
    rows = found.join(lines.join(latest, ["src_file", "landed_at"]).distinct(), ["src_file", "source_order"]).collect()
    assert len(rows) == found.count() > 0
    for row in rows:
        days, is_call = (row.contract_expiry - row.trade_date).days, row.option_type == "CE"
        known = days > 0 and all(x is not None and x > 0 for x in (row.u, row.strike, row.p))
        if known:
            least = max(row.u - row.strike if is_call else row.strike - row.u, 0)
            known = row.p - least >= 0.005 and (row.u if is_call else row.strike) - row.p >= 0.005
        assert (row.implied_vol is not None) == known
        if known:
            assert black_scholes(row.u, row.strike, days / 365, row.implied_vol, is_call) == pytest.approx(row.p, abs=1e-9 * row.u)


def test_the_index_does_not_jump_when_contracts_follow_each_other(spark):
    near, far = DAY + dt.timedelta(3), DAY + dt.timedelta(40)
    # The far contract costs 10 more; both gain one percent a day, and the near one ends on the third day.
    rows = [("S", DAY + dt.timedelta(k), near, 100 * 1.01**k) for k in range(3)]
    rows += [("S", DAY + dt.timedelta(k), far, 110 * 1.01**k) for k in range(6)]
    rows += [("GAP", DAY, near, 5.0), ("GAP", DAY + dt.timedelta(4), far, 7.0)]
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, contract_expiry date, price double")
    found = {(r.symbol, (r.trade_date - DAY).days): r for r in market_jobs.futures_index(prices).collect()}
    assert [found["S", k].index_level for k in range(6)] == pytest.approx([100 * 1.01**k for k in range(6)])
    assert [found["S", k].contract_expiry for k in range(6)] == [None, near, near, far, far, far]
    assert (found["GAP", 4].index_level, found["GAP", 4].daily_return) == (pytest.approx(100), None)


def test_regimes_equal_the_best_of_all_splits():
    rng = np.random.default_rng(4)
    for n in (5, 7, 11, 14):
        for _ in range(10):
            values = rng.normal(0, rng.choice([0.001, 0.05], n))
            values[rng.random(n) < 0.2] = 0

            def total(starts, values=values, n=n):
                parts = itertools.pairwise([*starts, n])
                return sum((b - a) * math.log(np.mean(values[a:b] ** 2) + 1e-8) + 2 * math.log(n) for a, b in parts)

            splits = [
                (0, *inner)
                for k in range(n // 3)
                for inner in itertools.combinations(range(1, n), k)
                if all(b - a >= 3 for a, b in itertools.pairwise([0, *inner, n]))
            ]
            best = min(splits, key=lambda starts: (round(total(starts), 7), len(starts), starts)) if n >= 6 else (0,)
            assert tuple(returns.regime_starts(values, shortest=3)) == best


def test_regimes_of_a_changed_level(spark):
    values = [0.01 * (-1) ** k for k in range(30)] + [0.05 * (-1) ** k for k in range(25)]
    rows = [("S", DAY + dt.timedelta(k), value) for k, value in enumerate(values)] + [("T", DAY, 0.0)]
    found = returns.volatility_regimes(spark.createDataFrame(rows, "symbol string, trade_date date, value double"))
    regimes = sorted((r.symbol, r.regime, (r.start_date - DAY).days, r.n_days, round(r.daily_volatility, 9)) for r in found.collect())
    assert regimes == [("S", 1, 0, 30, 0.01), ("S", 2, 30, 25, 0.05), ("T", 1, 0, 1, 0.0)]


def test_partners_are_the_same_for_any_block_size(spark):
    rng = np.random.default_rng(9)
    common = rng.normal(size=40)
    rows = []
    for s in range(30):
        series = common * rng.random() + rng.normal(size=40) * 0.5 if s else np.full(40, 0.25)
        rows += [(f"S{s % 29}" if s < 29 else "COPY", DAY + dt.timedelta(k), float(v)) for k, v in enumerate(series) if rng.random() < 0.6 or not s]
    table = spark.createDataFrame(rows, "symbol string, trade_date date, value double").dropDuplicates(["symbol", "trade_date"])
    whole = {r[:3]: r[3:] for r in map(tuple, returns.correlated_symbols(table).collect())}
    parts = {r[:3]: r[3:] for r in map(tuple, returns.correlated_symbols(table, block_symbols=7).collect())}
    assert whole.keys() == parts.keys() and not any("S0" in key for key in whole)
    assert all(parts[key] == pytest.approx(value) for key, value in whole.items())


def test_an_ordinary_option_needs_few_steps(spark, monkeypatch):
    monkeypatch.setattr(options, "STEP_BLOCKS", 1)
    monkeypatch.setattr(options, "BLOCK_STEPS", 4)
    price = black_scholes(100.0, 104.0, 0.1, 0.3, True)
    values = [F.lit(value) for value in (price, 100.0, 104.0, 0.1, True)]
    assert spark.range(1).select(implied_volatility(*values)).first()[0] == pytest.approx(0.3, rel=1e-11)


def test_one_shuffle_serves_the_positions_of_an_expiry(spark):
    plan = market_jobs.option_max_pain(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1
