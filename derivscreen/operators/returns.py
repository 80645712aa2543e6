"""Operators over daily return series: volatility regimes and correlated symbols.

A series has one return per symbol and date, so a whole series fits one task
however long the feed's history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_REGIME_DATES = 10
# Added to a regime's variance, so that days without any move have a finite logarithm.
VARIANCE_FLOOR = 1e-8
# Totals closer than this are equal: their last digits depend on the order of summation.
TOTAL_TOLERANCE = 1e-9

MIN_COMMON_DATES = 10
PARTNERS = 5
# Symbols of one block; two blocks with all their returns fill one task.
BLOCK_SYMBOLS = 400


def daily_returns(volatility_lines: DataFrame) -> DataFrame:
    """``symbol, trade_date, value``: the last finite return of each symbol and day in source order."""
    value = F.col("underlying_log_return")
    finite = F.abs(value) < float("inf")  # NaN is greater than every number
    last = F.max(F.struct("src_file", "line_no", "underlying_log_return"))["underlying_log_return"]
    return (
        volatility_lines.where(F.col("symbol").isNotNull() & finite)
        .groupBy("symbol", "trade_date")
        .agg(last.alias("value"))
    )


def regime_starts(values: np.ndarray, shortest: int = MIN_REGIME_DATES) -> list[int]:
    """First index of each regime in the split of ``values`` with the smallest total.

    Every regime adds its length times the logarithm of its mean square and a
    price of ``2 ln n``. Of equal totals the one with fewer regimes counts,
    then the one with earlier starts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    sums = np.concatenate([[0.0], np.cumsum(values**2)])
    price = 2 * np.log(n)
    totals = np.full(n + 1, np.inf)
    totals[0] = 0.0
    starts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        length = end - begin
        mean_square = np.maximum(sums[end] - sums[begin], 0) / length
        options = totals[begin] + length * np.log(mean_square + VARIANCE_FLOOR) + price
        totals[end] = options.min()
        equal = np.flatnonzero(options <= totals[end] + TOTAL_TOLERANCE).tolist()
        starts[end] = min(((*starts[i], i) for i in equal), key=lambda split: (len(split), split))
    return list(starts[n])


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Each symbol's dates in consecutive regimes of one volatility level."""

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        values, dates = series["value"].to_numpy(), series["trade_date"].to_list()
        starts = regime_starts(values)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame(
            {
                "symbol": series["symbol"].iloc[0],
                "regime": range(1, len(starts) + 1),
                "start_date": [dates[i] for i in starts],
                "end_date": [dates[i - 1] for i in ends],
                "n_days": [b - a for a, b in zip(starts, ends, strict=True)],
                "daily_volatility": [np.sqrt(np.mean(values[a:b] ** 2)) for a, b in zip(starts, ends, strict=True)],
            }
        )

    schema = "symbol string, regime int, start_date date, end_date date, n_days int, daily_volatility double"
    return returns.groupBy("symbol").applyInPandas(split, schema)


def _common_statistics(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation over common dates and their number, for all rows of two blocks (NaN marks a missing return)."""
    has_one, has_other = (~np.isnan(block) for block in (one, other))
    mask_one, mask_other = has_one.astype(float), has_other.astype(float).T
    x, y = np.where(has_one, one, 0), np.where(has_other, other, 0).T
    n = mask_one @ mask_other
    sum_x, sum_y = x @ mask_other, mask_one @ y
    square_x, square_y = (x * x) @ mask_other, mask_one @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    correlation[n < MIN_COMMON_DATES] = np.nan
    # Where hardly any spread is left, it may be rounding: look at the returns themselves.
    flat = (spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y)
    for i, j in zip(*np.nonzero(flat & (n >= MIN_COMMON_DATES)), strict=True):
        common = has_one[i] & has_other[j]
        a, b = one[i, common], other[j, common]
        constant = a.min() == a.max() or b.min() == b.max()
        correlation[i, j] = np.nan if constant else np.corrcoef(a, b)[0, 1]
    return np.clip(correlation, -1, 1), n.astype(int)


def _best_partners(names: list[str], partners: list[str], correlation: np.ndarray, n: np.ndarray, k: int) -> list[tuple]:
    order = np.argsort(np.argsort(np.array(partners, dtype=object)))
    rows = []
    for i, name in enumerate(names):
        known = np.flatnonzero(~np.isnan(correlation[i]))
        best = known[np.lexsort((order[known], -np.round(correlation[i, known], 9)))][:k]
        rows += [(name, partners[j], float(correlation[i, j]), int(n[i, j])) for j in best]
    return rows


def correlated_symbols(returns: DataFrame, k: int = PARTNERS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Each symbol's ``k`` partners with the highest correlation of returns over common dates.

    Symbols are dealt into blocks of bounded size. Each pair of blocks is one
    matrix product in one task, which hands on only the best partners of its
    symbols, never all pairs.
    """
    series = returns.groupBy("symbol").agg(F.map_from_entries(F.collect_list(F.struct("trade_date", "value"))).alias("days"))
    series = series.checkpoint()
    blocks = max(1, -(-series.count() // block_symbols))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = (
        series.withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("symbol", "days", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        table = pd.DataFrame([dict(days) for days in group["days"]]).to_numpy(dtype=float)
        # Around their own mean, returns lose no digits to a common level.
        table -= np.nanmean(table, axis=1, keepdims=True)
        names = group["symbol"].to_numpy()
        one, other = (np.flatnonzero(group["block"].to_numpy() == b) for b in (low, high))
        if not len(one) or not len(other):
            return pd.DataFrame(columns=["symbol", "partner", "correlation", "n_days"])
        correlation, n = _common_statistics(table[one], table[other])
        if low == high:
            # One value for both directions, none for a symbol with itself.
            correlation = np.triu(correlation, 1) + np.triu(correlation, 1).T
            np.fill_diagonal(correlation, np.nan)
        rows = _best_partners(list(names[one]), list(names[other]), correlation, n, k)
        if low != high:
            rows += _best_partners(list(names[other]), list(names[one]), correlation.T, n.T, k)
        return pd.DataFrame(rows, columns=["symbol", "partner", "correlation", "n_days"])

    found = dealt.groupBy("low", "high").applyInPandas(
        compare, "symbol string, partner string, correlation double, n_days int"
    )
    order = Window.partitionBy("symbol").orderBy(F.round("correlation", 9).desc(), "partner")
    return (
        found.withColumn("partner_rank", F.row_number().over(order))
        .where(F.col("partner_rank") <= k)
        .select("symbol", "partner_rank", "partner", "correlation", "n_days")
    )
