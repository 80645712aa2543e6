"""Per-symbol market analytics: technical indicators, volatility trends and signals.

All windows are partitioned by symbol and ordered by date; a symbol has at
most one row per trading day, so each window is bounded by the date span.
Window lengths and thresholds are parameters with the defaults below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derivscreen.functions.text import strip_ws

# Indicator windows, in trading days of the symbol.
SHORT_WINDOW = 5
LONG_WINDOW = 20
RSI_WINDOW = 14
BOLLINGER_WIDTH = 2.0
# A short average this far above (below) the long one marks a rising (falling) trend.
TREND_BAND = 0.05
# Score drop between screened dates that marks a weakening symbol.
WEAKENING_DROP = 20


def _trailing(n: int) -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(n - 1), 0)


def daily_underlying(vol_lines: DataFrame) -> DataFrame:
    """One volatility-feed line per symbol and date (the first in source order)."""
    first = F.min(F.struct("src_file", "line_no", "underlying_close", "applicable_daily_vol")).alias("_f")
    return (
        vol_lines.where(F.col("symbol").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(first)
        .select(
            "symbol", "trade_date",
            F.col("_f.underlying_close").alias("close"),
            F.when(F.isnan("_f.applicable_daily_vol"), None).otherwise(F.col("_f.applicable_daily_vol"))
            .alias("daily_volatility"),
        )
    )


def futures_activity(trade_lines: DataFrame) -> DataFrame:
    """Stock-future volume, open interest and its change per symbol and date."""
    stf = trade_lines.where((strip_ws("fin_instrm_tp") == "STF") & F.col("tckr_symb").isNotNull())
    return stf.groupBy(F.col("tckr_symb").alias("symbol"), "trade_date").agg(
        F.sum("ttl_tradg_vol").alias("futures_volume"),
        F.sum("opn_intrst").alias("open_interest"),
        F.sum("chng_in_opn_intrst").alias("oi_change"),
    )


def _rsi(change: Column, n: int) -> Column:
    w = _trailing(n)
    gain = F.avg(F.greatest(change, F.lit(0.0))).over(w)
    loss = F.avg(F.greatest(-change, F.lit(0.0))).over(w)
    return F.when(loss == 0, F.when(gain > 0, F.lit(100.0))).otherwise(100.0 - 100.0 / (1.0 + gain / loss))


def technical_indicators(underlying: DataFrame, activity: DataFrame) -> DataFrame:
    """Moving averages, Bollinger bands, RSI and volume ratio per symbol and date.

    Indicators need a full window: they are NULL until the symbol has
    ``LONG_WINDOW`` (or ``RSI_WINDOW``) dates. A return from a close of 0 and
    a ratio to a window without volume are NULL.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    rows = underlying.join(activity, ["symbol", "trade_date"], "full")
    close = F.col("close")

    def filled(n: int) -> Column:
        return F.count(close).over(_trailing(n)) == n

    change = close - F.lag(close).over(order)
    sma_long = F.avg(close).over(_trailing(LONG_WINDOW))
    sd_long = F.stddev_samp(close).over(_trailing(LONG_WINDOW))
    vol_avg = F.avg("futures_volume").over(_trailing(LONG_WINDOW))
    return rows.select(
        "symbol",
        "trade_date",
        "close",
        F.log(F.try_divide(close, F.lag(close).over(order))).alias("return_1d"),
        F.when(filled(SHORT_WINDOW), F.avg(close).over(_trailing(SHORT_WINDOW))).alias("sma_5"),
        F.when(filled(LONG_WINDOW), sma_long).alias("sma_20"),
        F.when(filled(LONG_WINDOW), sma_long + BOLLINGER_WIDTH * sd_long).alias("bollinger_upper"),
        F.when(filled(LONG_WINDOW), sma_long - BOLLINGER_WIDTH * sd_long).alias("bollinger_lower"),
        F.when(F.count(change).over(_trailing(RSI_WINDOW)) == RSI_WINDOW, _rsi(change, RSI_WINDOW)).alias("rsi_14"),
        "futures_volume",
        F.try_divide("futures_volume", vol_avg).alias("volume_ratio_20"),
        "open_interest",
        "oi_change",
    )


def volatility_trends(underlying: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each symbol's volatility trend: short and long averages, 20-day slope and a trend class.

    ``rising`` when the short average is more than ``TREND_BAND`` above the
    long one and the slope is positive, ``falling`` for the mirror case,
    ``flat`` otherwise (``insufficient`` before a full long window). With
    ``stored`` history, the band stored for the symbol on that date is added.
    """
    v = F.col("daily_volatility")
    t = F.datediff("trade_date", F.lit("2000-01-01")).cast("double")
    short = F.avg(v).over(_trailing(SHORT_WINDOW))
    long_ = F.avg(v).over(_trailing(LONG_WINDOW))
    slope = F.regr_slope(v, t).over(_trailing(LONG_WINDOW))
    full = F.count(v).over(_trailing(LONG_WINDOW)) == LONG_WINDOW
    trend = (
        F.when(~full, "insufficient")
        .when((short > long_ * (1 + TREND_BAND)) & (slope > 0), "rising")
        .when((short < long_ * (1 - TREND_BAND)) & (slope < 0), "falling")
        .otherwise("flat")
    )
    result = underlying.select(
        "symbol", "trade_date", "daily_volatility",
        short.alias("vol_sma_5"), long_.alias("vol_sma_20"), slope.alias("slope_20"), trend.alias("trend"),
    )
    if stored is None:
        return result
    bands = stored.where(F.col("symbol").isNotNull() & F.col("request_date").isNotNull()).groupBy(
        "symbol", F.col("request_date").alias("trade_date")
    ).agg(F.max_by("average_percentile_desc", "processed_timestamp").alias("stored_band"))
    return result.join(bands, ["symbol", "trade_date"], "left")


def trading_signals(timeseries: DataFrame, trends: DataFrame) -> DataFrame:
    """Signals from each screened symbol's score path and its volatility trend.

    ``enter``: first screened, or the band rose into High or Very High;
    ``weaken``: the score fell by at least ``WEAKENING_DROP``;
    ``strong``: Very High with rising volatility; otherwise ``hold``.
    """
    upper = ["High", "Very High"]
    joined = timeseries.join(
        trends.select("symbol", F.col("trade_date").alias("request_date"), "trend"),
        ["symbol", "request_date"],
        "left",
    )
    signal = (
        F.when(
            F.col("prev_request_date").isNull()
            | (F.col("average_percentile_desc").isin(*upper) & ~F.coalesce(F.col("prev_desc").isin(*upper), F.lit(False))),
            "enter",
        )
        .when(F.col("score_change") <= -WEAKENING_DROP, "weaken")
        .when((F.col("average_percentile_desc") == "Very High") & (F.col("trend") == "rising"), "strong")
        .otherwise("hold")
    )
    return joined.select(
        "symbol", "request_date", "average_percentile", "average_percentile_desc", "score_change", "trend",
        signal.alias("signal"),
    )
