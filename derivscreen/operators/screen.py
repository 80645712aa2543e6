"""The screen's relational steps, each a ``DataFrame -> DataFrame`` function.

Every step is keyed by ``trade_date`` so any number of days run in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derivscreen.functions.dates import EXPIRY_WEEKDAY, last_weekday_of_month
from derivscreen.functions.scoring import composite_score, score_band
from derivscreen.operators.calendar import TradingCalendar, next_open_day
from derivscreen.operators.joins import broadcast_small
from derivscreen.operators.ranking import rank_percentiles

# Screen defaults: stock futures only, monthly expiry, minimum contracts traded.
DEFAULT_INSTRUMENT = "STF"
DEFAULT_MIN_VOLUME = 3000

# Decimal type for exact comparisons of stored doubles with their day's mean.
_EXACT = "decimal(24,12)"

LIQUID_COLUMNS = ["trade_date", "src_file", "source_order", "symbol", "contract_expiry", "trade_volume"]
CANDIDATE_COLUMNS = [
    "trade_date",
    "symbol",
    "contract_expiry",
    "trade_volume",
    "daily_volatility",
    "trade_src_file",
    "trade_order",
    "vol_src_file",
    "vol_order",
]
SCORE_COLUMNS = [
    "percentile_volume",
    "percentile_volatility",
    "average_percentile",
    "average_percentile_desc",
]
SCORED_COLUMNS = CANDIDATE_COLUMNS + SCORE_COLUMNS
# Source order of a candidate: its trades line, then its volatility line.
SOURCE_ORDER = ["trade_src_file", "trade_order", "vol_src_file", "vol_order"]


def liquid_predicate(
    instrument: str = DEFAULT_INSTRUMENT,
    weekday: str = EXPIRY_WEEKDAY,
    min_volume: int = DEFAULT_MIN_VOLUME,
) -> Column:
    """Filter over ingested trades: the instrument, a last-``weekday`` expiry of its own month, enough volume."""
    expiry = F.col("contract_expiry")
    return (
        (F.col("instrument_type") == F.lit(instrument))
        & (expiry == last_weekday_of_month(expiry, weekday))
        & (F.col("trade_volume") >= F.lit(min_volume))
    )


def liquid_monthly_futures(
    trades: DataFrame,
    instrument: str = DEFAULT_INSTRUMENT,
    weekday: str = EXPIRY_WEEKDAY,
    min_volume: int = DEFAULT_MIN_VOLUME,
) -> DataFrame:
    """Monthly stock futures that traded at least ``min_volume`` contracts.

    Far months pass; an expiry moved off a closed Thursday does not.
    """
    return trades.where(liquid_predicate(instrument, weekday, min_volume)).select(*LIQUID_COLUMNS)


def mean_volatility_daily(vol: DataFrame) -> DataFrame:
    """Per trade date: mean of non-null volatility values, their count and the line count."""
    v = F.col("daily_volatility")
    return vol.groupBy("trade_date").agg(
        F.avg(v).alias("mean_volatility"),
        F.count(v).alias("n_values"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def above_mean_volatility(vol: DataFrame, calendar: TradingCalendar | None = None) -> DataFrame:
    """Volatility lines strictly above their trade date's mean.

    The comparison ``value * n > sum`` is made in decimal, so equality with
    the mean is exact and does not depend on summation order. The per-date
    statistics are broadcast: within ``calendar``'s span when given (its
    day count bounds them), otherwise after measuring them.
    """
    v = F.col("daily_volatility")
    stats = vol.groupBy("trade_date").agg(
        F.avg(v).alias("mean_volatility"),
        F.sum(v.cast(_EXACT)).alias("_sum"),
        F.count(v).cast("decimal(12,0)").alias("_n"),
    )
    stats = calendar.by_date(stats, "trade_date") if calendar else broadcast_small(stats)
    return (
        vol.join(stats, "trade_date")
        .where(v.cast(_EXACT) * F.col("_n") > F.col("_sum"))
        .select("trade_date", "src_file", "source_order", "symbol", "daily_volatility", "mean_volatility")
    )


def join_trades_volatility(liquid: DataFrame, above: DataFrame) -> DataFrame:
    """Pair liquid futures with their symbol's above-mean volatility lines on the same day.

    Exact symbol match; repeated keys multiply; NULL symbols never join.
    """
    t = liquid.select(
        "trade_date",
        "symbol",
        "contract_expiry",
        "trade_volume",
        F.col("src_file").alias("trade_src_file"),
        F.col("source_order").alias("trade_order"),
    )
    v = above.select(
        "trade_date",
        "symbol",
        "daily_volatility",
        F.col("src_file").alias("vol_src_file"),
        F.col("source_order").alias("vol_order"),
    )
    return t.join(v, ["trade_date", "symbol"]).select(*CANDIDATE_COLUMNS)


def exclude_banned(
    candidates: DataFrame, bans: DataFrame, calendar: TradingCalendar, keep: list[DataFrame] | None = None
) -> DataFrame:
    """Drop candidates listed on the ban list of the next open day after their trade date.

    ``bans`` has ``ban_date`` and ``symbol``; a day without a ban file
    removes nothing. Adds ``ban_date``.
    """
    with_ban_date = next_open_day(candidates, "trade_date", "ban_date", calendar)
    listed = broadcast_small(bans.select("ban_date", "symbol"), keep=keep)
    return with_ban_date.join(listed, ["ban_date", "symbol"], "left_anti").select(
        *CANDIDATE_COLUMNS, "ban_date"
    )


def add_scores(df: DataFrame) -> DataFrame:
    """Add the composite score and its band from the two percentiles."""
    avg = composite_score("percentile_volume", "percentile_volatility")
    return df.withColumn("average_percentile", avg).withColumn(
        "average_percentile_desc", score_band("average_percentile")
    )


def percentile_scores(
    candidates: DataFrame,
    by: str | list[str] = "trade_date",
    group_bound: int | None = None,
) -> DataFrame:
    """Volume and volatility percentiles within each ``by`` group, their mean score and band.

    ``group_bound`` is an upper bound of the number of groups when known
    (the day count of the calendar span for daily groups). ``candidates``
    should be materialised: the plan is chosen from its group sizes.
    """
    ranked = rank_percentiles(
        candidates,
        {"trade_volume": "percentile_volume", "daily_volatility": "percentile_volatility"},
        by,
        group_bound=group_bound,
    )
    return add_scores(ranked).select(*SCORED_COLUMNS)


def dedup_keep_last(
    df: DataFrame,
    key: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple (the last in source order).

    A grouped ``max`` over a struct led by the order columns: partial
    aggregation keeps a hot key's work spread over the map tasks.
    """
    key = key or ["trade_date", "symbol"]
    order = order or SOURCE_ORDER
    payload = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]
    ).select(*df.columns)
