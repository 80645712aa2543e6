"""Holiday-aware trading calendar and feed-date resolution.

The calendar is a date dimension: one row per day between two bounds, so
its size is known before it is built and it is broadcast when within the
limit. ``next_open_day`` is found by a window partitioned by year, plus a
per-year table for the days whose next open day falls in a later year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import BANS_NAME_DATE, TRADES_NAME_DATE, VOLATILITY_NAME_DATE
from derivscreen.operators.joins import broadcast_within

# Days beyond the last needed date or listed holiday within which an open
# day must exist: after the last holiday only weekends close the market.
LOOKAHEAD_DAYS = 7

# Calendars up to this many days are broadcast to every task.
BROADCAST_MAX_DAYS = 400_000

CALENDAR_COLUMNS = ["cal_date", "is_weekend", "is_holiday", "is_closed", "next_open_day"]


@dataclass(frozen=True)
class TradingCalendar:
    """A built calendar and the bounds it covers."""

    df: DataFrame
    start: dt.date
    end: dt.date
    spine_start: dt.date
    spine_end: dt.date
    n_days: int

    def lookup(self) -> DataFrame:
        """The calendar for joining: broadcast when its known size allows."""
        return broadcast_within(self.df, self.n_days, BROADCAST_MAX_DAYS)

    def by_date(self, df: DataFrame, date_col: str) -> DataFrame:
        """A date-keyed lookup table limited to the calendar's span, broadcast when the span allows.

        With one row per date, the span's day count bounds its size.
        """
        inside = df.where(F.col(date_col).between(F.lit(self.spine_start), F.lit(self.spine_end)))
        return broadcast_within(inside, self.n_days, BROADCAST_MAX_DAYS)

    def days(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Calendar rows between ``start`` and ``end`` inclusive (default: the requested range)."""
        lo = start or self.start
        hi = end or self.end
        return self.df.where(F.col("cal_date").between(F.lit(lo), F.lit(hi)))


def _to_date(v) -> dt.date | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))


def trading_calendar(
    spark: SparkSession,
    holidays: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    holiday_span: tuple[dt.date | None, dt.date | None] | None = None,
) -> TradingCalendar:
    """Calendar covering ``start..end`` and the open days next to it on both sides.

    ``holidays`` has one column ``holiday`` of listed closed dates (see
    ``sources.feeds.holiday_dates``). Columns: ``cal_date``,
    ``is_weekend`` (Saturday or Sunday), ``is_holiday``, ``is_closed`` and
    ``next_open_day`` and ``prev_open_day``, the nearest days strictly after
    and before ``cal_date`` that are not closed. Days before the first and
    after the last listed holiday are closed on weekends alone, so a week
    beyond them holds an open day. ``holiday_span`` is the first and last
    listed date where the caller knows them.
    """
    start, end = _to_date(start), _to_date(end)
    first_holiday, last_holiday = map(
        _to_date, holiday_span or holidays.agg(F.min("holiday"), F.max("holiday")).first()
    )
    spine_start = min(start, first_holiday or start) - dt.timedelta(days=LOOKAHEAD_DAYS)
    spine_end = max(end, last_holiday or end) + dt.timedelta(days=LOOKAHEAD_DAYS)
    n_days = (spine_end - spine_start).days + 1

    spine = spark.range(n_days).select(
        F.date_add(F.lit(spine_start), F.col("id").cast("int")).alias("cal_date")
    )
    in_range = holidays.where(F.col("holiday").between(F.lit(spine_start), F.lit(spine_end)))
    flagged = (
        spine.join(F.broadcast(in_range.withColumn("is_holiday", F.lit(True))),
                   spine.cal_date == in_range.holiday, "left")
        .select(
            "cal_date",
            (F.weekday("cal_date") >= 5).alias("is_weekend"),
            F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        )
        .withColumn("is_closed", F.col("is_weekend") | F.col("is_holiday"))
        .withColumn("year", F.year("cal_date"))
        .withColumn("open_day", F.when(~F.col("is_closed"), F.col("cal_date")))
    )
    in_year = Window.partitionBy("year").orderBy("cal_date")
    after = in_year.rowsBetween(1, Window.unboundedFollowing)
    before = in_year.rowsBetween(Window.unboundedPreceding, -1)
    within_year = flagged.withColumn("next_in_year", F.min("open_day").over(after)).withColumn(
        "prev_in_year", F.max("open_day").over(before)
    )

    # First and last open day of any later / earlier year, for days near a year end.
    per_year = flagged.groupBy("year").agg(
        F.min("open_day").alias("first_open"), F.max("open_day").alias("last_open")
    )
    later = Window.orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    year_edges = per_year.select(
        "year",
        F.min("first_open").over(later).alias("next_year_open"),
        F.max("last_open").over(earlier).alias("prev_year_open"),
    )
    cal = (
        within_year.join(F.broadcast(year_edges), "year")
        .select(
            *CALENDAR_COLUMNS[:-1],
            F.coalesce("next_in_year", "next_year_open").alias("next_open_day"),
            F.coalesce("prev_in_year", "prev_year_open").alias("prev_open_day"),
        )
        .cache()
    )
    return TradingCalendar(cal, start, end, spine_start, spine_end, n_days)


def calendar_for_dates(
    spark: SparkSession, holidays: DataFrame, dates: DataFrame, col: str
) -> TradingCalendar:
    """Calendar spanning the values of ``dates[col]``.

    The bounds of the dates and of the holidays are measured in one small job.
    """
    edges = dates.select(F.col(col).alias("d"), F.lit(None).cast("date").alias("h")).unionByName(
        holidays.select(F.lit(None).cast("date").alias("d"), F.col("holiday").alias("h"))
    )
    lo, hi, *holiday_span = edges.agg(F.min("d"), F.max("d"), F.min("h"), F.max("h")).first()
    if lo is None:
        lo = hi = holiday_span[1] or dt.date(2000, 1, 1)
    return trading_calendar(spark, holidays, lo, hi, tuple(holiday_span))


def resolve_feed_dates(request_dates: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Trading day and ban-list day of each ``request_date``.

    ``trade_date`` is the first open day on or after the request;
    ``ban_date`` the first open day strictly after ``trade_date``. The three
    file-name date texts follow each feed's pattern.
    """
    cal = calendar.lookup()
    first = cal.select(
        F.col("cal_date").alias("request_date"),
        F.when(F.col("is_closed"), F.col("next_open_day"))
        .otherwise(F.col("cal_date"))
        .alias("trade_date"),
    )
    second = cal.select(
        F.col("cal_date").alias("trade_date"), F.col("next_open_day").alias("ban_date")
    )
    return (
        request_dates.join(first, "request_date")
        .join(second, "trade_date")
        .select(
            "request_date",
            "trade_date",
            "ban_date",
            F.date_format("trade_date", TRADES_NAME_DATE).alias("trades_date_text"),
            F.date_format("trade_date", VOLATILITY_NAME_DATE).alias("volatility_date_text"),
            F.date_format("ban_date", BANS_NAME_DATE).alias("ban_date_text"),
        )
    )


def next_open_day(df: DataFrame, date_col: str, out: str, calendar: TradingCalendar) -> DataFrame:
    """Add ``out``: the first open day strictly after ``df[date_col]``."""
    lookup = calendar.lookup().select(
        F.col("cal_date").alias(date_col), F.col("next_open_day").alias(out)
    )
    return df.join(lookup, date_col, "left")
