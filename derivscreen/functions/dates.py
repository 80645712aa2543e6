"""Calendar arithmetic as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns carried in landed file names, per feed.
TRADES_NAME_DATE = "yyyyMMdd"
VOLATILITY_NAME_DATE = "ddMMyyyy"
BANS_NAME_DATE = "ddMMyyyy"
NAME_DATE_FORMATS = {
    "trades": TRADES_NAME_DATE,
    "volatility": VOLATILITY_NAME_DATE,
    "bans": BANS_NAME_DATE,
}

# Stored dates and contract expiries are ISO dates.
ISO_DATE = "yyyy-MM-dd"

# Monthly stock futures expire on the last Thursday of the month.
EXPIRY_WEEKDAY = "Thu"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(src_file: Column | str, fmt: str) -> Column:
    """Date written in a landed file's name: the first run of eight digits.

    ``fmt`` is the feed's pattern (``yyyyMMdd`` or ``ddMMyyyy``); a name
    without a valid date gives NULL.
    """
    digits = F.regexp_extract(_col(src_file), r"(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), fmt)


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse; anything else (padding, impossible dates) is NULL."""
    return F.try_to_date(_col(c), ISO_DATE)


def last_weekday_of_month(d: Column | str, weekday: str = EXPIRY_WEEKDAY) -> Column:
    """Last ``weekday`` of ``d``'s year and month, holidays ignored.

    ``next_day`` of the date one week before the month's last day is the
    last such weekday (it may be the last day itself).
    """
    return F.next_day(F.date_sub(F.last_day(_col(d)), 7), weekday)


def next_expiry(d: Column | str, weekday: str = EXPIRY_WEEKDAY) -> Column:
    """The monthly expiry a date belongs to.

    This month's last ``weekday`` while ``d`` is on or before it, otherwise
    next month's; the expiry day maps to itself.
    """
    d = _col(d)
    this_month = last_weekday_of_month(d, weekday)
    following = last_weekday_of_month(F.add_months(F.trunc(d, "month"), 1), weekday)
    return F.when(d <= this_month, this_month).otherwise(following)


def year_month(d: Column | str) -> Column:
    """``yyyyMM`` text of a date, the history's month folder."""
    return F.date_format(_col(d), "yyyyMM")
