"""Calendar and request-resolution jobs.

Each job is a function of ``(spark, tables_dir)``; ranges default to the
span of the requested dates in ``screen_requests``. ``*_SQL`` constants
state in DuckDB SQL what each job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.functions.dates import (
    BANS_NAME_DATE,
    TRADES_NAME_DATE,
    VOLATILITY_NAME_DATE,
    last_weekday_of_month,
    next_expiry,
)
from derivscreen.operators.calendar import (
    CALENDAR_COLUMNS,
    calendar_for_dates,
    resolve_feed_dates as resolve,
    trading_calendar,
)
from derivscreen.plans import sql_common as q
from derivscreen.plans.screen import DailyScreen, ScreenInputs
from derivscreen.sources.feeds import holiday_dates
from derivscreen.sources.tables import read_table

FEEDS = ("trades", "volatility", "bans")


def _holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holiday_dates(read_table(spark, tables_dir, "market_holidays"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screen_requests")


def build_trading_calendar(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` with closure flags and the next open day.

    Without bounds, the span of the requested dates is used.
    """
    holidays = _holidays(spark, tables_dir)
    if start is None or end is None:
        lo, hi = _requests(spark, tables_dir).agg(F.min("request_date"), F.max("request_date")).first()
        start, end = start or lo, end or hi
    cal = trading_calendar(spark, holidays, start, end)
    return cal.days().select(*CALENDAR_COLUMNS)


def resolve_feed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading day and ban-list day of each distinct requested date."""
    requests = _requests(spark, tables_dir)
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), requests, "request_date")
    return resolve(requests.select("request_date").distinct(), cal)


def last_thursday_of_month(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date | str | None = None,
    last_month: dt.date | str | None = None,
) -> DataFrame:
    """Last Thursday of each month in a range and whether the market is open on it.

    Without bounds, the months of the requested dates are used.
    """
    holidays = _holidays(spark, tables_dir)
    if first_month is None or last_month is None:
        lo, hi = _requests(spark, tables_dir).agg(F.min("request_date"), F.max("request_date")).first()
        first_month, last_month = first_month or lo, last_month or hi
    first = dt.date.fromisoformat(str(first_month)[:10]).replace(day=1)
    last = dt.date.fromisoformat(str(last_month)[:10]).replace(day=1)
    n_months = (last.year - first.year) * 12 + last.month - first.month + 1
    months = spark.range(n_months).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("month_start")
    ).withColumn("last_thursday", last_weekday_of_month("month_start"))
    lt_end = last.replace(day=28) + dt.timedelta(days=4)
    cal = trading_calendar(spark, holidays, first, lt_end)
    flags = cal.lookup().select(F.col("cal_date").alias("last_thursday"), "is_closed")
    return months.join(flags, "last_thursday").select(
        "month_start", "last_thursday", (~F.col("is_closed")).alias("is_open")
    )


def next_expiry_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly expiry each requested or run date belongs to."""
    requests = _requests(spark, tables_dir)
    dates = requests.select(F.col("request_date").alias("d")).unionByName(
        requests.select(F.col("run_date").alias("d"))
    ).distinct()
    return dates.select("d", next_expiry("d").alias("next_expiry"))


def feed_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested date and feed: the expected file date and whether a file for it landed."""
    requests = _requests(spark, tables_dir)
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), requests, "request_date")
    resolved = resolve(requests.select("request_date").distinct(), cal)
    expected = resolved.select(
        "request_date",
        F.explode(
            F.array(
                F.struct(F.lit("trades").alias("feed"), F.col("trade_date").alias("file_date"),
                         F.col("trades_date_text").alias("date_text")),
                F.struct(F.lit("volatility").alias("feed"), F.col("trade_date").alias("file_date"),
                         F.col("volatility_date_text").alias("date_text")),
                F.struct(F.lit("bans").alias("feed"), F.col("ban_date").alias("file_date"),
                         F.col("ban_date_text").alias("date_text")),
            )
        ).alias("e"),
    ).select("request_date", "e.feed", "e.file_date", "e.date_text")
    landed = (
        read_table(spark, tables_dir, "feed_landings")
        .where(F.col("http_status") == 200)
        .groupBy("feed", "file_date")
        .agg(
            F.countDistinct("src_file").alias("files_landed"),
            F.max("landed_at").alias("latest_landed_at"),
        )
    )
    return (
        expected.join(cal.by_date(landed, "file_date"), ["feed", "file_date"], "left")
        .select(
            "request_date",
            "feed",
            "file_date",
            "date_text",
            F.coalesce("files_landed", F.lit(0)).cast("bigint").alias("files_landed"),
            (F.coalesce("files_landed", F.lit(0)) == 0).alias("is_missing"),
            "latest_landed_at",
        )
    )


def gate_available_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested date: which feeds exist and whether the screen can run."""
    return DailyScreen(spark, ScreenInputs.load(spark, tables_dir)).gate


# What each job returns, in DuckDB SQL over the landed tables.
_REQ_SPAN = (
    "(SELECT min(request_date) FROM screen_requests)",
    "(SELECT max(request_date) FROM screen_requests)",
)

BUILD_TRADING_CALENDAR_SQL = (
    "WITH "
    + q.HOLIDAYS
    + q.open_days(*_REQ_SPAN)
    + f""",
days AS (
  SELECT CAST(g.d AS DATE) AS cal_date
  FROM generate_series(CAST({_REQ_SPAN[0]} AS TIMESTAMP), CAST({_REQ_SPAN[1]} AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT cal_date,
       isodow(cal_date) >= 6 AS is_weekend,
       cal_date IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL) AS is_holiday,
       isodow(cal_date) >= 6 OR cal_date IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL) AS is_closed,
       (SELECT min(d) FROM open_days o WHERE o.d > days.cal_date) AS next_open_day
FROM days"""
)

RESOLVE_FEED_DATES_SQL = (
    "WITH "
    + q.REQUESTS_RESOLVED
    + """
SELECT request_date, trade_date, ban_date,
       strftime(trade_date, '%Y%m%d') AS trades_date_text,
       strftime(trade_date, '%d%m%Y') AS volatility_date_text,
       strftime(ban_date, '%d%m%Y') AS ban_date_text
FROM resolved"""
)

LAST_THURSDAY_OF_MONTH_SQL = (
    "WITH "
    + q.HOLIDAYS
    + f""",
months AS (
  SELECT CAST(g.m AS DATE) AS month_start
  FROM generate_series(CAST(date_trunc('month', {_REQ_SPAN[0]}) AS TIMESTAMP),
                       CAST(date_trunc('month', {_REQ_SPAN[1]}) AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
),
lt AS (SELECT month_start, {q.last_thursday('month_start')} AS last_thursday FROM months)
SELECT month_start, last_thursday,
       NOT (isodow(last_thursday) >= 6 OR last_thursday IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL)) AS is_open
FROM lt"""
)

NEXT_EXPIRY_PER_DATE_SQL = f"""
WITH dates AS (SELECT request_date AS d FROM screen_requests UNION SELECT run_date FROM screen_requests)
SELECT d, {q.next_expiry('d')} AS next_expiry FROM dates"""

FEED_MANIFEST_SQL = (
    "WITH "
    + q.REQUESTS_RESOLVED
    + """,
expected AS (
  SELECT request_date, 'trades' AS feed, trade_date AS file_date, strftime(trade_date, '%Y%m%d') AS date_text FROM resolved
  UNION ALL
  SELECT request_date, 'volatility', trade_date, strftime(trade_date, '%d%m%Y') FROM resolved
  UNION ALL
  SELECT request_date, 'bans', ban_date, strftime(ban_date, '%d%m%Y') FROM resolved
),
landed AS (
  SELECT feed, file_date, count(DISTINCT src_file) AS n, max(landed_at) AS latest
  FROM feed_landings WHERE http_status = 200 GROUP BY feed, file_date
)
SELECT e.request_date, e.feed, e.file_date, e.date_text,
       CAST(coalesce(l.n, 0) AS BIGINT) AS files_landed, coalesce(l.n, 0) = 0 AS is_missing,
       l.latest AS latest_landed_at
FROM expected e LEFT JOIN landed l ON l.feed = e.feed AND l.file_date = e.file_date"""
)

GATE_AVAILABLE_FEEDS_SQL = (
    "WITH "
    + q.REQUESTS_RESOLVED
    + """,
td AS (SELECT DISTINCT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS d FROM fo_trades),
vd AS (SELECT DISTINCT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS d FROM fo_volatility),
bd AS (SELECT DISTINCT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS d FROM fo_ban_lines),
flags AS (
  SELECT request_date, trade_date, ban_date,
         trade_date IN (SELECT d FROM td WHERE d IS NOT NULL) AS has_trades,
         trade_date IN (SELECT d FROM vd WHERE d IS NOT NULL) AS has_volatility,
         ban_date IN (SELECT d FROM bd WHERE d IS NOT NULL) AS has_bans
  FROM resolved
)
SELECT *, CASE WHEN NOT has_trades AND NOT has_volatility THEN 'missing_both'
               WHEN NOT has_trades THEN 'missing_trades'
               WHEN NOT has_volatility THEN 'missing_volatility'
               WHEN NOT has_bans THEN 'ready_no_bans'
               ELSE 'ready' END AS status
FROM flags"""
)
