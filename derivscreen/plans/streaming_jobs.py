"""Streaming jobs over the landed tables.

Each landed table is read as a file stream; a table stored as one Parquet
file is addressed by a glob that matches only that file, because a file
stream source watches a folder. State and results live in a new folder
under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


from derivscreen.plans import sql_common as q
from derivscreen.plans.feed_jobs import INGEST_TRADES_FEED_SQL
from derivscreen.session import run_folder
from derivscreen.sources import feeds
from derivscreen.sources.tables import read_table, table_path
from derivscreen.streaming.archive import CopyArchive, archived_trades, run_archive
from derivscreen.streaming.landings import run_landing_status
from derivscreen.streaming.missing_feeds import MissingFeedAlerts
from derivscreen.streaming.screen import FEED_TABLES, SCREEN_COLUMNS, StreamingScreen


def stream_source(tables_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``: its folder, or a glob matching its single file."""
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def streaming_feed_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running landing status per feed and file date, kept by a streaming aggregation."""
    folder = run_folder(spark, "streaming_feed_manifest")
    schema = read_table(spark, tables_dir, "feed_landings").schema
    return run_landing_status(
        spark, stream_source(tables_dir, "feed_landings"), schema, f"{folder}/status", f"{folder}/checkpoint"
    )


def streaming_missing_feed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that had not landed by their deadline, raised while download attempts arrive."""
    folder = run_folder(spark, "streaming_missing_feed_alerts")
    schema = read_table(spark, tables_dir, "feed_landings").schema
    holidays = feeds.holiday_dates(read_table(spark, tables_dir, "market_holidays"))
    alerts = MissingFeedAlerts(spark, f"{folder}/alerts", schema, holidays)
    return alerts.run(stream_source(tables_dir, "feed_landings"), f"{folder}/checkpoint")


def streaming_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive landed trades files as they arrive, keeping each file's latest copy; returns the archive."""
    folder = run_folder(spark, "streaming_raw_archive")
    schema = read_table(spark, tables_dir, "fo_trades").schema
    archive = CopyArchive(spark, f"{folder}/archive", "trades", schema)
    run_archive(spark, stream_source(tables_dir, "fo_trades"), schema, archive, f"{folder}/checkpoint")
    return archived_trades(archive)


def streaming_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen every trade date as its trades, volatility and ban files land; returns the final rows."""
    folder = run_folder(spark, "streaming_screen")
    schemas = {
        feed: StructType([f for f in read_table(spark, tables_dir, table).schema if f.name in SCREEN_COLUMNS[feed]])
        for feed, table in FEED_TABLES.items()
    }
    holidays = feeds.holiday_dates(read_table(spark, tables_dir, "market_holidays"))
    job = StreamingScreen(spark, f"{folder}/state", schemas, holidays)
    sources = {feed: stream_source(tables_dir, table) for feed, table in FEED_TABLES.items()}
    return job.run(sources, f"{folder}/checkpoint")


# What each job returns, in DuckDB SQL over the landed tables.
STREAMING_FEED_MANIFEST_SQL = """
SELECT feed, file_date, count(*) AS attempts, bool_or(http_status = 200) AS landed,
       count(DISTINCT CASE WHEN http_status = 200 THEN (src_file, landed_at) END) AS copies,
       min(landed_at) FILTER (WHERE http_status = 200) AS first_landed_at,
       max(landed_at) FILTER (WHERE http_status = 200) AS last_landed_at,
       arg_max(http_status, (landed_at, landing_id)) AS last_status
FROM feed_landings GROUP BY feed, file_date"""

STREAMING_MISSING_FEED_ALERTS_SQL = (
    "WITH "
    + q.HOLIDAYS
    + q.open_days("SELECT min(file_date) FROM feed_landings", "SELECT max(landed_at) FROM feed_landings")
    + """,
due AS (
  SELECT f.feed, o.d AS file_date, CAST(o.d AS TIMESTAMP) + INTERVAL 1 DAY * (f.feed <> 'bans')::INT AS deadline
  FROM (SELECT feed, min(file_date) AS first FROM feed_landings
        WHERE feed IN ('trades', 'volatility', 'bans') GROUP BY feed) f
  JOIN open_days o ON o.d >= f.first
)
SELECT d.feed, d.file_date, d.deadline,
       arg_max(l.http_status, (l.landed_at, l.landing_id)) FILTER (WHERE l.landed_at < d.deadline) AS last_status,
       min(l.landed_at) FILTER (WHERE l.http_status = 200) AS landed_at
FROM due d LEFT JOIN feed_landings l ON l.feed = d.feed AND l.file_date = d.file_date
WHERE d.deadline <= (SELECT max(landed_at) FROM feed_landings)
GROUP BY ALL
HAVING coalesce(min(l.landed_at) FILTER (WHERE l.http_status = 200) >= d.deadline, true)"""
)

STREAMING_RAW_ARCHIVE_SQL = INGEST_TRADES_FEED_SQL


def _per_trade_date_requests_sql() -> str:
    trade_dates = (
        "SELECT DISTINCT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS d "
        "FROM fo_trades"
    )
    screen = q.screen_sql()
    screen = screen.replace(
        """req AS (
  SELECT request_date, run_date FROM screen_requests
  QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY requested_at DESC, request_id DESC) = 1
)""",
        f"req AS (SELECT d AS request_date, d AS run_date FROM ({trade_dates}) WHERE d IS NOT NULL)",
    )
    return screen.replace("SELECT min(request_date) FROM screen_requests", f"SELECT min(d) FROM ({trade_dates})").replace(
        "SELECT max(request_date) FROM screen_requests", f"SELECT max(d) FROM ({trade_dates})"
    )


STREAMING_SCREEN_SQL = _per_trade_date_requests_sql()


