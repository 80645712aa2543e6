"""Jobs over the landed feeds: ingestion, the screen's filters and its scoring.

Each job is a function of ``(spark, tables_dir)`` reading the landed tables
in ``tables_dir``. The ``*_SQL`` constants state in DuckDB SQL, over the
same tables, what each job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.functions.dates import TRADES_NAME_DATE, VOLATILITY_NAME_DATE, file_date
from derivscreen.operators.calendar import TradingCalendar, calendar_for_dates
from derivscreen.operators.screen import (
    SCORED_COLUMNS,
    above_mean_volatility as above_mean,
    dedup_keep_last as keep_last,
    exclude_banned as drop_banned,
    join_trades_volatility as pair_feeds,
    liquid_monthly_futures as liquid_futures,
    mean_volatility_daily as daily_mean,
    percentile_scores as score,
)
from derivscreen.plans import sql_common as q
from derivscreen.session import run_folder
from derivscreen.sources import feeds
from derivscreen.sources.tables import read_table


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fo_trades")


def feed_calendar(spark: SparkSession, tables_dir: str) -> TradingCalendar:
    """Calendar spanning the trades feed's file dates."""
    holidays = feeds.holiday_dates(read_table(spark, tables_dir, "market_holidays"))
    dates = _trades(spark, tables_dir).select(file_date("src_file", TRADES_NAME_DATE).alias("d"))
    return calendar_for_dates(spark, holidays, dates, "d")


# Ingestion ---------------------------------------------------------------


def _archive_by_date(lines: DataFrame, landed: DataFrame, path: str) -> DataFrame:
    """Replace the partitions of all ``landed`` dates by their ``lines``; returns the archived table.

    Each date also gets a row without a file name, so that a date left
    without lines still replaces its old partition. Range partitioning keeps
    a date in few files, and splits a large one.
    """
    (
        lines.unionByName(landed.distinct(), allowMissingColumns=True)
        .repartitionByRange("trade_date", "src_file", "source_order")
        .sortWithinPartitions("trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(path)
    )
    archived = lines.sparkSession.read.schema(lines.schema).parquet(path)
    return archived.where(F.col("src_file").isNotNull()).select(*lines.columns)


def ingest_trades_feed(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Ingest every landed trades file into a typed contract table.

    Each file's latest copy is parsed; lines whose expiry is not a real
    ``yyyy-MM-dd`` date go to ``<archive>/quarantine`` with the raw value,
    the rest to ``<archive>/trades`` partitioned by trade date. Re-ingesting
    a date replaces its partition, also when none of its lines is usable any
    more. Returns the archived table.
    """
    archive = archive or run_folder(spark, "ingest_trades_feed")
    raw = _trades(spark, tables_dir)
    lines = feeds.current_trade_lines(
        raw, columns=["tckr_symb", "fin_instrm_tp", "xpry_dt", "ttl_tradg_vol"]
    ).select(
        "trade_date",
        "src_file",
        F.col("line_no").alias("source_order"),
        F.col("tckr_symb").alias("symbol"),
        feeds.strip_ws("fin_instrm_tp").alias("instrument_type"),
        feeds.parse_iso_date("xpry_dt").alias("contract_expiry"),
        F.col("ttl_tradg_vol").cast("bigint").alias("trade_volume"),
        F.col("xpry_dt").alias("raw_expiry"),
    )
    good = lines.where(F.col("contract_expiry").isNotNull()).select(*feeds.TRADES_COLUMNS)
    bad = lines.where(F.col("contract_expiry").isNull()).select(
        "trade_date", "src_file", "source_order", F.lit("bad_expiry").alias("rule"), "raw_expiry"
    )
    bad.write.mode("overwrite").parquet(f"{archive}/quarantine")
    landed = raw.select(file_date("src_file", TRADES_NAME_DATE).alias("trade_date"))
    return _archive_by_date(good, landed, f"{archive}/trades")


def ingest_volatility_feed(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Ingest every landed volatility file; archived under ``<archive>/volatility`` by trade date."""
    archive = archive or run_folder(spark, "ingest_volatility_feed")
    raw = read_table(spark, tables_dir, "fo_volatility")
    landed = raw.select(file_date("src_file", VOLATILITY_NAME_DATE).alias("trade_date"))
    return _archive_by_date(feeds.ingest_volatility(raw), landed, f"{archive}/volatility")


def parse_ban_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned symbols per ban date, skipping each file's title and first entry."""
    return feeds.parse_ban_lines(read_table(spark, tables_dir, "fo_ban_lines"))


# The screen's steps over every trade date --------------------------------


def liquid_monthly_futures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquid monthly stock futures of every trade date."""
    return liquid_futures(feeds.ingest_trades(_trades(spark, tables_dir)))


def mean_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean applicable daily volatility per trade date."""
    return daily_mean(feeds.ingest_volatility(read_table(spark, tables_dir, "fo_volatility")))


def above_mean_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility lines strictly above their trade date's mean."""
    return above_mean(feeds.ingest_volatility(read_table(spark, tables_dir, "fo_volatility")))


def _liquid(spark: SparkSession, tables_dir: str) -> DataFrame:
    from derivscreen.operators.screen import LIQUID_COLUMNS, liquid_predicate

    return feeds.ingest_trades(_trades(spark, tables_dir), where=liquid_predicate()).select(
        *LIQUID_COLUMNS
    )


def join_trades_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquid futures paired with their symbol's above-mean volatility lines."""
    vol = feeds.ingest_volatility(read_table(spark, tables_dir, "fo_volatility"))
    return pair_feeds(_liquid(spark, tables_dir), above_mean(vol))


def _after_ban(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, TradingCalendar]:
    cal = feed_calendar(spark, tables_dir)
    vol = feeds.ingest_volatility(read_table(spark, tables_dir, "fo_volatility"))
    joined = pair_feeds(_liquid(spark, tables_dir), above_mean(vol, cal))
    bans = feeds.parse_ban_lines(read_table(spark, tables_dir, "fo_ban_lines"))
    return drop_banned(joined, bans, cal), cal


def exclude_banned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined candidates minus symbols banned on the next open day."""
    return _after_ban(spark, tables_dir)[0]


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    after, cal = _after_ban(spark, tables_dir)
    candidates = after.drop("ban_date").checkpoint(eager=True)
    return score(candidates, group_bound=cal.n_days)


def percentile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-rank volume and volatility percentiles per trade date, score and band."""
    return _scored(spark, tables_dir)


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored row per trade date and symbol: the last in source order."""
    return keep_last(_scored(spark, tables_dir))


# What each job returns, in DuckDB SQL over the landed tables.
INGEST_TRADES_FEED_SQL = (
    "WITH "
    + q.INGEST_TRADES
    + """
SELECT trade_date, src_file, source_order, symbol, instrument_type, contract_expiry, trade_volume FROM trades"""
)
INGEST_VOLATILITY_FEED_SQL = "WITH " + q.INGEST_VOLATILITY + "\nSELECT * FROM vol"
PARSE_BAN_LINES_SQL = "WITH " + q.ban_list(1)[1:] + "\nSELECT ban_date, symbol FROM bans WHERE symbol IS NOT NULL"
LIQUID_MONTHLY_FUTURES_SQL = "WITH " + q.INGEST_TRADES + q.LIQUID + "\nSELECT * FROM liquid"
MEAN_VOLATILITY_DAILY_SQL = (
    "WITH "
    + q.INGEST_VOLATILITY
    + """
SELECT trade_date, avg(daily_volatility) AS mean_volatility, count(daily_volatility) AS n_values,
       count(*) AS n_lines
FROM vol GROUP BY trade_date"""
)
ABOVE_MEAN_VOLATILITY_SQL = "WITH " + q.INGEST_VOLATILITY + q.ABOVE_MEAN + "\nSELECT * FROM above"
JOIN_TRADES_VOLATILITY_SQL = (
    "WITH " + q.INGEST_TRADES + q.LIQUID + "," + q.INGEST_VOLATILITY + q.ABOVE_MEAN + q.JOINED
    + "\nSELECT * FROM joined"
)
EXCLUDE_BANNED_SQL = q.feed_screen_ctes() + "\nSELECT * FROM after_ban"
PERCENTILE_SCORES_SQL = q.feed_screen_ctes() + "\nSELECT " + ", ".join(SCORED_COLUMNS) + " FROM scored"
DEDUP_KEEP_LAST_SQL = q.feed_screen_ctes() + "\nSELECT " + ", ".join(SCORED_COLUMNS) + " FROM kept"
