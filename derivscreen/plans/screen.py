"""The daily screen for any number of requested dates in one plan.

For each requested date: resolve its trading day and the next trading day
(whose ban list applies), keep liquid monthly stock futures and
above-average-volatility symbols of the trading day, join them, drop
banned symbols, rank volume and volatility as average-rank percentiles,
average them into a banded score, keep the last candidate per symbol in
source order and stamp the run dates.

The screen is computed once per trading day and fanned out to every
request that resolves to it (a Saturday, Sunday and Monday request share
Monday's rows).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.functions.dates import (
    BANS_NAME_DATE,
    TRADES_NAME_DATE,
    VOLATILITY_NAME_DATE,
    file_date,
    next_expiry,
)
from derivscreen.functions.text import fold_symbol
from derivscreen.operators.calendar import (
    TradingCalendar,
    calendar_for_dates,
    resolve_feed_dates,
)
from derivscreen.operators.screen import (
    above_mean_volatility,
    dedup_keep_last,
    exclude_banned,
    join_trades_volatility,
    liquid_predicate,
    percentile_scores,
    LIQUID_COLUMNS,
)
from derivscreen.sources.feeds import (
    DEFAULT_BAN_SKIP_ROWS,
    holiday_dates,
    ingest_trades,
    scoped_latest_copies,
    ingest_volatility,
    parse_ban_lines,
    within_files,
)
from derivscreen.plans.sql_common import screen_sql
from derivscreen.sources.tables import read_table

RESULT_COLUMNS = [
    "symbol",
    "trade_volume",
    "daily_volatility",
    "percentile_volume",
    "percentile_volatility",
    "average_percentile",
    "average_percentile_desc",
    "expiry_date",
    "processed_timestamp",
    "request_date",
]
READY_STATUSES = ("ready", "ready_no_bans")


@dataclass
class ScreenInputs:
    """The landed tables a screen reads."""

    trades: DataFrame
    volatility: DataFrame
    ban_lines: DataFrame
    holidays: DataFrame
    requests: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ScreenInputs":
        return cls(
            trades=read_table(spark, tables_dir, "fo_trades"),
            volatility=read_table(spark, tables_dir, "fo_volatility"),
            ban_lines=read_table(spark, tables_dir, "fo_ban_lines"),
            holidays=holiday_dates(read_table(spark, tables_dir, "market_holidays")),
            requests=read_table(spark, tables_dir, "screen_requests"),
        )


def effective_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_date`` with the ``run_date`` of its latest request.

    Latest means the largest ``(requested_at, request_id)``.
    """
    latest = F.max(F.struct("requested_at", "request_id", "run_date")).alias("_latest")
    return requests.groupBy("request_date").agg(latest).select(
        "request_date", F.col("_latest.run_date").alias("run_date")
    )


def feed_availability(
    resolved: DataFrame, trade_files: DataFrame, vol_files: DataFrame, ban_files: DataFrame
) -> DataFrame:
    """Whether each resolved date has trades, volatility and ban files, and the resulting status.

    The ``*_files`` tables list the landed files of the resolved dates (one
    row per file, with its name date), so no feed is scanned again.
    """

    def flag(files: DataFrame, date_col: str, name: str) -> DataFrame:
        return files.select(date_col).distinct().withColumn(name, F.lit(True))

    flagged = (
        resolved.join(flag(trade_files, "trade_date", "_has_trades"), "trade_date", "left")
        .join(flag(vol_files, "trade_date", "_has_vol"), "trade_date", "left")
        .join(flag(ban_files, "ban_date", "_has_bans"), "ban_date", "left")
        .select(
            "request_date",
            "trade_date",
            "ban_date",
            F.coalesce("_has_trades", F.lit(False)).alias("has_trades"),
            F.coalesce("_has_vol", F.lit(False)).alias("has_volatility"),
            F.coalesce("_has_bans", F.lit(False)).alias("has_bans"),
        )
    )
    status = (
        F.when(~F.col("has_trades") & ~F.col("has_volatility"), "missing_both")
        .when(~F.col("has_trades"), "missing_trades")
        .when(~F.col("has_volatility"), "missing_volatility")
        .when(~F.col("has_bans"), "ready_no_bans")
        .otherwise("ready")
    )
    return flagged.withColumn("status", status)


RESULT_SCHEMA = (
    "symbol string, trade_volume bigint, daily_volatility double, percentile_volume int, "
    "percentile_volatility int, average_percentile int, average_percentile_desc string, "
    "expiry_date date, processed_timestamp date, request_date date"
)


class DailyScreen:
    """Lazily built stages of one screen run.

    Each stage is a DataFrame attribute, so reports can reuse the exact
    rows the screen used (``liquid``, ``above_mean``, ``joined``,
    ``after_ban``, ``scored``, ``kept``, ``result``) and ``gate`` records why
    a date produced no rows.
    """

    @staticmethod
    def result_schema() -> str:
        return RESULT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        inputs: ScreenInputs,
        skip_rows: int = DEFAULT_BAN_SKIP_ROWS,
        expiry_from: str = "run_date",
        scorer=percentile_scores,
        fold_symbols: bool = False,
    ) -> None:
        if expiry_from not in ("run_date", "request_date"):
            raise ValueError("expiry_from must be 'run_date' or 'request_date'")
        self.spark = spark
        self.inputs = inputs
        self._held: list[DataFrame] = []
        self.skip_rows = skip_rows
        self.expiry_from = expiry_from
        self.scorer = scorer
        self.fold_symbols = fold_symbols

    @cached_property
    def calendar(self) -> TradingCalendar:
        cal = calendar_for_dates(self.spark, self.inputs.holidays, self.inputs.requests, "request_date")
        self._held.append(cal.df)
        return cal

    def release(self) -> None:
        """Drop the tables this run keeps in the session cache, once its results are written."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    @cached_property
    def resolved(self) -> DataFrame:
        """``request_date, trade_date, ban_date, run_date`` per distinct requested date.

        Nearly every later step reads these few rows, so they are stored:
        otherwise each use would resolve the dates again, and the plans
        would hold those steps many times over.
        """
        runs = effective_requests(self.inputs.requests)
        resolved = (
            resolve_feed_dates(runs.select("request_date"), self.calendar)
            .join(runs, "request_date")
            .select("request_date", "trade_date", "ban_date", "run_date")
            .checkpoint(eager=True)
        )
        return self.calendar.by_date(resolved, "request_date")

    @cached_property
    def gate(self) -> DataFrame:
        return feed_availability(self.resolved, self.trade_files, self.volatility_files, self.ban_files)

    @cached_property
    def trade_dates(self) -> DataFrame:
        return self.calendar.by_date(self.resolved.select("trade_date").distinct(), "trade_date")

    @cached_property
    def ban_dates(self) -> DataFrame:
        return self.calendar.by_date(self.resolved.select("ban_date").distinct(), "ban_date")

    @cached_property
    def trade_files(self) -> DataFrame:
        """Latest copy of every trades file of the resolved trading days."""
        return scoped_latest_copies(
            self.inputs.trades, TRADES_NAME_DATE, self.trade_dates, "trade_date", keep=self._held
        )

    @cached_property
    def volatility_files(self) -> DataFrame:
        return scoped_latest_copies(
            self.inputs.volatility, VOLATILITY_NAME_DATE, self.trade_dates, "trade_date", keep=self._held
        )

    @cached_property
    def ban_files(self) -> DataFrame:
        return scoped_latest_copies(
            self.inputs.ban_lines, BANS_NAME_DATE, self.ban_dates, "ban_date", keep=self._held
        )

    @cached_property
    def trades(self) -> DataFrame:
        """The trades table between the first and last file that the resolved days need."""
        return within_files(self.inputs.trades, self.trade_files)

    @cached_property
    def liquid(self) -> DataFrame:
        trades = ingest_trades(
            self.trades, self.trade_dates, where=liquid_predicate(),
            latest=self.trade_files.select("src_file", "landed_at"),
        )
        return trades.select(*LIQUID_COLUMNS)

    @cached_property
    def volatility(self) -> DataFrame:
        return ingest_volatility(
            within_files(self.inputs.volatility, self.volatility_files),
            self.trade_dates,
            latest=self.volatility_files.select("src_file", "landed_at"),
        )

    @cached_property
    def above_mean(self) -> DataFrame:
        return above_mean_volatility(self.volatility, self.calendar)

    @cached_property
    def bans(self) -> DataFrame:
        return parse_ban_lines(
            self.inputs.ban_lines, self.skip_rows, dates=self.ban_dates,
            latest=self.ban_files.select("src_file", "landed_at"),
        )

    @cached_property
    def joined(self) -> DataFrame:
        # Small (liquid futures with above-mean volatility) and read by the
        # ban step, the stage counts and the ban report: keep it for the run.
        joined = join_trades_volatility(self.liquid, self.above_mean).persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(joined)
        return joined

    @cached_property
    def after_ban(self) -> DataFrame:
        return exclude_banned(self.joined, self.bans, self.calendar, keep=self._held)

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidates after the ban filter, materialised once for the run."""
        candidates = self.after_ban.drop("ban_date").persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(candidates)
        return candidates

    @cached_property
    def scored(self) -> DataFrame:
        # Materialise the candidates once (memory, spilling to disk; lost
        # blocks are recomputed): the ranking measures them before choosing
        # its plan, then reads them again.
        return self.scorer(self.candidates, group_bound=self.calendar.n_days)

    @cached_property
    def kept(self) -> DataFrame:
        """The last candidate per day and symbol; with ``fold_symbols``, case and accents make no difference."""
        if not self.fold_symbols:
            return dedup_keep_last(self.scored)
        keyed = self.scored.withColumn("_key", fold_symbol("symbol", strip=False))
        return dedup_keep_last(keyed, key=["trade_date", "_key"]).drop("_key")

    @cached_property
    def ready(self) -> DataFrame:
        """Resolved dates whose required feeds landed."""
        ready = (
            self.gate.where(F.col("status").isin(*READY_STATUSES))
            .select("request_date")
            .join(self.resolved, "request_date")
        )
        return self.calendar.by_date(ready, "request_date")

    @cached_property
    def result(self) -> DataFrame:
        stamp_from = F.col(self.expiry_from)
        return self.kept.join(self.ready, "trade_date").select(
            "symbol",
            "trade_volume",
            "daily_volatility",
            "percentile_volume",
            "percentile_volatility",
            "average_percentile",
            "average_percentile_desc",
            next_expiry(stamp_from).alias("expiry_date"),
            F.col("run_date").alias("processed_timestamp"),
            "request_date",
        )


def daily_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored screen of every requested date, one row per symbol and request date."""
    return DailyScreen(spark, ScreenInputs.load(spark, tables_dir)).result


def backfill_screen_request_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily screen with expiry stamped from each request date (for backfills)."""
    return DailyScreen(spark, ScreenInputs.load(spark, tables_dir), expiry_from="request_date").result


def daily_screen_full_ban(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily screen honouring every ban-list entry (only the title line skipped)."""
    return DailyScreen(spark, ScreenInputs.load(spark, tables_dir), skip_rows=0).result


# What the three screens return, stated in DuckDB SQL over the landed tables.
DAILY_SCREEN_SQL = screen_sql()
BACKFILL_SCREEN_REQUEST_EXPIRY_SQL = screen_sql(expiry_from="request_date")
DAILY_SCREEN_FULL_BAN_SQL = screen_sql(skip_rows=0)


# Stages counted per requested date, in screen order.
STAGES = [
    "trades_read",
    "trades_liquid",
    "volatility_read",
    "volatility_above_mean",
    "bans",
    "joined",
    "after_ban",
    "written",
]


def screen_stage_counts(run: DailyScreen) -> DataFrame:
    """Rows surviving each stage of ``run`` per requested date; every stage present (0 when empty).

    Each feed is counted in one pass (rows read and rows kept side by
    side); the joined and post-ban counts come from the tables the run
    already keeps.
    """
    from derivscreen.operators.screen import _EXACT

    trades = ingest_trades(
        run.trades, run.trade_dates, latest=run.trade_files.select("src_file", "landed_at")
    )
    trade_counts = trades.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("trades_read"),
        F.count(F.when(liquid_predicate(), 1)).alias("trades_liquid"),
    )
    v = F.col("daily_volatility")
    vol = run.volatility
    stats = run.calendar.by_date(
        vol.groupBy("trade_date").agg(
            F.sum(v.cast(_EXACT)).alias("_sum"), F.count(v).cast("decimal(12,0)").alias("_n")
        ),
        "trade_date",
    )
    vol_counts = vol.join(stats, "trade_date").groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("volatility_read"),
        F.count(F.when(v.cast(_EXACT) * F.col("_n") > F.col("_sum"), 1)).alias("volatility_above_mean"),
    )
    joined_counts = run.joined.groupBy("trade_date").agg(F.count(F.lit(1)).alias("joined"))
    kept_counts = run.candidates.groupBy("trade_date").agg(F.count(F.lit(1)).alias("after_ban"))
    ban_counts = run.bans.groupBy("ban_date").agg(F.count(F.lit(1)).alias("bans"))
    written = run.result.groupBy("request_date").agg(F.count(F.lit(1)).alias("written"))

    def per_day(df: DataFrame, key: str) -> DataFrame:
        return run.calendar.by_date(df, key)

    wide = (
        run.resolved.select("request_date", "trade_date", "ban_date")
        .join(per_day(trade_counts, "trade_date"), "trade_date", "left")
        .join(per_day(vol_counts, "trade_date"), "trade_date", "left")
        .join(per_day(joined_counts, "trade_date"), "trade_date", "left")
        .join(per_day(kept_counts, "trade_date"), "trade_date", "left")
        .join(per_day(ban_counts, "ban_date"), "ban_date", "left")
        .join(per_day(written, "request_date"), "request_date", "left")
    )
    return wide.select(
        "request_date",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in STAGES])
        ).alias("_s"),
    ).select("request_date", "_s.stage", F.coalesce("_s.n", F.lit(0)).cast("bigint").alias("row_count"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each stage of the screen per requested date, as a table."""
    return screen_stage_counts(DailyScreen(spark, ScreenInputs.load(spark, tables_dir)))


STAGE_COUNTS_SQL = (
    screen_sql().replace("\nSELECT k.symbol", ",\nscreen AS (SELECT k.symbol", 1)
    + """),
counts AS (
  SELECT r.request_date, 'trades_read' AS stage, count(*) AS n FROM resolved r JOIN trades t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT r.request_date, 'trades_liquid', count(*) FROM resolved r JOIN liquid t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT r.request_date, 'volatility_read', count(*) FROM resolved r JOIN vol t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT r.request_date, 'volatility_above_mean', count(*) FROM resolved r JOIN above t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT r.request_date, 'bans', count(*) FROM resolved r JOIN bans t ON t.ban_date = r.ban_date WHERE t.symbol IS NOT NULL GROUP BY 1
  UNION ALL SELECT r.request_date, 'joined', count(*) FROM resolved r JOIN joined t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT r.request_date, 'after_ban', count(*) FROM resolved r JOIN after_ban t ON t.trade_date = r.trade_date GROUP BY 1
  UNION ALL SELECT request_date, 'written', count(*) FROM screen GROUP BY 1
),
frame AS (
  SELECT request_date, unnest(['trades_read', 'trades_liquid', 'volatility_read', 'volatility_above_mean',
                               'bans', 'joined', 'after_ban', 'written']) AS stage
  FROM resolved
)
SELECT f.request_date, f.stage, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM frame f LEFT JOIN counts c ON c.request_date = f.request_date AND c.stage = f.stage"""
)
