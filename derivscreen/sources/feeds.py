"""Typed views of the three landed feeds.

A feed file can land more than once (a restatement). Only the latest copy
of each file counts, and a line repeated inside one copy counts once. The
latest copy is found with a per-file aggregate (one row per file copy,
broadcast after a size check) and applied as a semi-join, so a large file
is never gathered into one task; repeated lines are removed by a shuffle on
``(src_file, line_no)``.

Row-level filters may run before the de-duplication: copies of a line are
identical, so filtering first gives the same rows and shuffles less.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import (
    BANS_NAME_DATE,
    TRADES_NAME_DATE,
    VOLATILITY_NAME_DATE,
    file_date,
    parse_iso_date,
)
from derivscreen.functions.text import ban_symbol, strip_ws
from derivscreen.operators.joins import broadcast_small

def latest_copies(raw: DataFrame) -> DataFrame:
    """``(src_file, landed_at)`` of each file's latest landed copy."""
    return raw.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))


def keep_current(
    lines: DataFrame, raw: DataFrame, latest: DataFrame | None = None, repeats: bool = False
) -> DataFrame:
    """Rows of ``lines`` from their file's latest copy, one per ``(src_file, line_no)``.

    ``lines`` is ``raw`` or a row-filtered projection of it that still
    carries ``src_file``, ``landed_at`` and ``line_no``; the latest copy is
    always judged on the whole of ``raw``. Rows equal in ``src_file``,
    ``landed_at`` and ``line_no`` are copies of one line, so a ``distinct``
    over the projection (a hash aggregate) removes the repeats. With
    ``repeats`` they stay, for callers that take one line per key anyway.
    """
    if latest is None:
        latest = broadcast_small(latest_copies(raw))
    current = lines.join(latest, ["src_file", "landed_at"], "left_semi")
    return current if repeats else current.distinct()


def restrict_to_dates(raw: DataFrame, fmt: str, dates: DataFrame | None, date_col: str) -> DataFrame:
    """Rows whose file-name date is in ``dates[date_col]`` (all rows when ``dates`` is None).

    ``dates`` is a small date-keyed table; callers pass it already hinted
    for broadcast (see ``TradingCalendar.by_date``).
    """
    with_date = raw.withColumn(date_col, file_date("src_file", fmt))
    if dates is None:
        return with_date
    return with_date.join(dates.select(date_col), date_col, "left_semi")


def within_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Rows whose file name lies between the first and last of ``files``; the range reaches the Parquet scan."""
    first, last = files.agg(F.min("src_file"), F.max("src_file")).first()
    return raw.where(F.col("src_file").between(F.lit(first), F.lit(last)))


# Trades -------------------------------------------------------------------

TRADES_COLUMNS = [
    "trade_date",
    "src_file",
    "source_order",
    "symbol",
    "instrument_type",
    "contract_expiry",
    "trade_volume",
]


def _typed_trades(df: DataFrame) -> DataFrame:
    return df.select(
        "trade_date",
        "src_file",
        "landed_at",
        "line_no",
        F.col("line_no").alias("source_order"),
        F.col("tckr_symb").alias("symbol"),
        strip_ws("fin_instrm_tp").alias("instrument_type"),
        parse_iso_date("xpry_dt").alias("contract_expiry"),
        F.col("ttl_tradg_vol").cast("bigint").alias("trade_volume"),
    )


def ingest_trades(
    raw: DataFrame,
    dates: DataFrame | None = None,
    where: Column | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Current trades lines as a typed contract table.

    Lines whose expiry is not a real ``yyyy-MM-dd`` date are left out.
    ``dates`` (a ``trade_date`` column) limits the files read; ``where`` is
    an extra filter over the typed columns applied before de-duplication;
    ``latest`` the files' latest copies when already known.
    """
    scoped = restrict_to_dates(raw, TRADES_NAME_DATE, dates, "trade_date")
    typed = _typed_trades(scoped).where(F.col("contract_expiry").isNotNull())
    if where is not None:
        typed = typed.where(where)
    return keep_current(typed, scoped, latest).select(*TRADES_COLUMNS)


def scoped_latest_copies(
    raw: DataFrame, fmt: str, dates: DataFrame | None, date_col: str, keep: list[DataFrame] | None = None
) -> DataFrame:
    """Latest copy of each file whose name date is in ``dates``, with that date; measured and broadcast.

    The copies are persisted before their names are read: the optimizer
    would move the date filter to the feed's lines and parse each line's
    file name.
    """
    copies = latest_copies(raw).persist(StorageLevel.MEMORY_AND_DISK)
    if keep is not None:
        keep.append(copies)
    files = restrict_to_dates(copies, fmt, dates, date_col)
    return broadcast_small(files.select("src_file", date_col, "landed_at"), keep=keep)


def current_trade_lines(
    raw: DataFrame, dates: DataFrame | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Every current trades line with ``trade_date`` and its raw ``columns`` (all when None).

    Projecting before the de-duplication keeps the shuffle to the columns
    used (copies of a line are equal on any projection).
    """
    scoped = restrict_to_dates(raw, TRADES_NAME_DATE, dates, "trade_date")
    keep = ["trade_date", "src_file", "landed_at", "line_no"]
    if columns is not None:
        scoped_cols = scoped.select(*keep, *[c for c in columns if c not in keep])
    else:
        scoped_cols = scoped
    return keep_current(scoped_cols, scoped)


# Volatility ---------------------------------------------------------------

VOLATILITY_COLUMNS = ["trade_date", "src_file", "source_order", "symbol", "daily_volatility"]


def _typed_volatility(df: DataFrame) -> DataFrame:
    m = F.col("applicable_daily_vol")
    return df.select(
        "trade_date",
        "src_file",
        "landed_at",
        "line_no",
        F.col("line_no").alias("source_order"),
        "symbol",
        F.when(F.isnan(m), F.lit(None).cast("double")).otherwise(m).alias("daily_volatility"),
    )


def ingest_volatility(
    raw: DataFrame, dates: DataFrame | None = None, latest: DataFrame | None = None
) -> DataFrame:
    """Current volatility lines: symbol kept exactly, NaN turned into NULL."""
    scoped = restrict_to_dates(raw, VOLATILITY_NAME_DATE, dates, "trade_date")
    typed = _typed_volatility(scoped)
    return keep_current(typed, scoped, latest).select(*VOLATILITY_COLUMNS)


def current_volatility_lines(
    raw: DataFrame, dates: DataFrame | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Every current volatility line with ``trade_date`` and its raw ``columns`` (all when None)."""
    scoped = restrict_to_dates(raw, VOLATILITY_NAME_DATE, dates, "trade_date")
    keep = ["trade_date", "src_file", "landed_at", "line_no"]
    if columns is not None:
        scoped_cols = scoped.select(*keep, *[c for c in columns if c not in keep])
    else:
        scoped_cols = scoped
    return keep_current(scoped_cols, scoped)


# Ban list -----------------------------------------------------------------

# Ban-list lines skipped after each file's title line by default.
DEFAULT_BAN_SKIP_ROWS = 1


def parse_ban_lines(
    raw: DataFrame,
    skip_rows: int = DEFAULT_BAN_SKIP_ROWS,
    dates: DataFrame | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Banned symbols per ban date from raw ban-list lines.

    Blank lines are ignored. Of the rest, in ``line_no`` order, the title
    and the next ``skip_rows`` lines are skipped; every remaining line gives
    its symbol (see ``ban_symbol``). One row per distinct
    ``(ban_date, symbol)``.

    Positions come from a window per ban file; a ban file lists at most the
    market's derivative symbols, so each window stays small.
    """
    scoped = restrict_to_dates(raw, BANS_NAME_DATE, dates, "ban_date")
    lines = keep_current(
        scoped.where(~F.col("line").rlike(r"^\s*$")),
        scoped,
        latest,
    ).select("ban_date", "src_file", "landed_at", "line_no", "line")
    return (
        _ban_entries(lines, skip_rows)
        .select("ban_date", "symbol")
        .where(F.col("ban_date").isNotNull())
        .distinct()
    )


def _ban_entries(lines: DataFrame, skip_rows: int) -> DataFrame:
    """``lines`` past each file copy's title and first ``skip_rows`` entries, with their ``symbol``."""
    position = F.row_number().over(Window.partitionBy("src_file", "landed_at").orderBy("line_no"))
    entries = lines.withColumn("_pos", position).where(F.col("_pos") > F.lit(1 + skip_rows))
    return entries.withColumn("symbol", ban_symbol("line")).where(F.col("symbol").isNotNull())


# Feeds as earlier readers saw them ------------------------------------------
#
# ``versions`` names file copies: ``src_file``, ``landed_at`` and the reader's
# key columns. A copy that several readers saw gives its lines to each of them.


def trades_of_versions(raw: DataFrame, versions: DataFrame, where: Column | None = None) -> DataFrame:
    """Typed trades lines of the file copies in ``versions``, with the readers' keys."""
    typed = _typed_trades(raw.withColumn("trade_date", file_date("src_file", TRADES_NAME_DATE)))
    typed = typed.where(F.col("contract_expiry").isNotNull())
    if where is not None:
        typed = typed.where(where)
    return typed.join(versions, ["src_file", "landed_at"]).distinct()


def volatility_of_versions(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Typed volatility lines of the file copies in ``versions``, with the readers' keys."""
    typed = _typed_volatility(raw.withColumn("trade_date", file_date("src_file", VOLATILITY_NAME_DATE)))
    return typed.join(versions, ["src_file", "landed_at"]).distinct()


def bans_of_versions(raw: DataFrame, versions: DataFrame, skip_rows: int = DEFAULT_BAN_SKIP_ROWS) -> DataFrame:
    """Banned symbols in the file copies of ``versions``, with the readers' keys."""
    copies = versions.select("src_file", "landed_at").distinct()
    lines = raw.where(~F.col("line").rlike(r"^\s*$")).join(copies, ["src_file", "landed_at"], "left_semi").distinct()
    entries = _ban_entries(lines, skip_rows).join(versions, ["src_file", "landed_at"])
    return entries.select("symbol", *(c for c in versions.columns if c not in ("src_file", "landed_at"))).distinct()


# Holidays -----------------------------------------------------------------


def holiday_dates(raw: DataFrame) -> DataFrame:
    """Distinct listed holidays (``holiday``), padding removed; unparseable entries ignored."""
    return (
        raw.select(parse_iso_date(strip_ws("holiday_date")).alias("holiday"))
        .where(F.col("holiday").isNotNull())
        .distinct()
    )
