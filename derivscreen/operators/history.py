"""The stored result history: typing, upsert logic, latest view and constraints.

Stored rows keep the layout of the monthly result files: dates as
``yyyy-MM-dd`` text, percentiles as integers and a ``year_month`` folder
key. The functions here are pure DataFrame steps; ``sources.history``
reads and writes the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derivscreen.functions.dates import parse_iso_date, year_month
from derivscreen.functions.scoring import BANDS, score_band
from derivscreen.functions.text import fold_symbol
from derivscreen.operators.joins import broadcast_small

# Columns of a stored result row, in file order.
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
HISTORY_COLUMNS = RESULT_COLUMNS + ["year_month"]
DATE_COLUMNS = ["expiry_date", "processed_timestamp", "request_date"]
HISTORY_KEY = ["symbol", "request_date"]

# Relational result table: column order and types of each stored row.
TABLE_COLUMNS = [
    ("symbol", "string"),
    ("request_date", "date"),
    ("expiry_date", "date"),
    ("processed_timestamp", "timestamp"),
    ("daily_volatility", "decimal(10,4)"),
    ("trade_volume", "bigint"),
    ("percentile_volume", "int"),
    ("percentile_volatility", "int"),
    ("average_percentile", "decimal(5,2)"),
    ("average_percentile_desc", "string"),
]

# Constraint limits of the result table.
SYMBOL_MAX_LENGTH = 50
DESC_MAX_LENGTH = 20
PERCENTILE_MIN, PERCENTILE_MAX = 0, 100

# Yearly partitions of the result table: name and first year not included.
YEAR_PARTITIONS = [("p_2024", 2025), ("p_2025", 2026), ("p_2026", 2027)]
LAST_PARTITION = "p_max"


def parse_history(stored: DataFrame) -> DataFrame:
    """Stored rows with the three date columns parsed (NULL when not ``yyyy-MM-dd``)."""
    return stored.select(
        *[parse_iso_date(c).alias(c) if c in DATE_COLUMNS else F.col(c) for c in HISTORY_COLUMNS]
    )


def with_year_month(batch: DataFrame) -> DataFrame:
    """Screen rows with their history folder key (``yyyyMM`` of ``request_date``)."""
    return batch.withColumn("year_month", year_month("request_date"))


def anti_join_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose ``(symbol, request_date)`` no batch row has (exact match).

    The batch's keys are broadcast after measuring them; stored rows with a
    NULL key never match and are kept.
    """
    keys = broadcast_small(batch.select(*HISTORY_KEY).distinct())
    return history.join(keys, HISTORY_KEY, "left_anti").select(*history.columns)


def upsert_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History after an upsert: every batch row plus the stored rows it does not replace.

    Nothing is deleted: a symbol that no longer passes keeps its stored row.
    """
    kept = anti_join_history(history, batch)
    return kept.unionByName(with_year_month(batch).select(*kept.columns))


def max_date_per_symbol(history: DataFrame) -> DataFrame:
    """Newest parsed request date per non-null symbol, with the symbol's stored row count."""
    return (
        history.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("request_date").alias("latest_request_date"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("latest_request_date").isNotNull())
    )


def latest_per_symbol(history: DataFrame) -> DataFrame:
    """Every stored row on its symbol's newest request date.

    A grouped maximum per symbol joined back as a semi-join, so a symbol's
    rows are never gathered into one task.
    """
    valid = history.where(F.col("symbol").isNotNull() & F.col("request_date").isNotNull())
    newest = broadcast_small(
        valid.groupBy("symbol").agg(F.max("request_date").alias("request_date"))
    )
    return valid.join(newest, ["symbol", "request_date"], "left_semi")


def year_partition(request_date: Column) -> Column:
    """Yearly partition name of the result table for a request date."""
    year = F.year(request_date)
    expr = None
    for name, below in YEAR_PARTITIONS:
        expr = F.when(year < below, name) if expr is None else expr.when(year < below, name)
    return expr.otherwise(LAST_PARTITION)


def conform(batch: DataFrame, *others: str) -> DataFrame:
    """Screen rows renamed, typed and ordered as the relational result table, then ``others`` as they are.

    ``processed_timestamp`` becomes midnight of the processed date,
    ``daily_volatility`` is rounded half up to four decimals and
    ``average_percentile`` becomes ``decimal(5,2)``.
    """
    out = []
    for name, kind in TABLE_COLUMNS:
        c = F.col(name)
        if name == "daily_volatility":
            c = F.round(c, 4)
        out.append(c.cast(kind).alias(name))
    return batch.select(*out, *others)


def unstorable_volatility(volatility: Column) -> Column:
    """Whether a present volatility is NaN or, rounded to four decimals, too large for ``decimal(10,4)``."""
    return F.isnan(volatility) | (F.abs(volatility) >= 999_999.99995)


def _rule(broken: Column, name: str) -> Column:
    return F.when(broken, F.lit(name))


def violation_rules(df: DataFrame, date_columns_are_text: bool = True) -> Column:
    """Sorted, distinct list of the table constraints a stored row breaks (without duplicates)."""
    rules = []
    for c in RESULT_COLUMNS:
        missing = F.col(c).isNull()
        if c in DATE_COLUMNS and date_columns_are_text:
            missing = parse_iso_date(c).isNull()
        rules.append(_rule(missing, f"null_{c}"))
    pct = ["percentile_volume", "percentile_volatility", "average_percentile"]
    rules.append(
        _rule(
            F.greatest(*[~F.col(p).between(PERCENTILE_MIN, PERCENTILE_MAX) for p in pct]),
            "percentile_range",
        )
    )
    rules.append(_rule(F.col("daily_volatility") < 0, "negative_volatility"))
    rules.append(_rule(F.col("trade_volume") < 0, "negative_volume"))
    rules.append(_rule(F.length("symbol") > SYMBOL_MAX_LENGTH, "symbol_too_long"))
    rules.append(_rule(F.length("average_percentile_desc") > DESC_MAX_LENGTH, "desc_too_long"))
    return F.array_compact(F.array(*rules))


def duplicate_keys(df: DataFrame, date_col: str = "request_date") -> DataFrame:
    """``(date_col, _key)`` groups of more than one row, symbols compared ignoring case and accents."""
    keyed = df.where(F.col("symbol").isNotNull()).select(
        F.col(date_col), fold_symbol("symbol", strip=False).alias("_key")
    )
    return keyed.groupBy(date_col, "_key").count().where(F.col("count") > 1).select(date_col, "_key")


def validate(history: DataFrame, dates_as_text: bool = True) -> DataFrame:
    """Every stored row that breaks a constraint, with all its broken rules sorted.

    ``duplicate_key`` marks rows sharing ``request_date`` and a symbol equal
    under case- and accent-insensitive comparison; the colliding keys come
    from an aggregate joined back, so no key is gathered into one task.
    ``dates_as_text`` is False for screen rows, whose dates are typed.
    """
    dups = broadcast_small(duplicate_keys(history).withColumn("_dup", F.lit(True)))
    flagged = history.withColumn("_key", fold_symbol("symbol", strip=False)).join(
        dups, ["request_date", "_key"], "left"
    )
    rules = F.array_union(
        violation_rules(flagged, dates_as_text),
        F.array_compact(F.array(_rule(F.col("_dup").isNotNull(), "duplicate_key"))),
    )
    return (
        flagged.withColumn("violations", F.array_sort(F.array_distinct(rules)))
        .where(F.size("violations") > 0)
        .select("symbol", "request_date", "trade_volume", "daily_volatility", "percentile_volume",
                "violations")
    )


def band_label_mismatches(history: DataFrame) -> DataFrame:
    """Stored rows whose score or band disagrees with the scoring rules."""
    expected_avg = F.ceil((F.col("percentile_volume") + F.col("percentile_volatility")) / F.lit(2.0))
    return (
        history.select(
            "symbol",
            "request_date",
            "average_percentile",
            "average_percentile_desc",
            expected_avg.cast("bigint").alias("expected_average"),
            score_band("average_percentile").alias("expected_desc"),
        )
        .where(
            ~F.col("average_percentile_desc").eqNullSafe(F.col("expected_desc"))
            | ~F.col("average_percentile").eqNullSafe(F.col("expected_average"))
        )
    )


def colliding_keys(history: DataFrame) -> DataFrame:
    """Groups of stored rows equal on ``request_date`` and the stripped, accent- and case-folded symbol."""
    keyed = history.where(F.col("symbol").isNotNull()).withColumn("symbol_key", fold_symbol("symbol"))
    # One aggregation, so that groups without a date are kept like all others.
    return (
        keyed.groupBy("request_date", "symbol_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*history.columns)).alias("n_distinct_rows"),
            F.array_sort(F.collect_set("symbol")).alias("symbols"),
        )
        .where(F.col("n_rows") > 1)
    )


__all__ = [
    "BANDS",
    "anti_join_history",
    "band_label_mismatches",
    "colliding_keys",
    "conform",
    "latest_per_symbol",
    "max_date_per_symbol",
    "parse_history",
    "upsert_rows",
    "validate",
    "with_year_month",
    "year_partition",
]
