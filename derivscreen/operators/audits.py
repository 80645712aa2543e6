"""Data-quality checks of the landed feeds, the holiday list and the requests.

Each check returns one row per offending line and rule, so findings can be
reviewed, counted or written beside the clean tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import parse_iso_date
from derivscreen.functions.text import strip_ws
from derivscreen.operators.calendar import TradingCalendar
from derivscreen.operators.joins import broadcast_small

# Largest gap between an applicable volatility and max(E, K) treated as equal.
APPLICABLE_TOLERANCE = 0.00005
# Volatility columns that may not be negative: D, E, F, J, K, L, M, N.
NON_NEGATIVE_VOLATILITY = [
    "prev_underlying_vol",
    "underlying_daily_vol",
    "underlying_annual_vol",
    "prev_futures_vol",
    "futures_daily_vol",
    "futures_annual_vol",
    "applicable_daily_vol",
    "applicable_annual_vol",
]


def _findings(df: DataFrame, keep: list[str], rules: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """Explode ``(rule, broken, raw_value)`` checks into one row per broken rule."""
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                broken.alias("broken"),
                (raw if raw is not None else F.lit(None).cast("string")).alias("raw_value"),
            )
            for name, broken, raw in rules
        ]
    )
    return (
        df.select(*keep, F.explode(checks).alias("_c"))
        .where(F.col("_c.broken"))
        .select(*keep, "_c.rule", "_c.raw_value")
    )


def _padded(c: str) -> Column:
    return F.col(c).rlike(r"^\s|\s$")


def bad_trade_lines(lines: DataFrame) -> DataFrame:
    """Current trades lines that cannot be used as delivered, one row per line and rule."""
    return _findings(
        lines,
        ["src_file", "line_no"],
        [
            ("bad_expiry", parse_iso_date("xpry_dt").isNull(), F.col("xpry_dt")),
            ("null_symbol", F.col("tckr_symb").isNull(), None),
            ("padded_symbol", F.coalesce(_padded("tckr_symb"), F.lit(False)), F.col("tckr_symb")),
            ("null_volume", F.col("ttl_tradg_vol").isNull(), None),
            ("padded_type", F.coalesce(_padded("fin_instrm_tp"), F.lit(False)), F.col("fin_instrm_tp")),
        ],
    )


def repeated_lines(raw: DataFrame, feed: str) -> DataFrame:
    """Lines ingested more than once: groups of equal ``(src_file, landed_at, line_no)``."""
    return (
        raw.groupBy("src_file", "landed_at", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), "src_file", "landed_at", "line_no", "copies")
    )


def restated_changes(raw: DataFrame, value: str = "ttl_tradg_vol") -> DataFrame:
    """Lines whose ``value`` changed between a file's last two landed copies."""
    copies = raw.select("src_file", "landed_at").distinct()
    newest_first = Window.partitionBy("src_file").orderBy(F.col("landed_at").desc())
    last_two = broadcast_small(
        copies.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") <= 2)
    )
    pairs = broadcast_small(
        last_two.groupBy("src_file")
        .agg(
            F.max(F.when(F.col("_n") == 1, F.col("landed_at"))).alias("latest_landed_at"),
            F.max(F.when(F.col("_n") == 2, F.col("landed_at"))).alias("prev_landed_at"),
        )
        .where(F.col("prev_landed_at").isNotNull())
    )
    lines = raw.select("src_file", "landed_at", "line_no", F.col(value).cast("bigint").alias("v")).distinct()
    latest = lines.join(
        pairs.select("src_file", F.col("latest_landed_at").alias("landed_at")), ["src_file", "landed_at"],
        "left_semi",
    ).select("src_file", "line_no", F.col("v").alias("latest_volume"))
    prev = lines.join(
        pairs.select("src_file", F.col("prev_landed_at").alias("landed_at")), ["src_file", "landed_at"],
        "left_semi",
    ).select("src_file", "line_no", F.col("v").alias("prev_volume"), F.lit(True).alias("_in_prev"))
    latest = latest.withColumn("_in_latest", F.lit(True))
    change = (
        F.when(F.col("_in_prev").isNull(), "added")
        .when(F.col("_in_latest").isNull(), "removed")
        .when(~F.col("prev_volume").eqNullSafe(F.col("latest_volume")), "changed")
    )
    return (
        latest.join(prev, ["src_file", "line_no"], "full")
        .join(pairs, "src_file")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("src_file", "line_no", "prev_landed_at", "latest_landed_at", "prev_volume",
                "latest_volume", "change")
    )


def late_landings(landings: DataFrame) -> DataFrame:
    """Landed files that arrived after the day they describe (bans: after the evening before)."""
    landed = landings.where(F.col("http_status") == 200)
    due = F.when(F.col("feed") == "bans", F.date_sub("file_date", 1)).otherwise(F.col("file_date"))
    first = broadcast_small(landed.groupBy("src_file").agg(F.min("landed_at").alias("_first")))
    return (
        landed.join(first, "src_file")
        .select(
            "landing_id",
            "feed",
            "src_file",
            "file_date",
            "landed_at",
            F.datediff(F.to_date("landed_at"), due).alias("days_late"),
            (F.col("landed_at") > F.col("_first")).alias("is_restatement"),
        )
        .where(F.col("days_late") > 0)
    )


def volatility_line_checks(lines: DataFrame) -> DataFrame:
    """Current volatility lines breaking the feed's own rules, one row per line and rule."""
    m = F.col("applicable_daily_vol")
    larger = F.greatest("underlying_daily_vol", "futures_daily_vol")
    dup_keys = broadcast_small(
        lines.where(F.col("symbol").isNotNull())
        .groupBy("trade_date", "symbol").count().where(F.col("count") > 1)
        .select("trade_date", "symbol", F.lit(True).alias("_dup"))
    )
    flagged = lines.join(dup_keys, ["trade_date", "symbol"], "left")
    negative = F.lit(False)
    for c in NON_NEGATIVE_VOLATILITY:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    not_max = F.coalesce(
        ~F.isnan(m) & ~F.isnan(larger) & (F.abs(m - larger) > F.lit(APPLICABLE_TOLERANCE)), F.lit(False)
    )
    unclean = F.coalesce(_padded("symbol") | F.col("symbol").rlike("[a-z]"), F.lit(False))
    found = _findings(
        flagged,
        ["trade_date", "src_file", "line_no", "symbol"],
        [
            ("null_applicable", m.isNull(), None),
            ("nan_applicable", F.coalesce(F.isnan(m), F.lit(False)), None),
            ("applicable_not_max", not_max, None),
            ("negative", negative, None),
            ("duplicate_symbol", F.col("_dup").isNotNull(), None),
            ("unclean_symbol", unclean, None),
        ],
    )
    return found.select("trade_date", "src_file", "line_no", "symbol", "rule")


def symbol_coverage(trade_symbols: DataFrame, vol_symbols: DataFrame) -> DataFrame:
    """Per trade date, symbols present in exactly one of two ``(trade_date, symbol)`` sets.

    ``near_match`` is set when the other set holds the symbol after removing
    surrounding whitespace and ignoring case.
    """
    t = trade_symbols.where(F.col("symbol").isNotNull()).select("trade_date", "symbol").distinct()
    v = vol_symbols.where(F.col("symbol").isNotNull()).select("trade_date", "symbol").distinct()
    only = (
        t.withColumn("_t", F.lit(True))
        .join(v.withColumn("_v", F.lit(True)), ["trade_date", "symbol"], "full")
        .where(F.col("_t").isNull() | F.col("_v").isNull())
        .select(
            "trade_date",
            "symbol",
            F.when(F.col("_v").isNull(), "trades_only").otherwise("volatility_only").alias("side"),
        )
        .withColumn("_fold", F.lower(strip_ws("symbol")))
    )

    def folded(df: DataFrame, side: str) -> DataFrame:
        return df.select("trade_date", F.lower(strip_ws("symbol")).alias("_fold")).distinct().select(
            "trade_date", "_fold", F.lit(side).alias("_other_side")
        )

    others = folded(v, "trades_only").unionByName(folded(t, "volatility_only"))
    return (
        only.join(others.withColumnRenamed("_other_side", "side").withColumn("_near", F.lit(True)),
                  ["trade_date", "_fold", "side"], "left")
        .select("trade_date", "symbol", "side", F.coalesce("_near", F.lit(False)).alias("near_match"))
    )


def holiday_findings(raw: DataFrame) -> DataFrame:
    """Holiday list rows that are unusable, redundant or suspicious; one row per finding."""
    stripped = strip_ws("holiday_date")
    with_parsed = raw.withColumn("_parsed", parse_iso_date(stripped))
    repeats = broadcast_small(
        with_parsed.where(F.col("_parsed").isNotNull())
        .groupBy("_parsed").count().where(F.col("count") > 1)
        .select("_parsed", F.lit(True).alias("_rep"))
    )
    flagged = with_parsed.join(repeats, "_parsed", "left")
    parsed = F.col("_parsed")
    found = _findings(
        flagged,
        ["holiday_date"],
        [
            ("unparseable", parsed.isNull(), None),
            ("padded", F.coalesce(stripped != F.col("holiday_date"), F.lit(False)), None),
            ("weekend", F.coalesce(F.weekday(parsed) >= 5, F.lit(False)), None),
            ("repeated", F.col("_rep").isNotNull(), None),
            (
                "day_name_mismatch",
                F.coalesce(F.col("day_name") != F.date_format(parsed, "EEEE"), F.lit(False)),
                None,
            ),
        ],
    )
    return found.select("holiday_date", F.col("rule").alias("finding"))


def request_audit(requests: DataFrame, resolved: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Per request: closed day, trading day used, re-run and superseded flags, shared trading day."""
    order = F.struct("requested_at", "request_id")
    per_date = requests.groupBy("request_date").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    sharing = resolved.groupBy("trade_date").agg(
        F.countDistinct("request_date").alias("_dates")
    )
    closed = calendar.lookup().select(F.col("cal_date").alias("request_date"), "is_closed")
    return (
        requests.join(calendar.by_date(per_date, "request_date"), "request_date")
        .join(calendar.by_date(resolved.select("request_date", "trade_date"), "request_date"), "request_date")
        .join(calendar.by_date(sharing, "trade_date"), "trade_date")
        .join(closed, "request_date")
        .select(
            "request_id",
            "request_date",
            "is_closed",
            "trade_date",
            (order > F.col("_first")).alias("is_rerun"),
            (order == F.col("_last")).alias("is_effective"),
            (F.col("_dates") > 1).alias("shares_trade_date"),
        )
    )
