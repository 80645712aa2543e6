"""Data-quality audit jobs over the landed tables.

Each job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state
in DuckDB SQL what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.functions.dates import TRADES_NAME_DATE, VOLATILITY_NAME_DATE, file_date, last_weekday_of_month
from derivscreen.operators import audits
from derivscreen.operators.calendar import calendar_for_dates, resolve_feed_dates
from derivscreen.plans import sql_common as q
from derivscreen.session import run_folder
from derivscreen.sources import feeds
from derivscreen.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.holiday_dates(_raw(spark, tables_dir, "market_holidays"))


def quarantine_bad_trade_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Set aside current trades lines that cannot be used as delivered, with the rule they break.

    The quarantine is written to ``<out>/quarantine`` beside the clean lines
    in ``<out>/clean`` (lines breaking no rule); returns the quarantine.
    """
    out = out or run_folder(spark, "quarantine_bad_trade_lines")
    lines = feeds.current_trade_lines(
        _raw(spark, tables_dir, "fo_trades"), columns=["tckr_symb", "fin_instrm_tp", "xpry_dt", "ttl_tradg_vol"]
    ).checkpoint(eager=True)
    found = audits.bad_trade_lines(lines)
    found.write.mode("overwrite").parquet(f"{out}/quarantine")
    lines.join(found.select("src_file", "line_no").distinct(), ["src_file", "line_no"], "left_anti").drop(
        "trade_date"
    ).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select("src_file", "line_no", "rule", "raw_value")


def duplicate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that were ingested more than once, per feed."""
    return (
        audits.repeated_lines(_raw(spark, tables_dir, "fo_trades"), "trades")
        .unionByName(audits.repeated_lines(_raw(spark, tables_dir, "fo_volatility"), "volatility"))
        .unionByName(audits.repeated_lines(_raw(spark, tables_dir, "fo_ban_lines"), "bans"))
    )


def restated_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades lines whose volume changed between a file's last two landed copies."""
    return audits.restated_changes(_raw(spark, tables_dir, "fo_trades"))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that landed after the day they describe, with how late."""
    return audits.late_landings(_raw(spark, tables_dir, "feed_landings"))


def volatility_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current volatility lines breaking the feed's own rules."""
    columns = ["symbol", "applicable_daily_vol", *audits.NON_NEGATIVE_VOLATILITY]
    return audits.volatility_line_checks(
        feeds.current_volatility_lines(_raw(spark, tables_dir, "fo_volatility"), columns=columns)
    )


def cross_feed_symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade date, stock-future symbols without volatility and volatility symbols without a future."""
    trades = feeds.ingest_trades(_raw(spark, tables_dir, "fo_trades"), where=F.col("instrument_type") == "STF")
    vol = feeds.ingest_volatility(_raw(spark, tables_dir, "fo_volatility"))
    return audits.symbol_coverage(trades, vol)


def holiday_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday list rows that are unusable, redundant or suspicious."""
    return audits.holiday_findings(_raw(spark, tables_dir, "market_holidays"))


def request_resolution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: closed day, trading day used, whether re-run or superseded, shared trading day."""
    requests = _raw(spark, tables_dir, "screen_requests")
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), requests, "request_date")
    resolved = resolve_feed_dates(requests.select("request_date").distinct(), cal)
    return audits.request_audit(requests, resolved, cal)


def feed_completeness_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and feed: open days, days with a landed file, and the missing days."""
    landings = _raw(spark, tables_dir, "feed_landings")
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), landings, "file_date")
    open_days = cal.days().where(~F.col("is_closed")).select(F.col("cal_date").alias("file_date"))
    expected = open_days.select(
        "file_date", F.explode(F.array(*[F.lit(f) for f in ("trades", "volatility", "bans")])).alias("feed")
    )
    landed = (
        landings.where(F.col("http_status") == 200)
        .select("feed", "file_date").distinct().withColumn("_landed", F.lit(True))
    )
    return (
        expected.join(cal.by_date(landed, "file_date"), ["feed", "file_date"], "left")
        .groupBy(F.date_format("file_date", "yyyyMM").alias("year_month"), "feed")
        .agg(
            F.count(F.lit(1)).alias("open_days"),
            F.count("_landed").alias("landed_days"),
            F.array_sort(F.collect_list(F.when(F.col("_landed").isNull(), F.col("file_date")))).alias(
                "missing_days"
            ),
        )
    )


def expiry_on_holiday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose last Thursday is closed, and the stock futures expiring on it or on the day it moved to."""
    stf = feeds.ingest_trades(_raw(spark, tables_dir, "fo_trades"), where=F.col("instrument_type") == "STF")
    per_expiry = stf.groupBy("contract_expiry").count().checkpoint(eager=True)
    months = per_expiry.select(F.trunc("contract_expiry", "month").alias("month_start")).distinct()
    thursdays = months.withColumn("last_thursday", last_weekday_of_month("month_start"))
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), thursdays, "last_thursday")
    flags = cal.lookup().select(F.col("cal_date").alias("last_thursday"), "is_closed",
                                F.col("prev_open_day").alias("moved_to"))
    closed = thursdays.join(flags, "last_thursday").where(F.col("is_closed"))
    counts = per_expiry
    on_moved = counts.select(F.col("contract_expiry").alias("moved_to"), F.col("count").alias("lines_on_moved_day"))
    on_thu = counts.select(F.col("contract_expiry").alias("last_thursday"), F.col("count").alias("lines_on_thursday"))
    return (
        closed.join(on_moved, "moved_to", "left")
        .join(on_thu, "last_thursday", "left")
        .select(
            "month_start",
            "last_thursday",
            "moved_to",
            F.coalesce("lines_on_moved_day", F.lit(0)).cast("bigint").alias("lines_on_moved_day"),
            F.coalesce("lines_on_thursday", F.lit(0)).cast("bigint").alias("lines_on_thursday"),
        )
    )


def unrequested_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade dates with landed trades that no request resolves to, with their current line counts."""
    requests = _raw(spark, tables_dir, "screen_requests")
    raw = _raw(spark, tables_dir, "fo_trades")
    trade_dates = raw.select(file_date("src_file", TRADES_NAME_DATE).alias("trade_date")).distinct()
    both = requests.select(F.col("request_date").alias("d")).unionByName(trade_dates.select(F.col("trade_date").alias("d")))
    cal = calendar_for_dates(spark, _holidays(spark, tables_dir), both, "d")
    covered = cal.by_date(
        resolve_feed_dates(requests.select("request_date").distinct(), cal).select("trade_date").distinct(),
        "trade_date",
    )
    uncovered = cal.by_date(trade_dates.join(covered, "trade_date", "left_anti"), "trade_date")
    lines = feeds.current_trade_lines(raw, uncovered, columns=[])
    return lines.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_lines"))


# What each job returns, in DuckDB SQL over the landed tables.
QUARANTINE_BAD_TRADE_LINES_SQL = "WITH " + q.CURRENT_TRADES + """
SELECT src_file, line_no, rule, raw_value FROM (
  SELECT src_file, line_no, 'bad_expiry' AS rule, xpry_dt AS raw_value FROM cur_trades
   WHERE NOT coalesce(regexp_full_match(xpry_dt, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(xpry_dt, '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL SELECT src_file, line_no, 'null_symbol', NULL FROM cur_trades WHERE tckr_symb IS NULL
  UNION ALL SELECT src_file, line_no, 'padded_symbol', tckr_symb FROM cur_trades WHERE regexp_matches(tckr_symb, '^\\s|\\s$')
  UNION ALL SELECT src_file, line_no, 'null_volume', NULL FROM cur_trades WHERE ttl_tradg_vol IS NULL
  UNION ALL SELECT src_file, line_no, 'padded_type', fin_instrm_tp FROM cur_trades WHERE regexp_matches(fin_instrm_tp, '^\\s|\\s$')
)"""

DUPLICATE_FEED_LINES_SQL = """
SELECT 'trades' AS feed, src_file, landed_at, line_no, count(*) AS copies FROM fo_trades GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'volatility', src_file, landed_at, line_no, count(*) FROM fo_volatility GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'bans', src_file, landed_at, line_no, count(*) FROM fo_ban_lines GROUP BY ALL HAVING count(*) > 1"""

RESTATED_FILE_CHANGES_SQL = """
WITH copies AS (
  SELECT src_file, landed_at, row_number() OVER (PARTITION BY src_file ORDER BY landed_at DESC) AS n
  FROM (SELECT DISTINCT src_file, landed_at FROM fo_trades)
),
pairs AS (
  SELECT src_file, max(CASE WHEN n = 1 THEN landed_at END) AS latest_landed_at,
         max(CASE WHEN n = 2 THEN landed_at END) AS prev_landed_at
  FROM copies GROUP BY src_file HAVING max(CASE WHEN n = 2 THEN landed_at END) IS NOT NULL
),
lines AS (SELECT DISTINCT src_file, landed_at, line_no, CAST(ttl_tradg_vol AS BIGINT) AS v FROM fo_trades),
latest AS (SELECT l.src_file, l.line_no, l.v FROM lines l JOIN pairs p ON l.src_file = p.src_file AND l.landed_at = p.latest_landed_at),
prev AS (SELECT l.src_file, l.line_no, l.v FROM lines l JOIN pairs p ON l.src_file = p.src_file AND l.landed_at = p.prev_landed_at),
both_ AS (
  SELECT coalesce(a.src_file, b.src_file) AS src_file, coalesce(a.line_no, b.line_no) AS line_no,
         b.v AS prev_volume, a.v AS latest_volume,
         CASE WHEN b.line_no IS NULL THEN 'added' WHEN a.line_no IS NULL THEN 'removed'
              WHEN a.v IS DISTINCT FROM b.v THEN 'changed' END AS change
  FROM latest a FULL JOIN prev b ON a.src_file = b.src_file AND a.line_no = b.line_no
)
SELECT b.src_file, b.line_no, p.prev_landed_at, p.latest_landed_at, b.prev_volume, b.latest_volume, b.change
FROM both_ b JOIN pairs p USING (src_file) WHERE b.change IS NOT NULL"""

LATE_LANDINGS_SQL = """
WITH landed AS (SELECT * FROM feed_landings WHERE http_status = 200)
SELECT * FROM (
  SELECT landing_id, feed, src_file, file_date, landed_at,
         CAST(CAST(landed_at AS DATE) - CASE WHEN feed = 'bans' THEN file_date - 1 ELSE file_date END AS INTEGER) AS days_late,
         EXISTS (SELECT 1 FROM landed o WHERE o.src_file = landed.src_file AND o.landed_at < landed.landed_at) AS is_restatement
  FROM landed
) WHERE days_late > 0"""

VOLATILITY_FEED_VALIDATION_SQL = "WITH " + q.CURRENT_VOLATILITY + """,
cv AS (SELECT *, CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS trade_date FROM cur_vol),
dups AS (SELECT trade_date, symbol FROM cv WHERE symbol IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT trade_date, src_file, line_no, symbol, rule FROM (
  SELECT *, 'null_applicable' AS rule FROM cv WHERE applicable_daily_vol IS NULL
  UNION ALL SELECT *, 'nan_applicable' FROM cv WHERE isnan(applicable_daily_vol)
  UNION ALL SELECT *, 'applicable_not_max' FROM cv
    WHERE NOT isnan(applicable_daily_vol) AND NOT isnan(greatest(underlying_daily_vol, futures_daily_vol))
      AND abs(applicable_daily_vol - greatest(underlying_daily_vol, futures_daily_vol)) > 0.00005
  UNION ALL SELECT *, 'negative' FROM cv
    WHERE prev_underlying_vol < 0 OR underlying_daily_vol < 0 OR underlying_annual_vol < 0 OR prev_futures_vol < 0
       OR futures_daily_vol < 0 OR futures_annual_vol < 0 OR applicable_daily_vol < 0 OR applicable_annual_vol < 0
  UNION ALL SELECT cv.*, 'duplicate_symbol' FROM cv JOIN dups USING (trade_date, symbol)
  UNION ALL SELECT *, 'unclean_symbol' FROM cv WHERE regexp_matches(symbol, '^\\s|\\s$') OR regexp_matches(symbol, '[a-z]')
)"""

CROSS_FEED_SYMBOL_COVERAGE_SQL = "WITH " + q.INGEST_TRADES + "," + q.INGEST_VOLATILITY + """,
t AS (SELECT DISTINCT trade_date, symbol FROM trades WHERE instrument_type = 'STF' AND symbol IS NOT NULL),
v AS (SELECT DISTINCT trade_date, symbol FROM vol WHERE symbol IS NOT NULL),
only_t AS (SELECT * FROM t EXCEPT SELECT * FROM v),
only_v AS (SELECT * FROM v EXCEPT SELECT * FROM t)
SELECT trade_date, symbol, 'trades_only' AS side,
       EXISTS (SELECT 1 FROM v WHERE v.trade_date = only_t.trade_date
               AND lower(trim(v.symbol, ' \t\r\n')) = lower(trim(only_t.symbol, ' \t\r\n'))) AS near_match
FROM only_t
UNION ALL
SELECT trade_date, symbol, 'volatility_only',
       EXISTS (SELECT 1 FROM t WHERE t.trade_date = only_v.trade_date
               AND lower(trim(t.symbol, ' \t\r\n')) = lower(trim(only_v.symbol, ' \t\r\n')))
FROM only_v"""

HOLIDAY_LIST_CHECK_SQL = """
WITH h AS (
  SELECT holiday_date, day_name, trim(holiday_date, ' \t\r\n') AS s,
         CASE WHEN regexp_full_match(trim(holiday_date, ' \t\r\n'), '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(trim(holiday_date, ' \t\r\n'), '%Y-%m-%d') AS DATE) END AS parsed
  FROM market_holidays
),
rep AS (SELECT parsed FROM h WHERE parsed IS NOT NULL GROUP BY parsed HAVING count(*) > 1)
SELECT holiday_date, finding FROM (
  SELECT holiday_date, 'unparseable' AS finding FROM h WHERE parsed IS NULL
  UNION ALL SELECT holiday_date, 'padded' FROM h WHERE s <> holiday_date
  UNION ALL SELECT holiday_date, 'weekend' FROM h WHERE isodow(parsed) >= 6
  UNION ALL SELECT holiday_date, 'repeated' FROM h WHERE parsed IN (SELECT parsed FROM rep)
  UNION ALL SELECT holiday_date, 'day_name_mismatch' FROM h WHERE day_name IS NOT NULL AND parsed IS NOT NULL AND day_name <> dayname(parsed)
)"""

REQUEST_RESOLUTION_AUDIT_SQL = "WITH " + q.REQUESTS_RESOLVED + """
SELECT r.request_id, r.request_date,
       isodow(r.request_date) >= 6 OR r.request_date IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL) AS is_closed,
       x.trade_date,
       EXISTS (SELECT 1 FROM screen_requests o WHERE o.request_date = r.request_date
               AND (o.requested_at, o.request_id) < (r.requested_at, r.request_id)) AS is_rerun,
       NOT EXISTS (SELECT 1 FROM screen_requests o WHERE o.request_date = r.request_date
               AND (o.requested_at, o.request_id) > (r.requested_at, r.request_id)) AS is_effective,
       (SELECT count(DISTINCT y.request_date) FROM resolved y WHERE y.trade_date = x.trade_date) > 1 AS shares_trade_date
FROM screen_requests r JOIN resolved x ON x.request_date = r.request_date"""

FEED_COMPLETENESS_MONTHLY_SQL = "WITH " + q.HOLIDAYS + """,
days AS (
  SELECT CAST(g.d AS DATE) AS d FROM generate_series(
    CAST((SELECT min(file_date) FROM feed_landings) AS TIMESTAMP),
    CAST((SELECT max(file_date) FROM feed_landings) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
open_ AS (SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL)),
expected AS (SELECT d, unnest(['trades', 'volatility', 'bans']) AS feed FROM open_),
landed AS (SELECT DISTINCT feed, file_date FROM feed_landings WHERE http_status = 200),
marked AS (
  SELECT e.d, e.feed, l.file_date IS NOT NULL AS ok
  FROM expected e LEFT JOIN landed l ON l.feed = e.feed AND l.file_date = e.d
)
SELECT strftime(d, '%Y%m') AS year_month, feed, count(*) AS open_days, count(*) FILTER (WHERE ok) AS landed_days,
       coalesce(list_sort(list(d) FILTER (WHERE NOT ok)), []) AS missing_days
FROM marked GROUP BY 1, 2"""

EXPIRY_ON_HOLIDAY_REPORT_SQL = "WITH " + q.INGEST_TRADES + "," + q.HOLIDAYS + """,
stf AS (SELECT contract_expiry FROM trades WHERE instrument_type = 'STF'),
months AS (SELECT DISTINCT CAST(date_trunc('month', contract_expiry) AS DATE) AS month_start FROM stf),
lt AS (SELECT month_start, """ + q.last_thursday("month_start") + """ AS last_thursday FROM months),
closed AS (
  SELECT * FROM lt WHERE isodow(last_thursday) >= 6 OR last_thursday IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL)
),
days AS (
  SELECT CAST(g.d AS DATE) AS d FROM generate_series(
    CAST((SELECT min(last_thursday) FROM lt) - INTERVAL 40 DAY AS TIMESTAMP),
    CAST((SELECT max(last_thursday) FROM lt) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
open_ AS (SELECT d FROM days WHERE isodow(d) < 6 AND d NOT IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL)),
moved AS (SELECT c.*, (SELECT max(d) FROM open_ WHERE d < c.last_thursday) AS moved_to FROM closed c)
SELECT month_start, last_thursday, moved_to,
       (SELECT count(*) FROM stf WHERE contract_expiry = moved.moved_to) AS lines_on_moved_day,
       (SELECT count(*) FROM stf WHERE contract_expiry = moved.last_thursday) AS lines_on_thursday
FROM moved"""

UNREQUESTED_TRADING_DAYS_SQL = "WITH " + q.REQUESTS_RESOLVED + "," + q.CURRENT_TRADES + """,
td AS (SELECT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS trade_date FROM cur_trades)
SELECT trade_date, count(*) AS n_lines FROM td
WHERE trade_date NOT IN (SELECT trade_date FROM resolved WHERE trade_date IS NOT NULL)
GROUP BY trade_date"""
