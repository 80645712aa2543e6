"""Reports over the screen, the feeds and the ban lists.

Each job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state
in DuckDB SQL what each job returns where the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.functions.dates import BANS_NAME_DATE, file_date
from derivscreen.operators import reports
from derivscreen.operators.calendar import calendar_for_dates
from derivscreen.operators.joins import broadcast_small
from derivscreen.plans import sql_common as q
from derivscreen.plans.feed_jobs import _after_ban, _liquid, feed_calendar
from derivscreen.plans.screen import DailyScreen, ScreenInputs, screen_sql
from derivscreen.sources import feeds
from derivscreen.sources.tables import read_table


def _run(spark: SparkSession, tables_dir: str, **options) -> DailyScreen:
    return DailyScreen(spark, ScreenInputs.load(spark, tables_dir), **options)


def band_distribution_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened symbols per score band and requested date, with their share."""
    return reports.band_distribution(_run(spark, tables_dir).result)


def ban_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates the ban list removed from each requested date's screen."""
    run = _run(spark, tables_dir)
    with_ban_date = run.joined.join(
        run.calendar.lookup().select(F.col("cal_date").alias("trade_date"), F.col("next_open_day").alias("ban_date")),
        "trade_date",
    )
    removed = with_ban_date.join(broadcast_small(run.bans), ["ban_date", "symbol"], "left_semi")
    per_day = removed.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("removed_rows"), F.max("trade_volume").alias("max_trade_volume")
    )
    return run.resolved.select("request_date", "trade_date").join(per_day, "trade_date").select(
        "request_date", "symbol", "removed_rows", "max_trade_volume"
    )


def symbol_score_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's screened scores over time with the change since its previous screened date."""
    return reports.score_timeseries(_run(spark, tables_dir).result)


def screen_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive open days on which a symbol stayed in the screen."""
    run = _run(spark, tables_dir)
    return reports.screen_streaks(run.result, run.calendar)


def top_scored_daily(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` highest-scoring symbols of each requested date."""
    return reports.top_scored(_run(spark, tables_dir).result, k)


def monthly_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and symbol: screening frequency, scores, last band and volume."""
    return reports.monthly_summary(_run(spark, tables_dir).result)


def daily_feed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade date: size and make-up of the trades feed and its liquid monthly futures."""
    cal = feed_calendar(spark, tables_dir)
    lines = feeds.current_trade_lines(
        read_table(spark, tables_dir, "fo_trades"), columns=["tckr_symb", "fin_instrm_tp", "ttl_tradg_vol"]
    )
    return reports.feed_stats(lines, _liquid(spark, tables_dir), cal.n_days)


def contract_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with several ranked contracts on a date and the one the dedup kept."""
    return reports.contract_multiplicity(_after_ban(spark, tables_dir)[0])


def ban_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which a symbol stayed on the ban list."""
    raw = read_table(spark, tables_dir, "fo_ban_lines")
    holidays = feeds.holiday_dates(read_table(spark, tables_dir, "market_holidays"))
    dates = raw.select(file_date("src_file", BANS_NAME_DATE).alias("d"))
    cal = calendar_for_dates(spark, holidays, dates, "d")
    return reports.ban_spells(feeds.parse_ban_lines(raw), cal)


def approx_volume_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of liquid futures volume per trade date."""
    return reports.approx_volume_quantiles(_liquid(spark, tables_dir))


def approx_distinct_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct symbols per trade date in the trades feed."""
    lines = feeds.current_trade_lines(read_table(spark, tables_dir, "fo_trades"), columns=["tckr_symb"])
    return reports.approx_distinct_symbols(lines)


def approx_percentile_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily screen with percentiles estimated from quantile sketches."""
    return _run(spark, tables_dir, scorer=reports.approx_percentile_scores).result


def ewma_volatility_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's daily volatility recomputed by the EWMA recursion, beside the published value."""
    columns = ["symbol", "underlying_log_return", "prev_underlying_vol", "underlying_daily_vol"]
    lines = feeds.current_volatility_lines(read_table(spark, tables_dir, "fo_volatility"), columns=columns)
    return reports.ewma_recompute(lines)


# What each job returns, in DuckDB SQL over the landed tables.
_SCREEN = screen_sql().replace("\nSELECT k.symbol", ",\nscreen AS (SELECT k.symbol", 1) + ")"

BAND_DISTRIBUTION_DAILY_SQL = _SCREEN + """,
totals AS (SELECT request_date, count(*) AS total FROM screen GROUP BY 1),
frame AS (SELECT request_date, total, unnest(['Very High', 'High', 'Moderate', 'Low', 'Very Low']) AS band FROM totals)
SELECT f.request_date, f.band,
       (SELECT count(*) FROM screen s WHERE s.request_date = f.request_date AND s.average_percentile_desc = f.band) AS n_symbols,
       (SELECT count(*) FROM screen s WHERE s.request_date = f.request_date AND s.average_percentile_desc = f.band) / f.total AS share
FROM frame f"""

BAN_IMPACT_SQL = q.screen_ctes() + """
SELECT r.request_date, j.symbol, count(*) AS removed_rows, max(j.trade_volume) AS max_trade_volume
FROM resolved r JOIN joined j ON j.trade_date = r.trade_date
WHERE EXISTS (SELECT 1 FROM bans b WHERE b.ban_date = (SELECT min(d) FROM open_days o WHERE o.d > j.trade_date)
              AND b.symbol = j.symbol)
GROUP BY 1, 2"""

SYMBOL_SCORE_TIMESERIES_SQL = _SCREEN + """
SELECT symbol, request_date, average_percentile,
       lag(request_date) OVER w AS prev_request_date,
       lag(average_percentile) OVER w AS prev_average,
       average_percentile - lag(average_percentile) OVER w AS score_change,
       coalesce(average_percentile_desc <> lag(average_percentile_desc) OVER w, false) AS band_changed
FROM screen WINDOW w AS (PARTITION BY symbol ORDER BY request_date)"""

SCREEN_STREAKS_SQL = _SCREEN + """,
od AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM open_days),
rows_ AS (SELECT s.symbol, s.request_date, s.average_percentile, od.i FROM screen s JOIN od ON od.d = s.request_date),
isl AS (SELECT *, i - row_number() OVER (PARTITION BY symbol ORDER BY i) AS g FROM rows_)
SELECT symbol, min(request_date) AS start_date, max(request_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(average_percentile) AS max_average
FROM isl GROUP BY symbol, g"""

TOP_SCORED_DAILY_SQL = _SCREEN + """
SELECT request_date, rank, symbol, average_percentile, trade_volume FROM (
  SELECT request_date, CAST(row_number() OVER (PARTITION BY request_date
         ORDER BY average_percentile DESC, trade_volume DESC, symbol ASC) AS INTEGER) AS rank,
         symbol, average_percentile, trade_volume FROM screen
) WHERE rank <= 10"""

MONTHLY_SYMBOL_SUMMARY_SQL = _SCREEN + """
SELECT strftime(request_date, '%Y%m') AS year_month, symbol, count(*) AS days_screened,
       avg(average_percentile) AS avg_score, max(average_percentile) AS max_score,
       arg_max(average_percentile_desc, request_date) AS last_band, sum(trade_volume) AS total_volume
FROM screen GROUP BY 1, 2"""

DAILY_FEED_STATS_SQL = "WITH " + q.CURRENT_TRADES + """,
typed AS (SELECT *, CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS trade_date,
                 trim(fin_instrm_tp, ' \t\r\n') AS k FROM cur_trades),
""" + q.INGEST_TRADES.split("cur_trades AS (", 1)[1].split("),\n", 1)[1] + q.LIQUID + """
SELECT t.trade_date, count(*) AS n_lines, count(DISTINCT tckr_symb) AS n_symbols,
       count(*) FILTER (WHERE k = 'STF') AS n_stf, count(*) FILTER (WHERE k = 'STO') AS n_sto,
       count(*) FILTER (WHERE k = 'IDF') AS n_idf, count(*) FILTER (WHERE k = 'IDO') AS n_ido,
       count(*) FILTER (WHERE k IS NULL OR k NOT IN ('STF', 'STO', 'IDF', 'IDO')) AS n_other,
       sum(ttl_tradg_vol) AS total_volume,
       (SELECT count(*) FROM liquid l WHERE l.trade_date = t.trade_date) AS n_liquid
FROM typed t GROUP BY t.trade_date"""

CONTRACT_MULTIPLICITY_SQL = q.feed_screen_ctes() + """
SELECT trade_date, symbol, count(*) AS n_rows, list_sort(list_distinct(list(contract_expiry))) AS expiries,
       arg_max(contract_expiry, (trade_src_file, trade_order, vol_src_file, vol_order)) AS kept_expiry,
       arg_max(trade_volume, (trade_src_file, trade_order, vol_src_file, vol_order)) AS kept_volume
FROM after_ban GROUP BY 1, 2 HAVING count(*) > 1"""

BAN_SPELLS_SQL = "WITH " + q.HOLIDAYS + q.open_days(
    "SELECT min(CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE)) FROM fo_ban_lines",
    "SELECT max(CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE)) FROM fo_ban_lines",
) + q.ban_list(1) + """,
od AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM open_days),
b AS (SELECT DISTINCT bans.symbol, bans.ban_date, od.i FROM bans LEFT JOIN od ON od.d = bans.ban_date WHERE bans.symbol IS NOT NULL),
isl AS (SELECT *, coalesce(i - row_number() OVER (PARTITION BY symbol ORDER BY ban_date), -1000000 - row_number() OVER (ORDER BY ban_date)) AS g FROM b)
SELECT symbol, min(ban_date) AS start_date, max(ban_date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY symbol, g"""

EWMA_VOLATILITY_RECOMPUTE_SQL = "WITH RECURSIVE " + q.CURRENT_VOLATILITY + """,
cv AS (SELECT *, CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS trade_date
       FROM cur_vol WHERE symbol IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY src_file, line_no) = 1),
seq AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS t FROM cv),
rec AS (
  SELECT symbol, trade_date, t, underlying_daily_vol,
         0.995 * prev_underlying_vol * prev_underlying_vol + (1 - 0.995) * underlying_log_return * underlying_log_return AS s
  FROM seq WHERE t = 1
  UNION ALL
  SELECT n.symbol, n.trade_date, n.t, n.underlying_daily_vol,
         0.995 * r.s + (1 - 0.995) * n.underlying_log_return * n.underlying_log_return
  FROM rec r JOIN seq n ON n.symbol = r.symbol AND n.t = r.t + 1
)
SELECT symbol, trade_date, sqrt(s) AS computed_vol, underlying_daily_vol AS published_vol,
       abs(sqrt(s) - underlying_daily_vol) AS abs_diff
FROM rec"""


def _underlying(spark: SparkSession, tables_dir: str) -> DataFrame:
    from derivscreen.operators import analytics

    lines = feeds.current_volatility_lines(
        read_table(spark, tables_dir, "fo_volatility"),
        columns=["symbol", "underlying_close", "applicable_daily_vol"],
    )
    return analytics.daily_underlying(lines)


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and trade date: moving averages, Bollinger bands, RSI, futures volume and open interest."""
    from derivscreen.operators import analytics

    trades = feeds.current_trade_lines(
        read_table(spark, tables_dir, "fo_trades"),
        columns=["tckr_symb", "fin_instrm_tp", "ttl_tradg_vol", "opn_intrst", "chng_in_opn_intrst"],
    )
    return analytics.technical_indicators(_underlying(spark, tables_dir), analytics.futures_activity(trades))


def volatility_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volatility trend over time, beside the band stored for it on that date."""
    from derivscreen.operators import analytics
    from derivscreen.operators.history import parse_history

    stored = parse_history(read_table(spark, tables_dir, "screen_history"))
    return analytics.volatility_trends(_underlying(spark, tables_dir), stored)


def trading_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals for screened symbols from their score path and volatility trend."""
    from pyspark.sql import Window

    from derivscreen.operators import analytics

    result = _run(spark, tables_dir).result
    w = Window.partitionBy("symbol").orderBy("request_date")
    path = result.select(
        "symbol",
        "request_date",
        "average_percentile",
        "average_percentile_desc",
        F.lag("request_date").over(w).alias("prev_request_date"),
        F.lag("average_percentile_desc").over(w).alias("prev_desc"),
        (F.col("average_percentile") - F.lag("average_percentile").over(w)).alias("score_change"),
    )
    return analytics.trading_signals(path, analytics.volatility_trends(_underlying(spark, tables_dir)))
