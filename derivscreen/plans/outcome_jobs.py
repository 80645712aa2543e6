"""What became of past screens: what later files changed, and how far the symbols moved.

Each job is a function of ``(spark, tables_dir)``; the ``*_SQL`` constants
state in DuckDB SQL what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import (
    BANS_NAME_DATE,
    TRADES_NAME_DATE,
    VOLATILITY_NAME_DATE,
    file_date,
    next_expiry,
)
from derivscreen.operators.calendar import TradingCalendar, calendar_for_dates, resolve_feed_dates
from derivscreen.operators.joins import broadcast_small
from derivscreen.operators.screen import (
    CANDIDATE_COLUMNS,
    above_mean_volatility,
    dedup_keep_last,
    join_trades_volatility,
    liquid_predicate,
    percentile_scores,
)
from derivscreen.plans import sql_common as q
from derivscreen.plans.screen import DailyScreen, ScreenInputs
from derivscreen.sources import feeds

# Screen values whose change makes a row another one.
COMPARED = ["trade_volume", "daily_volatility", "percentile_volume", "percentile_volatility"]


def _versions_seen(raw: DataFrame, name_date: str, requests: DataFrame, date_col: str) -> DataFrame:
    """Per request and file it reads: the copy that had landed by then and the latest one.

    ``requests`` has one row per requested date. Only names and landing
    times are read.
    """
    copies = raw.select("src_file", "landed_at").distinct()
    return (
        copies.withColumn(date_col, file_date("src_file", name_date))
        .join(requests, date_col)
        .groupBy("request_date", "src_file")
        .agg(
            F.max(F.when(F.col("landed_at") <= F.col("requested_at"), F.col("landed_at"))).alias("then"),
            F.max("landed_at").alias("now"),
        )
    )


def _screen_of_versions(
    inputs: ScreenInputs, calendar: TradingCalendar, seen: dict[str, DataFrame], moment: str
) -> DataFrame:
    """The screen of every request in ``seen`` over the file copies of one moment.

    Requests that share a trading day may see different copies of its files,
    so each is screened as a day of its own, named by its requested date.
    """

    def versions(feed: str) -> DataFrame:
        copies = seen[feed].select("request_date", "src_file", F.col(moment).alias("landed_at"))
        return broadcast_small(copies.where(F.col("landed_at").isNotNull()))

    def by_request(lines: DataFrame) -> DataFrame:
        return lines.withColumn("trade_date", F.col("request_date")).drop("request_date")

    liquid = by_request(feeds.trades_of_versions(inputs.trades, versions("trades"), liquid_predicate()))
    volatility = by_request(feeds.volatility_of_versions(inputs.volatility, versions("volatility")))
    bans = by_request(feeds.bans_of_versions(inputs.ban_lines, versions("bans")))
    candidates = (
        join_trades_volatility(liquid, above_mean_volatility(volatility, calendar))
        .join(bans, ["trade_date", "symbol"], "left_anti")
        .select(*CANDIDATE_COLUMNS)
        .checkpoint()
    )
    kept = dedup_keep_last(percentile_scores(candidates, group_bound=calendar.n_days))
    return kept.select(F.col("trade_date").alias("request_date"), "symbol", *COMPARED, "average_percentile")


def revised_screens(spark: SparkSession, inputs: ScreenInputs) -> DataFrame:
    """Rows that a screen gained, lost or would score differently since it was requested.

    Only requests for which a file they read landed later are screened again.
    """
    calendar = calendar_for_dates(spark, inputs.holidays, inputs.requests, "request_date")
    asked = inputs.requests.groupBy("request_date").agg(F.max("requested_at").alias("requested_at"))
    requests = resolve_feed_dates(asked.select("request_date"), calendar).join(asked, "request_date")
    requests = calendar.by_date(requests.select("request_date", "trade_date", "ban_date", "requested_at").checkpoint(), "request_date")
    seen = {
        "trades": _versions_seen(inputs.trades, TRADES_NAME_DATE, requests, "trade_date"),
        "volatility": _versions_seen(inputs.volatility, VOLATILITY_NAME_DATE, requests, "trade_date"),
        "bans": _versions_seen(inputs.ban_lines, BANS_NAME_DATE, requests, "ban_date"),
    }
    seen = {feed: copies.checkpoint() for feed, copies in seen.items()}
    late = [copies.where(~F.col("then").eqNullSafe(F.col("now"))).select("request_date") for copies in seen.values()]
    late = calendar.by_date(late[0].union(late[1]).union(late[2]).distinct().checkpoint(), "request_date")
    seen = {feed: copies.join(late, "request_date", "left_semi") for feed, copies in seen.items()}

    then, now = (_screen_of_versions(inputs, calendar, seen, moment).alias(moment) for moment in ("then", "now"))
    same_key = (F.col("then.symbol") == F.col("now.symbol")) & (F.col("then.request_date") == F.col("now.request_date"))
    unchanged = F.lit(True)
    for name in COMPARED:
        unchanged &= F.col(f"then.{name}").eqNullSafe(F.col(f"now.{name}"))
    change = (
        F.when(F.isnull("then.symbol"), "entered")
        .when(F.isnull("now.symbol"), "left")
        .when(~unchanged, "rescored")
    )
    changed = then.join(now, same_key, "full_outer").select(
        F.coalesce("now.symbol", "then.symbol").alias("symbol"),
        F.coalesce("now.request_date", "then.request_date").alias("request_date"),
        change.alias("change"),
        F.col("then.average_percentile").alias("then_average"),
        F.col("now.average_percentile").alias("now_average"),
    )
    return (
        changed.where(F.col("change").isNotNull())
        .join(requests.select("request_date", "requested_at"), "request_date")
        .select("symbol", "request_date", "requested_at", "change", "then_average", "now_average")
    )


def screen_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How past screens differ from what the same request would give today."""
    return revised_screens(spark, ScreenInputs.load(spark, tables_dir))


def _versions_sql(feed: str, table: str, pattern: str, date_col: str) -> str:
    return f""",
{feed} AS (
  SELECT DISTINCT v.moment, v.request_date, t.* FROM {table} t
  JOIN (
    SELECT v.moment, v.request_date, c.src_file, max(c.landed_at) AS landed_at
    FROM (SELECT DISTINCT src_file, landed_at FROM {table}) c JOIN views v
      ON CAST(try_strptime(regexp_extract(c.src_file, '(\\d{{8}})', 1), '{pattern}') AS DATE) = v.{date_col}
     AND c.landed_at <= v.until
    GROUP BY ALL
  ) v ON t.src_file = v.src_file AND t.landed_at = v.landed_at
)"""


SCREEN_REVISIONS_SQL = (
    "WITH "
    + q.REQUESTS_RESOLVED
    + """,
asked AS (SELECT request_date, max(requested_at) AS requested_at FROM screen_requests GROUP BY 1),
views AS (
  SELECT r.request_date, trade_date, ban_date, unnest(['then', 'now']) AS moment,
         unnest([requested_at, TIMESTAMP '9999-01-01']) AS until
  FROM resolved r JOIN asked USING (request_date)
)"""
    + _versions_sql("seen_trades", "fo_trades", "%Y%m%d", "trade_date")
    + _versions_sql("seen_vol", "fo_volatility", "%d%m%Y", "trade_date")
    + _versions_sql("seen_bans", "fo_ban_lines", "%d%m%Y", "ban_date")
    + """,
liquid AS (
  SELECT moment, request_date, src_file, line_no, tckr_symb AS symbol, ttl_tradg_vol AS trade_volume
  FROM (SELECT *, CASE WHEN regexp_full_match(xpry_dt, '\\d{4}-\\d{2}-\\d{2}')
                       THEN CAST(try_strptime(xpry_dt, '%Y-%m-%d') AS DATE) END AS expiry FROM seen_trades)
  WHERE trim(fin_instrm_tp, ' \t\r\n') = 'STF' AND expiry = """
    + q.last_thursday("expiry")
    + """ AND ttl_tradg_vol >= 3000
),
vol AS (
  SELECT moment, request_date, src_file, line_no, symbol,
         CASE WHEN NOT isnan(applicable_daily_vol) THEN applicable_daily_vol END AS daily_volatility
  FROM seen_vol
),
above AS (
  SELECT v.* FROM vol v JOIN (
    SELECT moment, request_date, sum(CAST(daily_volatility AS DECIMAL(24,12))) AS s, count(daily_volatility) AS n
    FROM vol GROUP BY ALL) m USING (moment, request_date)
  WHERE CAST(daily_volatility AS DECIMAL(24,12)) * n > s
),
bans AS (
  SELECT moment, request_date,
         regexp_extract(regexp_extract(line, '([^,]*)$', 1), '(\\S+)\\s*$', 1) AS symbol
  FROM (SELECT *, row_number() OVER (PARTITION BY moment, request_date, src_file ORDER BY line_no) AS pos
        FROM seen_bans WHERE NOT regexp_full_match(line, '\\s*'))
  WHERE pos > 2
),
after_ban AS (
  SELECT l.*, a.daily_volatility, a.src_file AS vol_file, a.line_no AS vol_line, (l.moment, l.request_date) AS day
  FROM liquid l JOIN above a USING (moment, request_date, symbol)
  WHERE NOT EXISTS (SELECT 1 FROM bans b
                    WHERE b.moment = l.moment AND b.request_date = l.request_date AND b.symbol = l.symbol)
),
pct AS (
  SELECT *, """
    + q.percentile("trade_volume", "day")
    + " AS percentile_volume, "
    + q.percentile("daily_volatility", "day")
    + """ AS percentile_volatility FROM after_ban
),
kept AS (
  SELECT *, CAST(ceil((percentile_volume + percentile_volatility) / 2.0) AS INTEGER) AS average FROM pct
  QUALIFY row_number() OVER (PARTITION BY day, symbol
                             ORDER BY src_file DESC, line_no DESC, vol_file DESC, vol_line DESC) = 1
),
sides AS (
  SELECT coalesce(t.symbol, n.symbol) AS symbol, coalesce(t.request_date, n.request_date) AS request_date,
         CASE WHEN t.symbol IS NULL THEN 'entered' WHEN n.symbol IS NULL THEN 'left'
              WHEN (t.trade_volume, t.daily_volatility, t.percentile_volume, t.percentile_volatility)
                   IS DISTINCT FROM (n.trade_volume, n.daily_volatility, n.percentile_volume, n.percentile_volatility)
              THEN 'rescored' END AS change,
         t.average AS then_average, n.average AS now_average
  FROM (SELECT * FROM kept WHERE moment = 'then') t FULL JOIN (SELECT * FROM kept WHERE moment = 'now') n
    ON t.symbol = n.symbol AND t.request_date = n.request_date
)
SELECT symbol, s.request_date, requested_at, change, then_average, now_average
FROM sides s JOIN asked a ON a.request_date = s.request_date WHERE change IS NOT NULL"""
)


# How far screened symbols moved ----------------------------------------------


def daily_closes(volatility: DataFrame) -> DataFrame:
    """``symbol, close_date, close``: the last usable underlying close of each symbol and day."""
    close = F.col("underlying_close")
    last = F.max(F.struct("src_file", "line_no", "underlying_close"))["underlying_close"]
    return (
        feeds.current_volatility_lines(volatility, columns=["symbol", "underlying_close"])
        .where(~F.isnan(close) & (close > 0))
        .groupBy("symbol", F.col("trade_date").alias("close_date"))
        .agg(last.alias("close"))
    )


def last_close_within(periods: DataFrame, closes: DataFrame) -> DataFrame:
    """For ``periods(symbol, trade_date, expiry_date)``, the last close after the first and up to the second date.

    Periods and closes meet by symbol and month, so a period reads the closes
    of the months that it touches and not a symbol's whole history.
    """
    months = F.sequence(F.trunc("trade_date", "month"), F.trunc("expiry_date", "month"), F.expr("INTERVAL 1 MONTH"))
    spread = periods.where("trade_date < expiry_date").withColumn("month", F.explode(months))
    monthly = closes.withColumn("month", F.trunc("close_date", "month"))
    inside = (F.col("close_date") > F.col("trade_date")) & (F.col("close_date") <= F.col("expiry_date"))
    return (
        spread.join(monthly, ["symbol", "month"])
        .where(inside)
        .groupBy("symbol", "trade_date", "expiry_date")
        .agg(F.max(F.struct("close_date", "close")).alias("exit"))
        .select("symbol", "trade_date", "expiry_date", F.col("exit.close_date").alias("exit_date"), F.col("exit.close").alias("exit_close"))
    )


def screen_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The move of each screened symbol until its monthly expiry, against the move its volatility implied."""
    inputs = ScreenInputs.load(spark, tables_dir)
    run = DailyScreen(spark, inputs, expiry_from="request_date")
    rows = run.result.join(run.resolved.select("request_date", "trade_date"), "request_date").checkpoint()
    run.release()
    closes = daily_closes(inputs.volatility).checkpoint()
    periods = rows.select("symbol", "trade_date", "expiry_date").distinct()
    entries = closes.select("symbol", F.col("close_date").alias("trade_date"), F.col("close").alias("entry_close"))

    dates = inputs.requests.select(F.explode(F.array("request_date", next_expiry("request_date"))).alias("d"))
    calendar = calendar_for_dates(spark, inputs.holidays, dates, "d")
    # One row per calendar day, in one window: open days up to and including each day.
    opened = F.sum((~F.col("is_closed")).cast("int")).over(Window.orderBy("cal_date"))
    opened = calendar.by_date(calendar.df.select("cal_date", opened.alias("opened")), "cal_date")
    first, last = (opened.select(F.col("cal_date").alias(d), F.col("opened").alias(n)) for d, n in
                   (("trade_date", "before"), ("exit_date", "until")))
    move, expected = F.col("log_return"), F.col("expected_move")
    return (
        rows.join(entries, ["symbol", "trade_date"], "left")
        .join(last_close_within(periods, closes), ["symbol", "trade_date", "expiry_date"], "left")
        .join(first, "trade_date", "left")
        .join(last, "exit_date", "left")
        .withColumn("n_days", (F.col("until") - F.col("before")).cast("int"))
        .withColumn("log_return", F.log(F.col("exit_close") / F.col("entry_close")))
        .withColumn("expected_move", F.col("daily_volatility") * F.sqrt("n_days"))
        .withColumn("move_ratio", F.when(expected != 0, F.abs(move) / expected))
        .select(
            "symbol", "request_date", "trade_date", "expiry_date", "average_percentile", "average_percentile_desc",
            "entry_close", "exit_date", "exit_close", "n_days", "log_return", "expected_move", "move_ratio",
        )
    )


SCREEN_OUTCOMES_SQL = (
    q.screen_sql(expiry_from="request_date").replace("\nSELECT k.symbol", ",\nscreen AS (SELECT k.symbol", 1)
    + """),
closes AS (
  SELECT CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS d, symbol,
         underlying_close AS close
  FROM cur_vol WHERE underlying_close > 0 AND NOT isnan(underlying_close)
  QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY src_file DESC, line_no DESC) = 1
),
paired AS (
  SELECT s.*, r.trade_date, e.close AS entry_close,
         (SELECT max(d) FROM closes c WHERE c.symbol = s.symbol AND c.d > r.trade_date AND c.d <= s.expiry_date) AS exit_date
  FROM screen s JOIN resolved r USING (request_date)
  LEFT JOIN closes e ON e.symbol = s.symbol AND e.d = r.trade_date
),
measured AS (
  SELECT p.*, x.close AS exit_close, CASE WHEN p.exit_date IS NOT NULL THEN CAST(
           (SELECT count(*) FROM open_days o WHERE o.d > p.trade_date AND o.d <= p.exit_date) AS INTEGER) END AS n_days
  FROM paired p LEFT JOIN closes x ON x.symbol = p.symbol AND x.d = p.exit_date
)
SELECT symbol, request_date, trade_date, expiry_date, average_percentile, average_percentile_desc, entry_close,
       exit_date, exit_close, n_days, ln(exit_close / entry_close) AS log_return,
       daily_volatility * sqrt(n_days) AS expected_move,
       CASE WHEN daily_volatility * sqrt(n_days) != 0
            THEN abs(ln(exit_close / entry_close)) / (daily_volatility * sqrt(n_days)) END AS move_ratio
FROM measured"""
)
