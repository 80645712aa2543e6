"""Shared DuckDB SQL fragments stating what the screen's steps return.

The jobs are tested against SQL written independently of the Spark plans;
these common table expressions are the building blocks of that SQL. Each
fragment is a ``name AS (...)`` item for a ``WITH`` clause over the landed
tables registered as views under their own names.
"""

from __future__ import annotations

# Current lines: latest landed copy of each file, a repeated line once.
CURRENT_TRADES = """
cur_trades AS (
  SELECT t.* FROM fo_trades t
  JOIN (SELECT src_file, max(landed_at) AS landed_at FROM fo_trades GROUP BY src_file) l
    ON t.src_file = l.src_file AND t.landed_at = l.landed_at
  QUALIFY row_number() OVER (PARTITION BY t.src_file, t.line_no) = 1
)"""

CURRENT_VOLATILITY = """
cur_vol AS (
  SELECT t.* FROM fo_volatility t
  JOIN (SELECT src_file, max(landed_at) AS landed_at FROM fo_volatility GROUP BY src_file) l
    ON t.src_file = l.src_file AND t.landed_at = l.landed_at
  QUALIFY row_number() OVER (PARTITION BY t.src_file, t.line_no) = 1
)"""

INGEST_TRADES = CURRENT_TRADES + """,
trades_typed AS (
  SELECT
    CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS trade_date,
    src_file,
    line_no AS source_order,
    tckr_symb AS symbol,
    trim(fin_instrm_tp, ' \t\r\n') AS instrument_type,
    CASE WHEN regexp_full_match(xpry_dt, '\\d{4}-\\d{2}-\\d{2}')
         THEN CAST(try_strptime(xpry_dt, '%Y-%m-%d') AS DATE) END AS contract_expiry,
    CAST(ttl_tradg_vol AS BIGINT) AS trade_volume
  FROM cur_trades
),
trades AS (SELECT * FROM trades_typed WHERE contract_expiry IS NOT NULL)"""

INGEST_VOLATILITY = CURRENT_VOLATILITY + """,
vol AS (
  SELECT
    CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%d%m%Y') AS DATE) AS trade_date,
    src_file,
    line_no AS source_order,
    symbol,
    CASE WHEN isnan(applicable_daily_vol) THEN NULL ELSE applicable_daily_vol END AS daily_volatility
  FROM cur_vol
)"""


def last_thursday(d: str) -> str:
    """SQL for the last Thursday of the month of date expression ``d``."""
    return f"(last_day({d}) - CAST((isodow(last_day({d})) + 3) % 7 AS INTEGER))"


def next_expiry(d: str) -> str:
    """SQL for the monthly expiry that date expression ``d`` belongs to."""
    following = f"CAST(date_trunc('month', {d}) + INTERVAL 1 MONTH AS DATE)"
    return (
        f"(CASE WHEN {d} <= {last_thursday(d)} THEN {last_thursday(d)} "
        f"ELSE {last_thursday(following)} END)"
    )


LIQUID = """,
liquid AS (
  SELECT trade_date, src_file, source_order, symbol, contract_expiry, trade_volume
  FROM trades
  WHERE instrument_type = 'STF'
    AND contract_expiry = """ + last_thursday("contract_expiry") + """
    AND trade_volume >= 3000
)"""

ABOVE_MEAN = """,
vol_stats AS (
  SELECT trade_date, avg(daily_volatility) AS mean_volatility,
         sum(CAST(daily_volatility AS DECIMAL(24,12))) AS s, count(daily_volatility) AS n
  FROM vol GROUP BY trade_date
),
above AS (
  SELECT v.trade_date, v.src_file, v.source_order, v.symbol, v.daily_volatility, s.mean_volatility
  FROM vol v JOIN vol_stats s USING (trade_date)
  WHERE CAST(v.daily_volatility AS DECIMAL(24,12)) * s.n > s.s
)"""

HOLIDAYS = """
hol AS (
  SELECT DISTINCT CAST(try_strptime(trim(holiday_date, ' \t\r\n'), '%Y-%m-%d') AS DATE) AS holiday
  FROM market_holidays
  WHERE regexp_full_match(trim(holiday_date, ' \t\r\n'), '\\d{4}-\\d{2}-\\d{2}')
)"""


def open_days(lo: str, hi: str) -> str:
    """Fragment ``open_days(d)``: open days from ``lo`` to 60 days past ``hi`` (SQL scalars)."""
    return f""",
open_days AS (
  SELECT CAST(g.d AS DATE) AS d
  FROM generate_series(CAST(({lo}) AS TIMESTAMP), CAST(({hi}) AS TIMESTAMP) + INTERVAL 60 DAY,
                       INTERVAL 1 DAY) g(d)
  WHERE isodow(g.d) < 6 AND CAST(g.d AS DATE) NOT IN (SELECT holiday FROM hol WHERE holiday IS NOT NULL)
)"""


REQUESTS_RESOLVED = HOLIDAYS + open_days(
    "SELECT min(request_date) FROM screen_requests", "SELECT max(request_date) FROM screen_requests"
) + """,
req AS (
  SELECT request_date, run_date FROM screen_requests
  QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY requested_at DESC, request_id DESC) = 1
),
req_trade AS (
  SELECT r.request_date, r.run_date, (SELECT min(d) FROM open_days o WHERE o.d >= r.request_date) AS trade_date
  FROM req r
),
resolved AS (
  SELECT request_date, run_date, trade_date,
         (SELECT min(d) FROM open_days o WHERE o.d > rt.trade_date) AS ban_date
  FROM req_trade rt
)"""


def ban_list(skip_rows: int) -> str:
    """Fragment ``bans(ban_date, symbol)`` skipping the title and ``skip_rows`` entries."""
    return f""",
cur_bans AS (
  SELECT t.* FROM fo_ban_lines t
  JOIN (SELECT src_file, max(landed_at) AS landed_at FROM fo_ban_lines GROUP BY src_file) l
    ON t.src_file = l.src_file AND t.landed_at = l.landed_at
  QUALIFY row_number() OVER (PARTITION BY t.src_file, t.line_no) = 1
),
ban_lines_ranked AS (
  SELECT src_file, line, row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS pos
  FROM cur_bans WHERE NOT regexp_full_match(line, '\\s*')
),
bans AS (
  SELECT DISTINCT
    CAST(try_strptime(regexp_extract(src_file, '(\\d{{8}})', 1), '%d%m%Y') AS DATE) AS ban_date,
    NULLIF(regexp_extract(regexp_extract(line, '([^,]*)$', 1), '(\\S+)\\s*$', 1), '') AS symbol
  FROM ban_lines_ranked WHERE pos > {1 + skip_rows}
)"""


JOINED = """,
joined AS (
  SELECT l.trade_date, l.symbol, l.contract_expiry, l.trade_volume, a.daily_volatility,
         l.src_file AS trade_src_file, l.source_order AS trade_order,
         a.src_file AS vol_src_file, a.source_order AS vol_order
  FROM liquid l JOIN above a ON l.trade_date = a.trade_date AND l.symbol = a.symbol
)"""


def percentile(value: str, group: str) -> str:
    """SQL for the average-rank percentile of ``value`` within ``group``."""
    w = f"PARTITION BY {group} ORDER BY {value}"
    return (
        f"CASE WHEN {value} IS NOT NULL THEN CAST(ceil(((rank() OVER ({w}) + count({value}) OVER ({w})) / 2.0)"
        f" / count({value}) OVER (PARTITION BY {group}) * 100) AS INTEGER) END"
    )


BAND = """CASE WHEN average_percentile >= 80 THEN 'Very High'
            WHEN average_percentile >= 60 THEN 'High'
            WHEN average_percentile >= 40 THEN 'Moderate'
            WHEN average_percentile >= 20 THEN 'Low'
            WHEN average_percentile < 20 THEN 'Very Low'
            ELSE 'Unknown' END"""

SCORED = """,
pct AS (
  SELECT *, """ + percentile("trade_volume", "trade_date") + """ AS percentile_volume,
            """ + percentile("daily_volatility", "trade_date") + """ AS percentile_volatility
  FROM after_ban
),
scored AS (
  SELECT *, """ + BAND + """ AS average_percentile_desc
  FROM (SELECT *, CAST(ceil((percentile_volume + percentile_volatility) / 2.0) AS INTEGER) AS average_percentile
        FROM pct)
),
kept AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY trade_date, symbol
                             ORDER BY trade_src_file DESC, trade_order DESC, vol_src_file DESC, vol_order DESC) = 1
)"""


def screen_ctes(skip_rows: int = 1) -> str:
    """All fragments up to ``kept`` (one scored row per trade date and symbol)."""
    return (
        "WITH "
        + REQUESTS_RESOLVED
        + ","
        + INGEST_TRADES
        + LIQUID
        + ","
        + INGEST_VOLATILITY
        + ABOVE_MEAN
        + ban_list(skip_rows)
        + JOINED
        + """,
after_ban AS (
  SELECT j.* FROM joined j
  WHERE NOT EXISTS (
    SELECT 1 FROM bans b
    WHERE b.ban_date = (SELECT min(d) FROM open_days o WHERE o.d > j.trade_date) AND b.symbol = j.symbol)
)"""
        + SCORED
    )


def screen_sql(skip_rows: int = 1, expiry_from: str = "run_date") -> str:
    """The daily screen's rows for every requested date."""
    return (
        screen_ctes(skip_rows)
        + """
SELECT k.symbol, k.trade_volume, k.daily_volatility, k.percentile_volume, k.percentile_volatility,
       k.average_percentile, k.average_percentile_desc,
       """
        + next_expiry(f"r.{expiry_from}")
        + """ AS expiry_date,
       r.run_date AS processed_timestamp, r.request_date
FROM kept k JOIN resolved r ON k.trade_date = r.trade_date
"""
    )


def feed_span_open_days() -> str:
    """Fragment ``open_days`` spanning the trades feed's file dates (needs ``hol``)."""
    return open_days(
        "SELECT min(CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE)) FROM fo_trades",
        "SELECT max(CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE)) FROM fo_trades",
    )


AFTER_BAN = """,
after_ban AS (
  SELECT j.*, (SELECT min(d) FROM open_days o WHERE o.d > j.trade_date) AS ban_date FROM joined j
  WHERE NOT EXISTS (
    SELECT 1 FROM bans b
    WHERE b.ban_date = (SELECT min(d) FROM open_days o WHERE o.d > j.trade_date) AND b.symbol = j.symbol)
)"""


def feed_screen_ctes(skip_rows: int = 1) -> str:
    """Fragments up to ``kept`` over every trade date of the feeds (no requests)."""
    return (
        "WITH "
        + HOLIDAYS
        + feed_span_open_days()
        + ","
        + INGEST_TRADES
        + LIQUID
        + ","
        + INGEST_VOLATILITY
        + ABOVE_MEAN
        + ban_list(skip_rows)
        + JOINED
        + AFTER_BAN
        + SCORED
    )
