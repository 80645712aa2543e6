"""Market measures beside the screen: futures index, option positions and implied volatility, return patterns.

Each job is a function of ``(spark, tables_dir)``; the ``*_SQL`` constants
state in DuckDB SQL what each job returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import parse_iso_date
from derivscreen.functions.options import implied_volatility
from derivscreen.functions.text import strip_ws
from derivscreen.operators import returns
from derivscreen.plans import sql_common as q
from derivscreen.sources import feeds
from derivscreen.sources.tables import read_table

FUTURES = ("STF",)
OPTIONS = ("STO", "IDO")
# Closer to its bounds than this, a settlement price says nothing about volatility.
PRICE_MARGIN = 0.005
DAYS_PER_YEAR = 365
# Exact strikes and payouts, so that equal payouts are equal.
STRIKE_DECIMAL, CONTRACTS_DECIMAL = "decimal(20,6)", "decimal(17,0)"


def _contracts(
    spark: SparkSession, tables_dir: str, instruments: tuple[str, ...], columns: dict[str, str], repeats: bool = False
) -> DataFrame:
    """Current trades lines of some instruments with a real expiry date; ``columns`` maps raw columns to names.

    With ``repeats``, a line that landed several times in one copy stays so.
    """
    raw = read_table(spark, tables_dir, "fo_trades").where(strip_ws("fin_instrm_tp").isin(*instruments))
    # Copies of a file differ in their lines, so the latest one is judged on the whole table.
    latest = feeds.latest_copies(read_table(spark, tables_dir, "fo_trades"))
    typed = raw.select(
        feeds.file_date("src_file", feeds.TRADES_NAME_DATE).alias("trade_date"),
        "src_file",
        "landed_at",
        "line_no",
        F.col("tckr_symb").alias("symbol"),
        parse_iso_date("xpry_dt").alias("contract_expiry"),
        *(F.col(old).alias(new) for old, new in columns.items()),
    ).where(F.col("contract_expiry").isNotNull())
    current = feeds.keep_current(typed, raw, feeds.broadcast_small(latest), repeats)
    return current.drop("landed_at").withColumnRenamed("line_no", "source_order")


def _positive(*names: str) -> Column:
    """Whether all values are numbers above 0 (NaN and null are not)."""
    checks = [(F.col(name) > 0) & ~F.isnan(name) for name in names]
    return F.coalesce(F.array_min(F.array(*(F.coalesce(check, F.lit(False)) for check in checks))), F.lit(False))


def _last_per(lines: DataFrame, key: list[str], value: str) -> DataFrame:
    """The last value per key in source order."""
    last = F.max(F.struct("src_file", "source_order", value))[value]
    return lines.groupBy(*key).agg(last.alias(value))


def futures_index(prices: DataFrame) -> DataFrame:
    """One continuous index per symbol from ``prices(symbol, trade_date, contract_expiry, price)``.

    A day's return is that of the nearest contract priced on this day and on
    the symbol's previous one, so rolling to the next contract makes no jump.
    """
    by_contract = Window.partitionBy("symbol", "contract_expiry").orderBy("trade_date")
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    held = prices.select(
        "symbol",
        "trade_date",
        F.struct(
            "contract_expiry",
            F.lag("trade_date").over(by_contract).alias("since"),
            (F.col("price") / F.lag("price").over(by_contract)).alias("growth"),
        ).alias("contract"),
    )
    # A day lists a handful of contracts per symbol.
    days = held.groupBy("symbol", "trade_date").agg(F.collect_list("contract").alias("contracts"))
    days = days.withColumn("previous", F.lag("trade_date").over(by_day))
    nearest = F.array_min(F.filter("contracts", lambda contract: contract["since"] == F.col("previous")))
    growth = F.coalesce(F.col("nearest.growth"), F.lit(1.0))
    return days.withColumn("nearest", nearest).select(
        "symbol",
        "trade_date",
        F.col("nearest.contract_expiry").alias("contract_expiry"),
        (F.col("nearest.growth") - 1).alias("daily_return"),
        (100 * F.exp(F.sum(F.log(growth)).over(by_day))).alias("index_level"),
    )


def rolled_futures_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's stock futures chained into one price index that starts at 100."""
    lines = _contracts(spark, tables_dir, FUTURES, {"sttlm_pric": "price"})
    usable = lines.where(F.col("symbol").isNotNull() & (F.col("contract_expiry") >= F.col("trade_date")) & _positive("price"))
    return futures_index(_last_per(usable, ["symbol", "trade_date", "contract_expiry"], "price"))


_TYPED_LINES = (
    "WITH "
    + q.CURRENT_TRADES
    + """,
lines AS (
  SELECT *, CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE) AS trade_date,
         tckr_symb AS symbol, trim(fin_instrm_tp, ' \t\r\n') AS instrument,
         CASE WHEN regexp_full_match(xpry_dt, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(xpry_dt, '%Y-%m-%d') AS DATE) END AS contract_expiry
  FROM cur_trades
)"""
)

ROLLED_FUTURES_INDEX_SQL = (
    _TYPED_LINES
    + """,
prices AS (
  SELECT symbol, trade_date, contract_expiry, sttlm_pric AS price FROM lines
  WHERE instrument = 'STF' AND symbol IS NOT NULL AND contract_expiry >= trade_date
    AND sttlm_pric > 0 AND NOT isnan(sttlm_pric)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, contract_expiry ORDER BY src_file DESC, line_no DESC) = 1
),
days AS (
  SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
  FROM (SELECT DISTINCT symbol, trade_date FROM prices)
),
moves AS (
  SELECT d.symbol, d.trade_date, min(p.contract_expiry) AS contract_expiry,
         arg_min(p.price / b.price, p.contract_expiry) AS growth
  FROM days d JOIN prices p USING (symbol, trade_date)
  JOIN prices b ON b.symbol = d.symbol AND b.trade_date = d.previous AND b.contract_expiry = p.contract_expiry
  GROUP BY ALL
)
SELECT d.symbol, d.trade_date, m.contract_expiry, m.growth - 1 AS daily_return,
       100 * product(coalesce(m.growth, 1)) OVER (PARTITION BY d.symbol ORDER BY d.trade_date) AS index_level
FROM days d LEFT JOIN moves m USING (symbol, trade_date)"""
)


def option_implied_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly volatility that the settlement price of each option line implies, null where the price tells none."""
    columns = {"optn_tp": "option_type", "strk_pric": "strike", "undrlyg_pric": "underlying", "sttlm_pric": "price"}
    lines = _contracts(spark, tables_dir, OPTIONS, columns).where(F.col("option_type").isin("CE", "PE"))
    days = F.datediff("contract_expiry", "trade_date")
    price, underlying, strike = F.col("price"), F.col("underlying"), F.col("strike")
    is_call = F.col("option_type") == "CE"
    least = F.greatest(F.when(is_call, underlying - strike).otherwise(strike - underlying), F.lit(0.0))
    most = F.when(is_call, underlying).otherwise(strike)
    telling = (days > 0) & _positive("price", "underlying", "strike")
    telling &= (price - least >= PRICE_MARGIN) & (most - price >= PRICE_MARGIN)
    implied = implied_volatility(price, underlying, strike, days / F.lit(DAYS_PER_YEAR), is_call)
    return lines.select(
        "src_file", "source_order", "trade_date", "symbol", "contract_expiry", "option_type", "strike",
        F.when(telling, implied).alias("implied_vol"),
    )


def option_max_pain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open puts and calls per symbol and expiry, and the strike at which settling would pay holders least."""
    columns = {"optn_tp": "option_type", "strk_pric": "strike", "opn_intrst": "open_interest"}
    lines = _contracts(spark, tables_dir, OPTIONS, columns, repeats=True).where(
        F.col("option_type").isin("CE", "PE")
        & F.col("symbol").isNotNull()
        & _positive("strike")
        & (F.col("strike") < float("inf"))
        & (F.col("open_interest") >= 0)
    )
    group = ["symbol", "trade_date", "contract_expiry"]

    def last_of_type(name: str) -> Column:
        line = F.when(F.col("option_type") == name, F.struct("src_file", "source_order", "open_interest"))
        return F.coalesce(F.max(line)["open_interest"], F.lit(0)).cast(CONTRACTS_DECIMAL)

    # All steps work within a symbol's expiry, so one shuffle and one sort serve them.
    strikes = lines.repartition(*group).groupBy(*group, "strike").agg(
        last_of_type("CE").alias("calls"), last_of_type("PE").alias("puts")
    )
    exact = F.col("strike").cast(STRIKE_DECIMAL)
    # An expiry lists a bounded ladder of strikes: calls below a strike and puts above it pay out.
    below = Window.partitionBy(*group).orderBy("strike").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*group).orderBy("strike").rowsBetween(1, Window.unboundedFollowing)

    def paid(side: str, window: Window) -> Column:
        distance = exact * F.sum(side).over(window) - F.sum(F.col(side) * exact).over(window)
        return F.coalesce(F.abs(distance), F.lit(0))

    payouts = strikes.withColumn("payout", paid("calls", below) + paid("puts", above))
    least = F.min(F.struct("payout", "strike"))
    calls, puts = F.col("call_open_interest"), F.col("put_open_interest")
    return (
        payouts.groupBy(*group)
        .agg(
            F.sum("calls").cast("long").alias("call_open_interest"),
            F.sum("puts").cast("long").alias("put_open_interest"),
            least.alias("least"),
        )
        .select(
            *group,
            "call_open_interest",
            "put_open_interest",
            F.when(calls > 0, puts / calls).alias("put_call_ratio"),
            F.col("least.strike").alias("max_pain_strike"),
            F.col("least.payout").cast("double").alias("min_payout"),
        )
    )


OPTION_MAX_PAIN_SQL = (
    _TYPED_LINES
    + """,
contracts AS (
  SELECT symbol, trade_date, contract_expiry, optn_tp, strk_pric AS k, CAST(strk_pric AS DECIMAL(18,6)) AS exact,
         opn_intrst AS n
  FROM lines
  WHERE instrument IN ('STO', 'IDO') AND optn_tp IN ('CE', 'PE') AND symbol IS NOT NULL AND contract_expiry IS NOT NULL
    AND strk_pric > 0 AND isfinite(strk_pric) AND opn_intrst >= 0
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, contract_expiry, optn_tp, strk_pric
                             ORDER BY src_file DESC, line_no DESC) = 1
),
payouts AS (
  SELECT s.symbol, s.trade_date, s.contract_expiry, s.k,
         sum(c.n * CASE WHEN c.optn_tp = 'CE' THEN greatest(s.exact - c.exact, 0) ELSE greatest(c.exact - s.exact, 0) END) AS payout
  FROM (SELECT DISTINCT symbol, trade_date, contract_expiry, k, exact FROM contracts) s
  JOIN contracts c USING (symbol, trade_date, contract_expiry) GROUP BY ALL
),
least AS (
  SELECT * FROM payouts
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, contract_expiry ORDER BY payout, k) = 1
),
totals AS (
  SELECT symbol, trade_date, contract_expiry,
         CAST(coalesce(sum(n) FILTER (optn_tp = 'CE'), 0) AS BIGINT) AS calls,
         CAST(coalesce(sum(n) FILTER (optn_tp = 'PE'), 0) AS BIGINT) AS puts
  FROM contracts GROUP BY ALL
)
SELECT symbol, trade_date, contract_expiry, calls AS call_open_interest, puts AS put_open_interest,
       CASE WHEN calls > 0 THEN puts / calls END AS put_call_ratio, k AS max_pain_strike,
       CAST(payout AS DOUBLE) AS min_payout
FROM totals JOIN least USING (symbol, trade_date, contract_expiry)"""
)


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "fo_volatility")
    return returns.daily_returns(feeds.current_volatility_lines(raw, columns=["symbol", "underlying_log_return"]))


def volatility_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the volatility of each symbol changed level, and the levels."""
    return returns.volatility_regimes(_returns(spark, tables_dir))


def correlated_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol the five others whose daily returns move most alike."""
    return returns.correlated_symbols(_returns(spark, tables_dir))


CORRELATED_SYMBOLS_SQL = (
    "WITH "
    + q.CURRENT_VOLATILITY
    + """,
moves AS (
  SELECT symbol, regexp_extract(src_file, '(\\d{8})', 1) AS d, underlying_log_return AS r FROM cur_vol
  WHERE symbol IS NOT NULL AND isfinite(underlying_log_return)
  QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY src_file DESC, line_no DESC) = 1
),
pairs AS (
  SELECT a.symbol, b.symbol AS partner, corr(a.r, b.r) AS correlation, CAST(count(*) AS INTEGER) AS n_days
  FROM moves a JOIN moves b ON a.d = b.d AND a.symbol != b.symbol GROUP BY ALL
  HAVING count(*) >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, partner) AS INTEGER) AS partner_rank,
       partner, correlation, n_days
FROM pairs QUALIFY partner_rank <= 5"""
)
