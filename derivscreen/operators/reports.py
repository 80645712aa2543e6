"""Reports over screen results, feeds and ban lists.

Per-symbol time-series steps use windows partitioned by symbol; a symbol
has at most one row per calendar day, so each window is bounded by the
date span rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derivscreen.functions.dates import year_month
from derivscreen.functions.scoring import BANDS, composite_score, percentile_from_rank, score_band
from derivscreen.functions.text import strip_ws
from derivscreen.operators.calendar import TradingCalendar
from derivscreen.operators.joins import broadcast_within
from derivscreen.operators.screen import SCORED_COLUMNS, SOURCE_ORDER

BAND_LABELS = [label for label, _ in BANDS]
# Instrument types counted separately in the daily feed statistics.
INSTRUMENT_TYPES = ["STF", "STO", "IDF", "IDO"]
# Default number of symbols in the daily top list.
DEFAULT_TOP_K = 10
# Decay of the exponentially weighted volatility recursion.
EWMA_LAMBDA = 0.995
# Quantile slices used by the approximate percentile scorer.
APPROX_SLICES = 400
APPROX_ACCURACY = 100_000


def band_distribution(screen: DataFrame) -> DataFrame:
    """Per requested date with rows, the count and share of symbols in every band (0 when none)."""
    totals = screen.groupBy("request_date").agg(F.count(F.lit(1)).alias("_total"))
    counts = screen.groupBy("request_date", F.col("average_percentile_desc").alias("band")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    frame = totals.select("request_date", "_total", F.explode(F.array(*[F.lit(b) for b in BAND_LABELS])).alias("band"))
    return frame.join(counts, ["request_date", "band"], "left").select(
        "request_date",
        "band",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_symbols"),
        (F.coalesce("_n", F.lit(0)) / F.col("_total")).alias("share"),
    )


def score_timeseries(screen: DataFrame) -> DataFrame:
    """Each symbol's screened scores with the previous screened date and the change since."""
    w = Window.partitionBy("symbol").orderBy("request_date")
    prev_desc = F.lag("average_percentile_desc").over(w)
    return screen.select(
        "symbol",
        "request_date",
        "average_percentile",
        F.lag("request_date").over(w).alias("prev_request_date"),
        F.lag("average_percentile").over(w).alias("prev_average"),
        (F.col("average_percentile") - F.lag("average_percentile").over(w)).alias("score_change"),
        F.coalesce(~F.col("average_percentile_desc").eqNullSafe(prev_desc) & prev_desc.isNotNull(), F.lit(False))
        .alias("band_changed"),
    )


def open_day_runs(rows: DataFrame, key: str, date_col: str, calendar: TradingCalendar) -> DataFrame:
    """Tag ``rows`` (one per ``key`` and open ``date_col``) with ``_run``: runs of consecutive open days.

    A row starts a run unless the key's previous row is on the open day just
    before it.
    """
    prev_open = calendar.lookup().select(F.col("cal_date").alias(date_col), F.col("prev_open_day").alias("_prev_open"))
    w = Window.partitionBy(key).orderBy(date_col)
    starts = (
        rows.join(prev_open, date_col)
        .withColumn("_prev", F.lag(date_col).over(w))
        .withColumn("_start", F.when(F.col("_prev").eqNullSafe(F.col("_prev_open")), 0).otherwise(1))
    )
    return starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def screen_streaks(screen: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Runs of consecutive open days on which a symbol stayed in the screen."""
    open_days = calendar.lookup().where(~F.col("is_closed")).select(F.col("cal_date").alias("request_date"))
    rows = screen.join(open_days, "request_date", "left_semi").select("symbol", "request_date", "average_percentile")
    return (
        open_day_runs(rows, "symbol", "request_date", calendar)
        .groupBy("symbol", "_run")
        .agg(
            F.min("request_date").alias("start_date"),
            F.max("request_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("average_percentile").alias("max_average"),
        )
        .drop("_run")
    )


def ban_spells(bans: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Periods during which a symbol stayed on the ban list on consecutive open days."""
    return (
        open_day_runs(bans.select("symbol", "ban_date"), "symbol", "ban_date", calendar)
        .groupBy("symbol", "_run")
        .agg(
            F.min("ban_date").alias("start_date"),
            F.max("ban_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .drop("_run")
    )


def top_scored(screen: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` highest-scoring symbols of each requested date.

    Ordered by score, then volume (both descending), then symbol; the
    row-number filter lets Spark keep only the top rows per partition
    before the shuffle.
    """
    w = Window.partitionBy("request_date").orderBy(
        F.col("average_percentile").desc(), F.col("trade_volume").desc(), F.col("symbol").asc()
    )
    return (
        screen.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("request_date", "rank", "symbol", "average_percentile", "trade_volume")
    )


def monthly_summary(screen: DataFrame) -> DataFrame:
    """Per month and symbol: days screened, mean and best score, last band and total volume."""
    return screen.groupBy(year_month("request_date").alias("year_month"), "symbol").agg(
        F.count(F.lit(1)).alias("days_screened"),
        F.avg("average_percentile").alias("avg_score"),
        F.max("average_percentile").alias("max_score"),
        F.max_by("average_percentile_desc", "request_date").alias("last_band"),
        F.sum("trade_volume").alias("total_volume"),
    )


def feed_stats(lines: DataFrame, liquid: DataFrame, date_span: int) -> DataFrame:
    """Per trade date: size and make-up of the trades feed and its liquid monthly futures."""
    kind = strip_ws("fin_instrm_tp")
    counts = [F.count(F.when(kind == t, 1)).alias(f"n_{t.lower()}") for t in INSTRUMENT_TYPES]
    stats = lines.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("tckr_symb").alias("n_symbols"),
        *counts,
        F.count(F.when(~kind.isin(*INSTRUMENT_TYPES) | kind.isNull(), 1)).alias("n_other"),
        F.sum("ttl_tradg_vol").alias("total_volume"),
    )
    n_liquid = broadcast_within(liquid.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_liquid")), date_span)
    return stats.join(n_liquid, "trade_date", "left").select(
        *stats.columns, F.coalesce("n_liquid", F.lit(0)).cast("bigint").alias("n_liquid")
    )


def contract_multiplicity(candidates: DataFrame) -> DataFrame:
    """Symbols with several ranked contracts on a date, and the contract the dedup kept."""
    kept = F.max(F.struct(*SOURCE_ORDER, "contract_expiry", "trade_volume")).alias("_kept")
    return (
        candidates.groupBy("trade_date", "symbol")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("contract_expiry")).alias("expiries"),
            kept,
        )
        .where(F.col("n_rows") > 1)
        .select("trade_date", "symbol", "n_rows", "expiries",
                F.col("_kept.contract_expiry").alias("kept_expiry"),
                F.col("_kept.trade_volume").alias("kept_volume"))
    )


def approx_volume_quantiles(liquid: DataFrame) -> DataFrame:
    """Per trade date: exact row count and approximate median, 90th and 99th percentile of volume."""
    q = F.percentile_approx("trade_volume", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    return liquid.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "trade_date", "n",
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
    )


def approx_distinct_symbols(lines: DataFrame) -> DataFrame:
    """Per trade date: exact line count and a HyperLogLog estimate of distinct symbols."""
    return lines.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("tckr_symb", 0.01).alias("n_symbols_est"),
    )


def approx_percentile_scores(
    candidates: DataFrame, by: str = "trade_date", group_bound: int | None = None
) -> DataFrame:
    """Volume and volatility percentiles estimated from per-day quantile sketches.

    Each day keeps ``APPROX_SLICES`` quantiles of each value (a mergeable
    sketch aggregated without gathering the day); a row's average rank is
    estimated from how many quantiles lie below and at its value. Larger
    values never get smaller percentiles; results are clipped to 1..100.
    """
    fractions = [i / APPROX_SLICES for i in range(1, APPROX_SLICES + 1)]
    result = candidates
    for value, out in (("trade_volume", "percentile_volume"), ("daily_volatility", "percentile_volatility")):
        sketch = candidates.groupBy(by).agg(
            F.percentile_approx(value, fractions, APPROX_ACCURACY).alias(f"_q_{value}"),
            F.count(value).alias(f"_n_{value}"),
        )
        if group_bound is not None:
            sketch = broadcast_within(sketch, group_bound)
        v = F.col(value)
        qs = F.col(f"_q_{value}")
        below = F.size(F.filter(qs, lambda b: b < v)) / F.lit(float(APPROX_SLICES))
        at_or_below = F.size(F.filter(qs, lambda b: b <= v)) / F.lit(float(APPROX_SLICES))
        n = F.col(f"_n_{value}")
        est_rank = (below + at_or_below) / F.lit(2.0) * n + F.lit(0.5)
        pct = F.least(F.greatest(percentile_from_rank(est_rank, n), F.lit(1)), F.lit(100))
        result = result.join(sketch, by, "left").withColumn(out, F.when(v.isNotNull(), pct)).drop(
            f"_q_{value}", f"_n_{value}"
        )
    avg = composite_score("percentile_volume", "percentile_volatility")
    return (
        result.withColumn("average_percentile", avg)
        .withColumn("average_percentile_desc", score_band("average_percentile"))
        .select(*SCORED_COLUMNS)
    )


def ewma_recompute(lines: DataFrame, lam: float = EWMA_LAMBDA) -> DataFrame:
    """Recompute each symbol's daily volatility by the exponentially weighted recursion.

    ``s_t = lam * s_{t-1} + (1 - lam) * c_t**2`` with ``s_0`` the first
    line's previous volatility squared, ``v_t = sqrt(s_t)``. Unrolled,
    ``s_t = lam**t * (s_0 + (1 - lam) * sum_{i<=t} lam**-i * c_i**2)``, a
    running sum over each symbol's dates. A NULL input makes the rest of the
    symbol's values NULL.
    """
    first_line = F.min(F.struct("src_file", "line_no", "underlying_log_return", "prev_underlying_vol",
                                "underlying_daily_vol")).alias("_first")
    daily = lines.where(F.col("symbol").isNotNull()).groupBy("symbol", "trade_date").agg(first_line).select(
        "symbol", "trade_date",
        F.col("_first.underlying_log_return").alias("c"),
        F.col("_first.prev_underlying_vol").alias("p"),
        F.col("_first.underlying_daily_vol").alias("published_vol"),
    )
    w = Window.partitionBy("symbol").orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    t = F.row_number().over(w)
    steps = daily.withColumn("_t", t).withColumn(
        "_term", F.col("c") * F.col("c") * F.pow(F.lit(lam), -F.col("_t"))
    )
    s0 = F.first("p").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    nulls = F.sum(F.when(F.col("c").isNull(), 1).otherwise(0)).over(upto)
    s_t = F.pow(F.lit(lam), F.col("_t")) * (s0 * s0 + F.lit(1 - lam) * F.sum("_term").over(upto))
    computed = F.when((nulls == 0) & s0.isNotNull(), F.sqrt(s_t))
    return steps.select(
        "symbol", "trade_date", computed.alias("computed_vol"), "published_vol"
    ).withColumn("abs_diff", F.abs(F.col("computed_vol") - F.col("published_vol")))
