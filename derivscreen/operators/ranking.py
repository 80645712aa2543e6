"""Average-rank percentiles computed without gathering a group into one task.

For a value ``x`` in a group of ``n`` non-null values, the average rank is
``(#values < x) + (#values == x + 1) / 2`` (ties share the mean of their
positions), and the percentile is ``ceil(rank / n * 100)``.

A plain window ``PARTITION BY group ORDER BY value`` would sort a whole
group in one task. Instead:

1. the rows are pre-aggregated to a histogram ``(group, value, count)`` -
   a map-side combined aggregate, so a hot value costs one row;
2. approximate quantiles of each group's distinct values split the value
   range into ``buckets`` contiguous slices;
3. the rows below each slice come from a tiny per-slice total table, and
   the rows below a value inside its slice from a window partitioned by
   ``(group, slice)``;
4. the percentile is joined back to the rows on ``(group, value)``.

The slices are only used to split work; ranks are exact whatever the
quantile error.

``rank_percentiles`` measures the largest group first and uses a single
window per group when every group fits one task's budget, which is the
cheaper plan for a market's daily cross-section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from derivscreen.functions.scoring import percentile_from_rank
from derivscreen.operators.joins import broadcast_within

# Value slices per group; each slice is ranked by its own window task.
DEFAULT_BUCKETS = 64
# Relative accuracy parameter of the slice boundaries (work split only).
BOUNDARY_ACCURACY = 1000
# Largest group ranked by one window task; larger groups are sliced.
WINDOW_MAX_GROUP_ROWS = 5_000_000


def _lookup(df: DataFrame, row_bound: int | None) -> DataFrame:
    return df if row_bound is None else broadcast_within(df, row_bound)


def rank_histogram(
    df: DataFrame,
    value: str,
    by: list[str],
    buckets: int = DEFAULT_BUCKETS,
    group_bound: int | None = None,
) -> DataFrame:
    """Per ``(by, value)``: ``_cnt`` rows, ``_below`` rows with smaller values and ``_n`` rows in the group.

    ``group_bound``, when known, is an upper bound of the number of groups;
    the per-group and per-slice lookup tables are then broadcast within it.
    """
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*by).agg(
        F.percentile_approx(value, fractions, BOUNDARY_ACCURACY).alias("_bounds"),
        F.sum("_cnt").alias("_n"),
    )
    sliced = hist.join(_lookup(bounds, group_bound), by).select(
        *by,
        value,
        "_cnt",
        "_n",
        F.size(F.filter("_bounds", lambda b: b < v)).alias("_slice"),
    )
    slice_totals = sliced.groupBy(*by, "_slice").agg(F.sum("_cnt").alias("_slice_cnt"))
    earlier_slices = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_totals.select(
        *by,
        "_slice",
        F.coalesce(F.sum("_slice_cnt").over(earlier_slices), F.lit(0)).alias("_offset"),
    )
    earlier_values = Window.partitionBy(*by, "_slice").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced.withColumn(
            "_in_slice", F.coalesce(F.sum("_cnt").over(earlier_values), F.lit(0))
        )
        .join(_lookup(offsets, None if group_bound is None else group_bound * buckets), [*by, "_slice"])
        .select(*by, value, "_cnt", "_n", (F.col("_offset") + F.col("_in_slice")).alias("_below"))
    )


def percentile_table(
    df: DataFrame,
    value: str,
    by: list[str] | str,
    out: str,
    buckets: int = DEFAULT_BUCKETS,
    group_bound: int | None = None,
) -> DataFrame:
    """``(by, value, out)``: the 1..100 average-rank percentile of each distinct non-null value."""
    by = [by] if isinstance(by, str) else list(by)
    return rank_histogram(df, value, by, buckets, group_bound).select(
        *by,
        value,
        percentile_from_rank(
            F.col("_below") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0), F.col("_n")
        ).alias(out),
    )


def average_rank_percentiles(
    df: DataFrame,
    columns: dict[str, str],
    by: list[str] | str,
    buckets: int = DEFAULT_BUCKETS,
    group_bound: int | None = None,
) -> DataFrame:
    """Add one percentile column per ``{value: out}`` entry, each ranked within ``by``.

    Every ranking is computed from ``df`` itself and joined back once, so
    ranking several columns does not nest plans. NULL values get a NULL
    percentile and do not count in the group size.
    """
    by = [by] if isinstance(by, str) else list(by)
    result = df
    for value, out in columns.items():
        table = percentile_table(df, value, by, out, buckets, group_bound)
        result = result.join(table, [*by, value], "left")
    return result


def average_rank_percentile(
    df: DataFrame,
    value: str,
    by: list[str] | str,
    out: str,
    buckets: int = DEFAULT_BUCKETS,
    group_bound: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1..100 average-rank percentile of ``value`` within ``by``."""
    return average_rank_percentiles(df, {value: out}, by, buckets, group_bound)


def window_rank_percentiles(df: DataFrame, columns: dict[str, str], by: list[str] | str) -> DataFrame:
    """Same result as ``average_rank_percentiles`` with one window task per group.

    All columns share the partitioning by ``by``, so the plan has one
    shuffle. Use only for groups of bounded size (see ``rank_percentiles``).
    """
    by = [by] if isinstance(by, str) else list(by)
    group = Window.partitionBy(*by)
    result = df
    for value, out in columns.items():
        v = F.col(value)
        ordered = group.orderBy(v.asc_nulls_last())
        lo = F.rank().over(ordered)
        hi = F.count(v).over(ordered)
        n = F.count(v).over(group)
        pct = percentile_from_rank((lo + hi) / F.lit(2.0), n)
        result = result.withColumn(out, F.when(v.isNotNull(), pct))
    return result


def window_rank_percentile(df: DataFrame, value: str, by: list[str] | str, out: str) -> DataFrame:
    """One-column form of ``window_rank_percentiles``."""
    return window_rank_percentiles(df, {value: out}, by)


def largest_group(df: DataFrame, by: list[str]) -> int:
    """Row count of the largest ``by`` group (one aggregate job)."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def rank_percentiles(
    df: DataFrame,
    columns: dict[str, str],
    by: list[str] | str,
    group_bound: int | None = None,
    max_group_rows: int = WINDOW_MAX_GROUP_ROWS,
) -> DataFrame:
    """Average-rank percentiles, choosing the plan from the measured group sizes.

    Groups within ``max_group_rows`` are ranked by one window each;
    otherwise every group is sliced (``average_rank_percentiles``). Both give
    identical results. ``df`` is scanned once for the check, so callers
    pass a materialised table.
    """
    by = [by] if isinstance(by, str) else list(by)
    if largest_group(df, by) <= max_group_rows:
        return window_rank_percentiles(df, columns, by)
    return average_rank_percentiles(df, columns, by, group_bound=group_bound)
