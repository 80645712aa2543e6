"""Row numbers inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, group: str | None, bucket: Column, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 1) and ``group_rows`` to every row of its group.

    ``bucket`` must rise with ``order``: rows are numbered inside their bucket
    and shifted by the rows of the group's earlier buckets, which one small
    row per group and bucket states. Null is a group like any other; with no
    group, all rows are numbered together.
    """
    keys = [group] if group else []
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .withColumn("group_rows", F.sum("_rows").over(Window.partitionBy(*keys)))
        .select(*(F.col(key).alias("_group") for key in keys), F.col("_bucket").alias("_of"), "_before", "group_rows")
    )
    same = F.col("_bucket") == F.col("_of")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col("_group"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_within", within)
        .join(sizes, same)
        .withColumn("rank", F.col("_before") + F.col("_within"))
        .drop("_bucket", "_of", "_before", "_within", *(["_group"] if group else []))
    )
