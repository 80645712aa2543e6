"""Broadcast decisions for lookup tables.

A lookup table is broadcast only when its size is bounded: either by a
bound known on the driver before the table is computed (a date-keyed table
inside a calendar span of known length), or by measuring it. Beyond the
limit the join shuffles, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when ``row_bound``, a proven upper bound of its rows, is within ``max_rows``."""
    return F.broadcast(df) if row_bound <= max_rows else df


def broadcast_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, keep: list[DataFrame] | None = None
) -> DataFrame:
    """Materialise a derived lookup table and broadcast it when its measured size allows.

    For tables without a bound known in advance (one row per landed file,
    say). The table is persisted (memory, spilling to disk; a lost block is
    recomputed from its short lineage) and counted in one job. ``keep``
    collects the persisted table so its owner can release it.
    """
    saved = df.persist(StorageLevel.MEMORY_AND_DISK)
    if keep is not None:
        keep.append(saved)
    return broadcast_within(saved, saved.count(), max_rows)
