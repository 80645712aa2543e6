"""Access to the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed tables the screening jobs read.
FEED_TABLES = (
    "fo_trades",
    "fo_volatility",
    "fo_ban_lines",
    "feed_landings",
    "market_holidays",
    "screen_requests",
    "screen_history",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
