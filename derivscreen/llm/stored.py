"""Intermediate tables that later steps read from files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from derivscreen.session import run_folder


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` under the checkpoint folder and read it back.

    This ends its lineage like a checkpoint, so lost executors cost no
    recomputation. Unlike one, the files tell Spark their size: it broadcasts
    a small table by itself, shuffles a large one, and packs small files into
    few tasks.
    """
    folder = run_folder(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
