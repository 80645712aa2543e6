"""The result table with every load kept readable.

``ResultLoads`` stores a row each time a load gives a key new values, with
the load that wrote it. A load's table is then the newest row of each key up
to that load, so that earlier tables stay as they were, whatever follows.

Rows lie in parts, which are written once. A commit names the parts that
count; it is one row in one file, so a load that stops halfway changes
nothing. One writer runs at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from derivscreen.functions.text import fold_symbol
from derivscreen.operators import history as h

VALUES = [name for name, _ in h.TABLE_COLUMNS]
LOADS_SCHEMA = "load bigint, loaded_at timestamp"
ROWS_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in h.TABLE_COLUMNS) + f", {LOADS_SCHEMA}"
COMMITS_SCHEMA = "commit bigint, rows array<string>, loads array<string>, first_load bigint"
# Loads follow each other in this order.
ORDER = ["loaded_at", "load"]
KEY = ["request_date", "_key"]


def with_key(rows: DataFrame) -> DataFrame:
    """Add ``_key``, by which symbols are compared: without case and accents."""
    return rows.withColumn("_key", fold_symbol("symbol", strip=False))


def changed_rows(rows: DataFrame) -> DataFrame:
    """``rows`` without those equal in every value to the row of their key in the load before."""
    values = F.struct(*VALUES)
    before = F.lag(values).over(Window.partitionBy(*KEY).orderBy(*ORDER))
    return with_key(rows).withColumn("_before", before).where(~values.eqNullSafe(F.col("_before"))).drop("_before", "_key")


class ResultLoads:
    """All versions of the rows of a result table under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def _head(self) -> Row:
        """The last commit."""
        try:
            commits = self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException:  # no folder yet
            return Row(commit=0, rows=[], loads=[], first_load=None)
        return commits.orderBy(F.desc("commit")).first() or Row(commit=0, rows=[], loads=[], first_load=None)

    def _commit(self, head: Row, rows: list[str], loads: list[str], first_load: int | None) -> None:
        entry = self.spark.createDataFrame([(head.commit + 1, rows, loads, first_load)], COMMITS_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _write(self, rows: DataFrame, order: list[str]) -> str:
        part = f"parts/{uuid.uuid4().hex}"
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{self.root}/{part}")
        return part

    def _read(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part}" for part in parts])

    def loads(self) -> DataFrame:
        """``(load, loaded_at)`` of every load, those that changed nothing included."""
        return self._read(self._head().loads, LOADS_SCHEMA)

    def add(self, loads: DataFrame, batches: DataFrame) -> None:
        """Merge the batches of one or many new loads, one load after another.

        ``loads`` has ``load, loaded_at`` and ``batches`` conformed result rows
        with the same two columns. A batch row replaces the row of its symbol
        and request date, compared without case and accents, unless all values
        are equal. Raises ``ValueError``, writing nothing, if a load comes
        before a stored one, if it is stored already, or if it has two rows with
        one key.
        """
        head = self._head()
        loads = loads.select("load", "loaded_at").checkpoint()
        first = loads.orderBy(*ORDER).first()
        if first is None:
            return
        last = self._read(head.loads, LOADS_SCHEMA).orderBy(*[F.desc(c) for c in ORDER]).first()
        if last and (last.loaded_at, last.load) >= (first.loaded_at, first.load):
            raise ValueError(f"load {first.load} does not come after load {last.load}")
        batches = batches.select(*VALUES, "load", "loaded_at").checkpoint()
        twice = with_key(batches).groupBy("load", *KEY).count().where("count > 1").first()
        if twice:
            raise ValueError(f"load {twice.load} has several rows for {twice['_key']}, {twice.request_date}")
        # Of the stored rows only the current ones of the batches' dates matter.
        stored = self._read(head.rows, ROWS_SCHEMA).join(batches.select("request_date").distinct(), "request_date", "left_semi")
        merged = changed_rows(self._newest(stored).unionByName(batches))
        new = merged.join(F.broadcast(loads.agg(F.min(F.struct(*ORDER)).alias("_first"))), F.struct(*ORDER) >= F.col("_first")).drop("_first")
        rows = self._write(new, ["request_date", "symbol"])
        self._commit(head, [*head.rows, rows], [*head.loads, self._write(loads, ORDER)], head.first_load)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """The newest row of each key."""
        columns = [*VALUES, "load", "loaded_at"]
        newest = with_key(rows).groupBy(*KEY).agg(F.max_by(F.struct(*columns), F.struct(*ORDER)).alias("_row"))
        return newest.select("_row.*")

    def _until(self, head: Row, load: int) -> Column:
        """Whether a row was written by ``load`` or an earlier one."""
        wanted = [load] if head.first_load is None else [load, head.first_load]
        found = {row.load: row for row in self._read(head.loads, LOADS_SCHEMA).where(F.col("load").isin(wanted)).collect()}
        if load not in found:
            raise ValueError(f"there is no load {load}")
        at, first = found[load], found.get(head.first_load)
        if first and (at.loaded_at, at.load) < (first.loaded_at, first.load):
            raise ValueError(f"rows that only loads before {first.load} need were removed")
        earlier = F.col("loaded_at") < F.lit(at.loaded_at)
        return earlier | ((F.col("loaded_at") == F.lit(at.loaded_at)) & (F.col("load") <= at.load))

    def as_of(self, load: int) -> DataFrame:
        """The table as ``load`` left it; ``load`` and ``loaded_at`` tell which load wrote a row."""
        head = self._head()
        return self._newest(self._read(head.rows, ROWS_SCHEMA).where(self._until(head, load)))

    def changes(self, earlier: int, later: int) -> DataFrame:
        """Rows of the table as of ``later`` that are new or have other values than as of ``earlier``.

        ``before`` holds the earlier values, null for a new row. Loads delete no rows.
        """
        before = with_key(self.as_of(earlier)).select(*KEY, F.struct(*VALUES).alias("before"))
        after = with_key(self.as_of(later)).join(before, KEY, "left")
        return after.where(~F.struct(*VALUES).eqNullSafe(F.col("before"))).select(*VALUES, "load", "before")

    def versions(self) -> DataFrame:
        """Every version of every row, with ``from_load`` that wrote it and ``to_load`` that replaced it, if any."""
        rows = with_key(self._read(self._head().rows, ROWS_SCHEMA))
        replaced = F.lead("load").over(Window.partitionBy(*KEY).orderBy(*ORDER))
        return rows.select(*VALUES, F.col("load").alias("from_load"), replaced.alias("to_load"))

    def forget_before(self, load: int) -> None:
        """Remove versions that no read as of ``load`` or later needs; earlier loads can't be read afterwards.

        Their files stay where they are until the folder's owner clears them.
        """
        head = self._head()
        until = self._until(head, load)
        rows = self._read(head.rows, ROWS_SCHEMA)
        needed = [self._newest(rows.where(until)), rows.where(~until)]
        part = self._write(reduce(DataFrame.unionByName, needed), ["request_date", "symbol"])
        self._commit(head, [part], head.loads, load)
