"""The stored result history as monthly folders, and the typed result table.

``MonthlyHistory`` keeps one folder per ``year_month`` (CSV with a header,
or Parquet). An upsert reads only the months its batch touches, merges
them with the batch, stages the merged rows under the checkpoint root and
then overwrites exactly those months (dynamic partition overwrite), each
sorted by request date and symbol. Other months' files are not touched.

``ResultTable`` is the relational form: typed columns, unique on
``(symbol, request_date)`` with symbols compared ignoring case and accents,
stored by year and month, keeping each row's first ``created_at``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from derivscreen.functions.dates import year_month
from derivscreen.functions.text import fold_symbol
from derivscreen.operators import history as h
from derivscreen.session import run_folder

# Stored file schema; year_month is the folder key.
STORED_SCHEMA = (
    "symbol string, trade_volume bigint, daily_volatility double, percentile_volume bigint, "
    "percentile_volatility bigint, average_percentile bigint, average_percentile_desc string, "
    "expiry_date date, processed_timestamp date, request_date date, year_month string"
)
# Text comes back as it was written: padding, line breaks and quotes are kept, and null differs from empty.
CSV_FORMAT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": True,
}
SORT_ORDER = ["year_month", "request_date", "symbol"]


def _exists(spark: SparkSession, path: str, fmt: str, schema: str) -> bool:
    """Whether a dataset folder exists (an empty one counts)."""
    try:
        spark.read.schema(schema).format(fmt).load(path)
        return True
    except AnalysisException:
        return False


class MonthlyHistory:
    """Result history stored as one folder per ``year_month``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        if fmt not in ("csv", "parquet"):
            raise ValueError("fmt must be 'csv' or 'parquet'")
        self.spark, self.root, self.fmt = spark, root, fmt

    def _reader(self):
        reader = self.spark.read.format(self.fmt).schema(STORED_SCHEMA)
        if self.fmt == "csv":
            reader = reader.options(**CSV_FORMAT)
        return reader

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Stored rows, of ``months`` only when given (partition pruning reads no other folder)."""
        if not _exists(self.spark, self.root, self.fmt, STORED_SCHEMA):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        rows = self._reader().load(self.root)
        if months is not None:
            rows = rows.where(F.col("year_month").isin(list(months)))
        return rows.select(*h.HISTORY_COLUMNS)

    def write_months(self, rows: DataFrame) -> None:
        """Overwrite the months present in ``rows``; each month's files are sorted by date and symbol."""
        ordered = rows.select(
            *[F.col(c).cast(t) for c, t in _schema_fields()]
        ).repartitionByRange(*SORT_ORDER).sortWithinPartitions(*SORT_ORDER)
        writer = (
            ordered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year_month")
        )
        if self.fmt == "csv":
            writer.options(**CSV_FORMAT).csv(self.root)
        else:
            writer.parquet(self.root)

    def upsert(self, batch: DataFrame) -> list[str]:
        """Fold screen rows into the history; returns the months rewritten.

        Stored rows with a batch row's ``(symbol, request_date)`` are
        replaced, all others kept. An empty batch changes nothing; applying
        the same batch twice equals applying it once.
        """
        staged_batch = h.with_year_month(batch).checkpoint(eager=True)
        months = sorted(
            r[0] for r in staged_batch.select("year_month").distinct().collect() if r[0] is not None
        )
        if not months:
            return []
        merged = h.upsert_rows(self.read(months), staged_batch.drop("year_month"))
        staging = run_folder(self.spark, "history-staging")
        merged.write.parquet(staging)
        self.write_months(self.spark.read.parquet(staging))
        return months


def _schema_fields() -> list[tuple[str, str]]:
    return [tuple(f.strip().split(" ", 1)) for f in STORED_SCHEMA.split(",")]


# Relational result table ---------------------------------------------------

TABLE_SCHEMA = ", ".join(f"{c} {t}" for c, t in h.TABLE_COLUMNS) + ", created_at timestamp, partition_name string"
LOADS_SCHEMA = "load bigint, version string, months array<string>"
# Folder levels of the table: a load, the yearly partition of its request dates and their month.
TABLE_FOLDERS = ["version", "partition_name", "month"]


class ResultTable:
    """Typed result table in Parquet, with the yearly bucket of ``request_date`` as ``partition_name``.

    A load writes new versions of the months that it touches under ``rows``
    and then appends one row to ``loads`` that names them. Readers see only
    versions named there, the latest of each month, so a load counts as a
    whole or not at all. One load runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._stored_schema = f"{TABLE_SCHEMA}, version string, month string"

    def create_if_absent(self) -> None:
        """Create the empty table (schema fixed up front) unless it exists."""
        rows = self.spark.createDataFrame([], self._stored_schema)
        rows.write.mode("ignore").partitionBy(*TABLE_FOLDERS).parquet(f"{self.root}/rows")
        self.spark.createDataFrame([], LOADS_SCHEMA).write.mode("ignore").parquet(f"{self.root}/loads")

    def _loads(self) -> DataFrame:
        return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/loads")

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Rows of all finished loads, of ``months`` (``yyyyMM``) only when given."""
        latest = self._loads().select("load", "version", F.explode("months").alias("month"))
        if months is not None:
            latest = latest.where(F.col("month").isin(months))
        latest = latest.groupBy("month").agg(F.max_by("version", "load").alias("version"))
        current = [f"{row.version}/{row.month}" for row in latest.collect()]  # one per month
        rows = self.spark.read.schema(self._stored_schema).parquet(f"{self.root}/rows")
        return rows.where(F.concat_ws("/", "version", "month").isin(current)).drop("version", "month")

    def upsert(self, conformed: DataFrame) -> None:
        """Merge conformed rows on the case- and accent-insensitive key.

        Matching rows take every supplied column from the batch and keep
        their ``created_at``; new rows get the load time. Two batch rows with
        one key raise ``ValueError`` and nothing is written.
        """
        self.create_if_absent()
        key = ["request_date", "_key"]
        folded = fold_symbol("symbol", strip=False).alias("_key")
        batch = conformed.select("*", folded).withColumn(
            "partition_name", h.year_partition(F.col("request_date"))
        ).checkpoint(eager=True)
        colliding = batch.groupBy(*key).count().where("count > 1").first()
        if colliding:
            raise ValueError(f"several rows of the batch share the key {colliding[0]}, {colliding[1]}")
        months = [r[0] for r in batch.select(year_month("request_date")).distinct().collect()]
        if not months:
            return
        existing = self.read(months).select("*", folded)
        created = existing.select(*key, F.col("created_at").alias("_created"))
        updated = batch.join(created, key, "left").withColumn(
            "created_at", F.coalesce("_created", F.current_timestamp())
        )
        kept = existing.join(batch.select(*key), key, "left_anti")
        columns = [c for c, _ in h.TABLE_COLUMNS] + ["created_at", "partition_name"]
        merged = kept.select(*columns).unionByName(updated.select(*columns))
        version = uuid.uuid4().hex
        (
            merged.withColumns({"version": F.lit(version), "month": year_month("request_date")})
            .repartitionByRange("month", "request_date", "symbol")
            .write.mode("append")
            .partitionBy(*TABLE_FOLDERS)
            .parquet(f"{self.root}/rows")
        )
        load = (self._loads().agg(F.max("load")).first()[0] or 0) + 1
        # One row in one file, which appears as a whole.
        finished = self.spark.createDataFrame([(load, version, months)], LOADS_SCHEMA)
        finished.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
