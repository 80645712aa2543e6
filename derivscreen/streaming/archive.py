"""Continuous archive of landed feed files keeping each file's latest copy.

Each micro-batch writes the newest copy of every file it carries into a
folder partitioned by file date and file name (a dynamic partition
overwrite, so replaying a batch rewrites the same partitions) and appends
``(src_file, landed_at)`` to a copy index. Readers keep, per file, only the
rows of the newest indexed copy, so an older copy arriving late or a newer
copy without usable lines never resurrects stale rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from derivscreen.functions.dates import NAME_DATE_FORMATS, file_date
from derivscreen.sources import feeds

INDEX_SCHEMA = "src_file string, landed_at timestamp"


class CopyArchive:
    """Archive of one feed's files under ``root`` (``rows/`` and ``index/``)."""

    def __init__(self, spark: SparkSession, root: str, feed: str, schema: StructType) -> None:
        self.spark, self.root, self.feed, self.schema = spark, root, feed, schema
        self.date_format = NAME_DATE_FORMATS[feed]

    def index(self) -> DataFrame:
        try:
            return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")
        except AnalysisException:
            return self.spark.createDataFrame([], INDEX_SCHEMA)

    def add(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Archive the lines of ``batch`` that belong to each file's newest copy; returns their ``(src_file, file_date)``.

        A copy's lines may arrive over several batches. A batch that is
        processed again rewrites its own partitions and returns the same files.
        """
        newest = batch.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
        known = self.index().groupBy("src_file").agg(F.max("landed_at").alias("_known"))
        fresh = (
            newest.join(known, "src_file", "left")
            .where(F.col("_known").isNull() | (F.col("landed_at") >= F.col("_known")))
            .select("src_file", "landed_at")
            .checkpoint(eager=True)
        )
        rows = (
            batch.join(F.broadcast(fresh), ["src_file", "landed_at"], "left_semi")
            .withColumn("file_date", file_date("src_file", self.date_format))
            .withColumn("epoch", F.lit(epoch).cast("bigint"))
        )
        (
            # Copies of a line share a range, so the lines are shuffled once.
            rows.repartitionByRange("file_date", "src_file", "line_no")
            .distinct()
            .sortWithinPartitions("file_date", "src_file", "line_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_date", "epoch")
            .parquet(f"{self.root}/rows")
        )
        fresh.write.mode("append").parquet(f"{self.root}/index")
        return fresh.select("src_file", file_date("src_file", self.date_format).alias("file_date"))

    def file_dates(self) -> DataFrame:
        """Distinct dates ``d`` of the archived files, from the index alone."""
        return self.index().select(file_date("src_file", self.date_format).alias("d")).where("d is not null").distinct()

    def latest(self) -> DataFrame:
        """``(src_file, landed_at)`` of every file's newest copy, from the index alone.

        Lines without a landing time belong to no copy and are not archived.
        """
        return F.broadcast(feeds.latest_copies(self.index()).where("landed_at is not null"))

    def lines(self, dates: DataFrame | None = None) -> DataFrame:
        """Archived raw rows of every file's newest copy, in the landed table's columns.

        A line that arrived in several batches comes once per batch, as in a
        landed table. With ``dates`` (one column), only the partitions of
        these file dates are read.
        """
        try:
            stored = StructType(self.schema.fields + [StructField("file_date", DateType()), StructField("epoch", LongType())])
            rows = self.spark.read.schema(stored).parquet(f"{self.root}/rows")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        if dates is not None:
            rows = rows.join(dates.toDF("file_date"), "file_date", "left_semi")
        return rows.join(self.latest(), ["src_file", "landed_at"], "left_semi").select(*self.schema.fieldNames())

    def current(self, dates: DataFrame | None = None) -> DataFrame:
        """The archived ``lines``, each once."""
        return self.lines(dates).distinct()


def run_archive(
    spark: SparkSession,
    source: str,
    schema: StructType,
    archive: CopyArchive,
    checkpoint: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Archive every landed file under ``source`` until the files available now are done."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        touched = archive.add(batch, epoch)
        if after_batch is not None:
            after_batch(touched, epoch)

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def archived_trades(archive: CopyArchive) -> DataFrame:
    """The archived trades as the typed contract table (bad expiries left out)."""
    return feeds.ingest_trades(archive.lines(), latest=archive.latest())
