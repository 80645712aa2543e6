"""Running landing status per feed and file date from the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATUS_COLUMNS = [
    "feed",
    "file_date",
    "attempts",
    "landed",
    "copies",
    "first_landed_at",
    "last_landed_at",
    "last_status",
]


def landing_status(attempts: DataFrame) -> DataFrame:
    """Status per ``(feed, file_date)`` from download attempts (batch or streaming).

    All measures are mergeable aggregates kept in the state store: counts,
    flags, extremes, the last attempt by ``(landed_at, landing_id)`` and the
    set of landed copies (a file lands only a few times).
    """
    ok = F.col("http_status") == 200
    return attempts.groupBy("feed", "file_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("landed"),
        F.size(F.collect_set(F.when(ok, F.struct("src_file", "landed_at")))).cast("bigint").alias("copies"),
        F.min(F.when(ok, F.col("landed_at"))).alias("first_landed_at"),
        F.max(F.when(ok, F.col("landed_at"))).alias("last_landed_at"),
        F.max(F.struct("landed_at", "landing_id", "http_status")).getField("http_status").alias("last_status"),
    ).select(*STATUS_COLUMNS)


def run_landing_status(
    spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str
) -> DataFrame:
    """Keep ``out`` equal to the landing status of every attempt file under ``source``.

    Runs until the attempts available now are processed; rerunning with the
    same ``checkpoint`` resumes from the saved state. Returns the table.
    """
    stream = spark.readStream.schema(schema).parquet(source)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        landing_status(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
