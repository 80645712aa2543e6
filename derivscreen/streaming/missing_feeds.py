"""Alerts for feed files that have not landed by their deadline.

Every open day from a feed's first file date on is due a file. Time is taken
from the download log: once any attempt is logged at or after a deadline, that
deadline has passed, also for files that no attempt was ever made for. The
stream's state keeps what is known of each file; alerts and files that landed
after their alert are appended to two logs, a folder for each micro-batch, so
a batch that runs again after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from derivscreen.operators.calendar import trading_calendar

# Feeds needed before their day begins; all others are due when it ends.
DUE_BEFORE_THE_DAY = ["bans"]
FEEDS = ["trades", "volatility", "bans"]


def deadline() -> Column:
    """Midnight that ends the day of ``file_date``, or begins it for the feeds needed before."""
    return F.when(F.col("feed").isin(DUE_BEFORE_THE_DAY), F.col("file_date")).otherwise(F.date_add("file_date", 1))


def file_status(attempts: DataFrame) -> DataFrame:
    """What the attempts (batch or streaming) say of each file: landings, and the last attempt before the deadline."""
    time = attempts.schema["landed_at"].dataType
    landed = F.when(F.col("http_status") == 200, F.col("landed_at"))
    in_time = F.when(F.col("landed_at") < deadline().cast(time), F.struct("landed_at", "landing_id", "http_status"))
    return attempts.where(F.col("feed").isin(FEEDS)).groupBy("feed", "file_date").agg(
        F.max("landed_at").alias("last_at"), F.min(landed).alias("landed_at"), F.max(in_time).alias("_last")
    ).withColumn("last_status", F.col("_last.http_status")).drop("_last")


class MissingFeedAlerts:
    """Raises one alert for each missing file under ``root``, from a stream of download attempts."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, holidays: DataFrame) -> None:
        self.spark, self.root, self.schema, self.holidays = spark, root, schema, holidays
        time = schema["landed_at"].dataType.simpleString()
        self._logs = {
            "alerts": f"feed string, file_date date, deadline {time}, last_status int, landed_at {time}, epoch bigint",
            "landings": f"feed string, file_date date, landed_at {time}, epoch bigint",
        }

    def _log(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._logs[name]).parquet(f"{self.root}/{name}")

    def _append(self, name: str, rows: DataFrame, epoch: int) -> None:
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def missing(self, status: DataFrame) -> DataFrame:
        """Files whose deadline has passed by the last attempt in ``status`` without their landing in time."""
        time = self.schema["landed_at"].dataType
        now, first, last = status.agg(F.max("last_at"), F.min("file_date"), F.to_date(F.max("last_at"))).first()
        if now is None:
            return self.spark.createDataFrame([], self._logs["alerts"]).drop("epoch")
        calendar = trading_calendar(self.spark, self.holidays, first, max(first, last))
        starts = status.groupBy("feed").agg(F.min("file_date").alias("_start"))
        # One row per feed beside the days of the calendar.
        due = (
            calendar.days().where(~F.col("is_closed")).select(F.col("cal_date").alias("file_date"))
            .join(F.broadcast(starts), F.col("file_date") >= F.col("_start"))
            .withColumn("deadline", deadline().cast(time))
            .where(F.col("deadline") <= F.lit(now).cast(time))
        )
        missing = (
            due.join(status, ["feed", "file_date"], "left")
            .where(F.col("landed_at").isNull() | (F.col("landed_at") >= F.col("deadline")))
            .select("feed", "file_date", "deadline", "last_status", "landed_at")
            .checkpoint()
        )
        calendar.df.unpersist()
        return missing

    def _publish(self, status: DataFrame, epoch: int) -> None:
        status = status.checkpoint()
        key = ["feed", "file_date"]
        raised = self._log("alerts").where(F.col("epoch") < epoch)
        self._append("alerts", self.missing(status).join(raised, key, "left_anti"), epoch)
        known = self._log("landings").where(F.col("epoch") < epoch)
        late = raised.where("landed_at is null").select(*key).join(status.where("landed_at is not null"), key)
        self._append("landings", late.select(*key, "landed_at").join(known, key, "left_anti"), epoch)

    def run(self, source: str, checkpoint: str) -> DataFrame:
        """Read the attempts available now and return all alerts; with the same ``checkpoint`` a later run goes on."""
        for name, schema in self._logs.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("epoch").parquet(f"{self.root}/{name}")
        attempts = self.spark.readStream.schema(self.schema).parquet(source)
        query = (
            file_status(attempts)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.alerts()

    def alerts(self) -> DataFrame:
        """Every alert, with when its file landed after all."""
        later = self._log("landings").select("feed", "file_date", F.col("landed_at").alias("_later"))
        return self._log("alerts").join(later, ["feed", "file_date"], "left").select(
            "feed", "file_date", "deadline", "last_status", F.coalesce("landed_at", "_later").alias("landed_at")
        )
