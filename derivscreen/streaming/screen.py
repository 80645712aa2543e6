"""Screen each trade date as its feed files land.

One streaming query reads the three landed feeds as a single stream (each
row carries its feed and that feed's own typed columns, so micro-batches
follow the landing order across feeds). Every micro-batch

1. archives the newest copy of each file it carries (``CopyArchive``);
2. finds the dates whose inputs changed: those of any archived trades file
   whose trading day has a changed trades or volatility file, or whose ban
   list changed;
3. re-runs the daily screen for those dates from the archives, reading only
   the file dates it needs, with one request per date;
4. writes the rows under ``(request_date, epoch)`` and records the epoch in
   a result index.

Readers take, per date, the rows of its newest recorded epoch, so a date
whose inputs no longer produce rows stops showing old ones. Writes are
keyed by epoch, so a batch replayed after a restart rewrites the same
partitions, and the checkpoint makes a restarted query resume after the
last committed batch.
"""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from derivscreen.operators.calendar import calendar_for_dates, resolve_feed_dates
from derivscreen.plans.screen import RESULT_COLUMNS, DailyScreen, ScreenInputs
from derivscreen.sources.feeds import scoped_latest_copies
from derivscreen.streaming.archive import CopyArchive

FEED_TABLES = {"trades": "fo_trades", "volatility": "fo_volatility", "bans": "fo_ban_lines"}
INDEX_SCHEMA = "request_date date, epoch bigint"
# Landed columns the screen reads from each feed; the stream carries only these.
SCREEN_COLUMNS = {
    "trades": ["src_file", "line_no", "landed_at", "fin_instrm_tp", "tckr_symb", "xpry_dt", "ttl_tradg_vol"],
    "volatility": ["src_file", "line_no", "landed_at", "symbol", "applicable_daily_vol"],
    "bans": ["src_file", "line_no", "landed_at", "line"],
}


class ArchiveScreen(DailyScreen):
    """The daily screen over archived feeds, whose latest copies come from the archives' indexes, not their lines."""

    def __init__(self, spark: SparkSession, inputs: ScreenInputs, archives: dict[str, CopyArchive]) -> None:
        super().__init__(spark, inputs)
        self.archives = archives

    def _files(self, feed: str, dates: DataFrame, date_col: str) -> DataFrame:
        archive = self.archives[feed]
        return scoped_latest_copies(archive.latest(), archive.date_format, dates, date_col, keep=self._held)

    @cached_property
    def trade_files(self) -> DataFrame:
        return self._files("trades", self.trade_dates, "trade_date")

    @cached_property
    def volatility_files(self) -> DataFrame:
        return self._files("volatility", self.trade_dates, "trade_date")

    @cached_property
    def ban_files(self) -> DataFrame:
        return self._files("bans", self.ban_dates, "ban_date")


class StreamingScreen:
    """State folders of one streaming screen under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], holidays: DataFrame) -> None:
        self.spark, self.root, self.schemas, self.holidays = spark, root, schemas, holidays
        self.archives = {feed: CopyArchive(spark, f"{root}/{feed}", feed, schemas[feed]) for feed in FEED_TABLES}

    def _index(self) -> DataFrame:
        try:
            return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/result_index")
        except AnalysisException:
            return self.spark.createDataFrame([], INDEX_SCHEMA)

    def result(self) -> DataFrame:
        """Rows of every date's newest recorded epoch."""
        newest = F.broadcast(self._index().groupBy("request_date").agg(F.max("epoch").alias("epoch")))
        try:
            rows = self.spark.read.parquet(f"{self.root}/result")
        except AnalysisException:
            return self.spark.createDataFrame([], DailyScreen.result_schema())
        return rows.join(newest, ["request_date", "epoch"], "left_semi").select(*RESULT_COLUMNS)

    def process(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        touched = {}
        for feed in FEED_TABLES:
            rows = batch.where(F.col("feed") == feed).select(
                *(F.col(f"{feed}_{name}").alias(name) for name in self.schemas[feed].fieldNames())
            )
            touched[feed] = self.archives[feed].add(rows, epoch)
        changed = {feed: files.select("file_date").where("file_date is not null") for feed, files in touched.items()}
        # Every date with trades is screened; those whose trading day or ban list changed are derived again.
        screened = self.archives["trades"].file_dates().select(F.col("d").alias("request_date")).checkpoint(eager=True)
        if screened.isEmpty():
            batch.unpersist()
            return
        cal = calendar_for_dates(self.spark, self.holidays, screened, "request_date")
        resolved = resolve_feed_dates(screened, cal)
        market = changed["trades"].unionByName(changed["volatility"]).distinct()
        affected = (
            resolved.join(market, resolved.trade_date == market.file_date, "left_semi")
            .unionByName(resolved.join(changed["bans"], resolved.ban_date == changed["bans"].file_date, "left_semi"))
            .distinct()
            .checkpoint(eager=True)
        )
        if affected.isEmpty():
            batch.unpersist()
            return
        requests = affected.select(
            F.lit(0).cast("bigint").alias("request_id"),
            "request_date",
            F.col("request_date").cast("timestamp").alias("requested_at"),
            F.col("request_date").alias("run_date"),
        )
        trade_dates = affected.select("trade_date").distinct()
        inputs = ScreenInputs(
            trades=self.archives["trades"].lines(trade_dates),
            volatility=self.archives["volatility"].lines(trade_dates),
            ban_lines=self.archives["bans"].lines(affected.select("ban_date").distinct()),
            holidays=self.holidays,
            requests=requests,
        )
        run = ArchiveScreen(self.spark, inputs, self.archives)
        (
            run.result.withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("request_date", "epoch")
            .parquet(f"{self.root}/result")
        )
        run.release()
        affected.select("request_date", F.lit(epoch).cast("bigint").alias("epoch")).write.mode(
            "append"
        ).parquet(f"{self.root}/result_index")
        batch.unpersist()

    def run(self, sources: dict[str, str], checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process every landed file available now; resumes from ``checkpoint``. Returns the result."""
        streams = []
        for feed in FEED_TABLES:
            reader = self.spark.readStream.schema(self.schemas[feed])
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            streams.append(
                reader.parquet(sources[feed]).select(
                    F.lit(feed).alias("feed"),
                    *(F.col(name).alias(f"{feed}_{name}") for name in self.schemas[feed].fieldNames()),
                )
            )
        union = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        query = (
            union.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()
