"""Folding screen results into the stored history.

``refresh_history`` screens the requested dates and upserts the rows into
the monthly CSV and Parquet history (and optionally the result table),
after checking them against the table's constraints. ``resume_backfill``
folds the rows in one month of requests at a time and records each finished
month, so a stopped backfill resumes at the first unfinished month.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from derivscreen.functions.dates import year_month
from derivscreen.operators import history as h
from derivscreen.plans.screen import DailyScreen, ScreenInputs
from derivscreen.sources.history import MonthlyHistory, ResultTable

# Output types of a refreshed history.
REFRESHED_TYPES = {
    "percentile_volume": "int",
    "percentile_volatility": "int",
    "average_percentile": "int",
}


class InvalidBatch(ValueError):
    """Raised when screen rows break a result-table constraint; nothing is written."""


def typed_history(rows: DataFrame) -> DataFrame:
    """History rows with the screen's integer score types."""
    return rows.select(
        *[F.col(c).cast(REFRESHED_TYPES[c]).alias(c) if c in REFRESHED_TYPES else F.col(c)
          for c in h.HISTORY_COLUMNS]
    )


def check_batch(batch: DataFrame) -> None:
    """Raise ``InvalidBatch`` when a screen row breaks a constraint of the result table."""
    broken = h.validate(batch.withColumn("year_month", F.lit(None)), dates_as_text=False)
    sample = broken.limit(5).collect()
    if sample:
        raise InvalidBatch(f"screen rows break result-table constraints, e.g. {sample}")


def screen_batch(spark: SparkSession, inputs: ScreenInputs) -> DataFrame:
    """The screen's rows for ``inputs.requests``, computed once and stored."""
    run = DailyScreen(spark, inputs)
    batch = run.result.checkpoint(eager=True)
    run.release()
    return batch


def fold_batch(
    batch: DataFrame,
    csv_history: MonthlyHistory,
    parquet_history: MonthlyHistory,
    table: ResultTable | None = None,
) -> None:
    """Check stored screen rows and upsert them into every history store."""
    check_batch(batch)
    csv_history.upsert(batch)
    parquet_history.upsert(batch)
    if table is not None:
        table.upsert(h.conform(batch))


def refresh_history(
    spark: SparkSession,
    inputs: ScreenInputs,
    csv_history: MonthlyHistory,
    parquet_history: MonthlyHistory,
    table: ResultTable | None = None,
) -> DataFrame:
    """Screen ``inputs.requests`` and upsert the rows into every history store.

    Returns the whole Parquet history after the job. Re-running with the
    same inputs changes nothing; an empty batch leaves the history as it
    was.
    """
    fold_batch(screen_batch(spark, inputs), csv_history, parquet_history, table)
    return typed_history(parquet_history.read())


LEDGER_SCHEMA = "year_month string, finished_at timestamp"


def finished_months(spark: SparkSession, ledger: str) -> set[str]:
    """Months recorded as finished in the ledger folder."""
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("year_month").collect()
    except AnalysisException:
        return set()
    return {r[0] for r in rows}


def resume_backfill(
    spark: SparkSession,
    inputs: ScreenInputs,
    csv_history: MonthlyHistory,
    parquet_history: MonthlyHistory,
    ledger: str,
    max_months: int | None = None,
) -> DataFrame:
    """Refresh the history one month of requests at a time, oldest first.

    Requested dates are screened independently of each other, so one screen
    serves all months that this call refreshes. After each month is written
    it is appended to the ``ledger`` folder; a rerun skips recorded months
    and redoes a partly written month completely (the upsert is idempotent).
    ``max_months`` stops after that many months, as an interrupted run would.
    Returns the Parquet history.
    """
    requests = inputs.requests.withColumn("_month", year_month("request_date"))
    months = sorted(r[0] for r in requests.select("_month").distinct().collect())
    done = finished_months(spark, ledger)
    pending = [month for month in months if month not in done][:max_months]
    if pending:
        asked = requests.where(F.col("_month").isin(pending)).drop("_month")
        batch = screen_batch(spark, replace(inputs, requests=asked))
    for month in pending:
        fold_batch(batch.where(year_month("request_date") == month), csv_history, parquet_history)
        finished = spark.range(0, 1, 1, 1).select(
            F.lit(month).alias("year_month"), F.current_timestamp().alias("finished_at")
        )
        finished.write.mode("append").parquet(ledger)
    return typed_history(parquet_history.read())
