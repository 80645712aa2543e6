"""Jobs over the stored result history and the screen's effect on it.

Each job is a function of ``(spark, tables_dir)``; ``screen_history`` holds
the stored monthly result files' rows. ``*_SQL`` constants state in DuckDB
SQL what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.operators import history as h
from derivscreen.operators.joins import broadcast_small
from derivscreen.plans import sql_common as q
from derivscreen.plans.screen import DailyScreen, ScreenInputs, daily_screen, screen_sql
from derivscreen.sources.tables import read_table


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screen_history")


def parsed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.parse_history(stored_history(spark, tables_dir))


def read_month_history(spark: SparkSession, tables_dir: str, year_month: str | None = None) -> DataFrame:
    """One stored month with typed dates; the month filter reaches the scan.

    Without ``year_month`` the newest stored month is read.
    """
    stored = stored_history(spark, tables_dir)
    if year_month is None:
        year_month = stored.agg(F.max("year_month")).first()[0]
    return h.parse_history(stored.where(F.col("year_month") == F.lit(year_month)))


def anti_join_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that the daily screen's batch does not replace."""
    return h.anti_join_history(parsed_history(spark, tables_dir), daily_screen(spark, tables_dir))


def latest_scores_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest stored rows, as the latest-data view returns them."""
    return h.latest_per_symbol(parsed_history(spark, tables_dir)).select(
        "symbol", "trade_volume", "daily_volatility", "percentile_volume", "percentile_volatility",
        "average_percentile", "average_percentile_desc", "expiry_date", "request_date",
    )


def max_date_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored request date per symbol."""
    return h.max_date_per_symbol(parsed_history(spark, tables_dir))


def assign_year_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per yearly partition of the result table."""
    return (
        parsed_history(spark, tables_dir)
        .where(F.col("request_date").isNotNull())
        .groupBy(h.year_partition(F.col("request_date")).alias("partition_name"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("request_date").alias("min_date"),
            F.max("request_date").alias("max_date"),
        )
    )


def conform_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily screen's rows typed and ordered as the relational result table."""
    return h.conform(daily_screen(spark, tables_dir))


def validate_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row that breaks a result-table constraint, with its rules."""
    return h.validate(stored_history(spark, tables_dir))


def band_label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose score or band label disagrees with the scoring rules."""
    return h.band_label_mismatches(stored_history(spark, tables_dir))


def history_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored rows colliding on the key once case, accents and padding are ignored."""
    return h.colliding_keys(stored_history(spark, tables_dir))


def stale_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows a re-run keeps although their symbol no longer passes on that date."""
    screen = daily_screen(spark, tables_dir)
    dates = broadcast_small(screen.select("request_date").distinct())
    stored = parsed_history(spark, tables_dir).join(dates, "request_date", "left_semi")
    return h.anti_join_history(stored, screen).select(*h.HISTORY_COLUMNS)


def score_drift_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly computed scores beside the stored ones for the same symbol and date."""
    new = daily_screen(spark, tables_dir).select(
        "symbol", "request_date",
        *[F.col(c).alias(f"new_{c}") for c in (
            "trade_volume", "daily_volatility", "percentile_volume", "percentile_volatility",
            "average_percentile", "average_percentile_desc")],
    )
    old = parsed_history(spark, tables_dir).select(
        "symbol", "request_date",
        *[F.col(c).alias(f"old_{c}") for c in (
            "trade_volume", "daily_volatility", "percentile_volume", "percentile_volatility",
            "average_percentile", "average_percentile_desc")],
    )
    differs = [
        ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        for c in ("trade_volume", "daily_volatility", "percentile_volume", "percentile_volatility",
                  "average_percentile", "average_percentile_desc")
    ]
    changed = differs[0]
    for d in differs[1:]:
        changed = changed | d
    return new.join(old, ["symbol", "request_date"]).select(
        "symbol",
        "request_date",
        F.col("old_trade_volume").alias("old_volume"),
        F.col("new_trade_volume").alias("new_volume"),
        F.col("old_average_percentile").alias("old_average"),
        F.col("new_average_percentile").alias("new_average"),
        F.col("old_average_percentile_desc").alias("old_desc"),
        F.col("new_average_percentile_desc").alias("new_desc"),
        changed.alias("changed"),
    )


# What each job returns, in DuckDB SQL over the landed tables.
_PARSED = """
parsed AS (
  SELECT symbol, trade_volume, daily_volatility, percentile_volume, percentile_volatility, average_percentile,
         average_percentile_desc,
         CASE WHEN regexp_full_match(expiry_date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date,
         CASE WHEN regexp_full_match(processed_timestamp, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(processed_timestamp, '%Y-%m-%d') AS DATE) END AS processed_timestamp,
         CASE WHEN regexp_full_match(request_date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(request_date, '%Y-%m-%d') AS DATE) END AS request_date,
         year_month
  FROM screen_history
)"""

_SCREEN_AND_PARSED = screen_sql().replace("\nSELECT k.symbol", ",\nscreen AS (SELECT k.symbol", 1) + ")," + _PARSED

READ_MONTH_HISTORY_SQL = "WITH " + _PARSED + "\nSELECT * FROM parsed WHERE year_month = (SELECT max(year_month) FROM screen_history)"

ANTI_JOIN_HISTORY_SQL = _SCREEN_AND_PARSED + """
SELECT p.* FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM screen s WHERE s.symbol = p.symbol AND s.request_date = p.request_date)"""

LATEST_SCORES_VIEW_SQL = "WITH " + _PARSED + """
SELECT symbol, trade_volume, daily_volatility, percentile_volume, percentile_volatility, average_percentile,
       average_percentile_desc, expiry_date, request_date
FROM parsed
WHERE symbol IS NOT NULL AND request_date IS NOT NULL
  AND (symbol, request_date) IN (SELECT (symbol, max(request_date)) FROM parsed
                                 WHERE symbol IS NOT NULL AND request_date IS NOT NULL GROUP BY symbol)"""

MAX_DATE_PER_SYMBOL_SQL = "WITH " + _PARSED + """
SELECT symbol, max(request_date) AS latest_request_date, count(*) AS n_rows
FROM parsed WHERE symbol IS NOT NULL GROUP BY symbol HAVING max(request_date) IS NOT NULL"""

ASSIGN_YEAR_PARTITION_SQL = "WITH " + _PARSED + """
SELECT CASE WHEN year(request_date) < 2025 THEN 'p_2024' WHEN year(request_date) = 2025 THEN 'p_2025'
            WHEN year(request_date) = 2026 THEN 'p_2026' ELSE 'p_max' END AS partition_name,
       count(*) AS n_rows, min(request_date) AS min_date, max(request_date) AS max_date
FROM parsed WHERE request_date IS NOT NULL GROUP BY 1"""

CONFORM_RESULT_SQL = screen_sql().replace("\nSELECT k.symbol", ",\nscreen AS (SELECT k.symbol", 1) + """)
SELECT symbol, request_date, expiry_date, CAST(processed_timestamp AS TIMESTAMP) AS processed_timestamp,
       CAST(round(CAST(daily_volatility AS DECIMAL(18,10)), 4) AS DECIMAL(10,4)) AS daily_volatility,
       trade_volume, percentile_volume, percentile_volatility,
       CAST(average_percentile AS DECIMAL(5,2)) AS average_percentile, average_percentile_desc
FROM screen"""

VALIDATE_RESULT_ROWS_SQL = """
WITH keyed AS (
  SELECT *, lower(strip_accents(symbol)) AS k FROM screen_history
),
dups AS (SELECT request_date, k FROM keyed WHERE symbol IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1),
checked AS (
  SELECT keyed.*, list_sort(list_distinct(list_filter([
      CASE WHEN symbol IS NULL THEN 'null_symbol' END,
      CASE WHEN trade_volume IS NULL THEN 'null_trade_volume' END,
      CASE WHEN daily_volatility IS NULL THEN 'null_daily_volatility' END,
      CASE WHEN percentile_volume IS NULL THEN 'null_percentile_volume' END,
      CASE WHEN percentile_volatility IS NULL THEN 'null_percentile_volatility' END,
      CASE WHEN average_percentile IS NULL THEN 'null_average_percentile' END,
      CASE WHEN average_percentile_desc IS NULL THEN 'null_average_percentile_desc' END,
      CASE WHEN NOT coalesce(regexp_full_match(expiry_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(expiry_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'null_expiry_date' END,
      CASE WHEN NOT coalesce(regexp_full_match(processed_timestamp, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(processed_timestamp, '%Y-%m-%d') IS NOT NULL, false) THEN 'null_processed_timestamp' END,
      CASE WHEN NOT coalesce(regexp_full_match(request_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(request_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'null_request_date' END,
      CASE WHEN percentile_volume NOT BETWEEN 0 AND 100 OR percentile_volatility NOT BETWEEN 0 AND 100
                OR average_percentile NOT BETWEEN 0 AND 100 THEN 'percentile_range' END,
      CASE WHEN daily_volatility < 0 THEN 'negative_volatility' END,
      CASE WHEN trade_volume < 0 THEN 'negative_volume' END,
      CASE WHEN length(symbol) > 50 THEN 'symbol_too_long' END,
      CASE WHEN length(average_percentile_desc) > 20 THEN 'desc_too_long' END,
      CASE WHEN EXISTS (SELECT 1 FROM dups d WHERE d.request_date = keyed.request_date AND d.k = keyed.k)
           THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL))) AS violations
  FROM keyed
)
SELECT symbol, request_date, trade_volume, daily_volatility, percentile_volume, violations
FROM checked WHERE len(violations) > 0"""

BAND_LABEL_CONSISTENCY_SQL = """
WITH e AS (
  SELECT symbol, request_date, average_percentile, average_percentile_desc,
         CAST(ceil((percentile_volume + percentile_volatility) / 2.0) AS BIGINT) AS expected_average,
         """ + q.BAND + """ AS expected_desc
  FROM screen_history
)
SELECT * FROM e
WHERE average_percentile_desc IS DISTINCT FROM expected_desc OR average_percentile IS DISTINCT FROM expected_average"""

HISTORY_DUPLICATE_KEYS_SQL = """
WITH keyed AS (SELECT *, lower(strip_accents(trim(symbol, ' \t\r\n'))) AS symbol_key FROM screen_history WHERE symbol IS NOT NULL)
SELECT request_date, symbol_key, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed k2
                              WHERE k2.request_date IS NOT DISTINCT FROM keyed.request_date AND k2.symbol_key = keyed.symbol_key)) AS n_distinct_rows,
       list_sort(list_distinct(list(symbol))) AS symbols
FROM keyed GROUP BY request_date, symbol_key HAVING count(*) > 1"""

STALE_HISTORY_ROWS_SQL = _SCREEN_AND_PARSED + """
SELECT p.* FROM parsed p
WHERE p.request_date IN (SELECT request_date FROM screen)
  AND NOT EXISTS (SELECT 1 FROM screen s WHERE s.symbol = p.symbol AND s.request_date = p.request_date)"""

SCORE_DRIFT_VS_HISTORY_SQL = _SCREEN_AND_PARSED + """
SELECT s.symbol, s.request_date, p.trade_volume AS old_volume, s.trade_volume AS new_volume,
       p.average_percentile AS old_average, s.average_percentile AS new_average,
       p.average_percentile_desc AS old_desc, s.average_percentile_desc AS new_desc,
       (p.trade_volume IS DISTINCT FROM s.trade_volume OR p.daily_volatility IS DISTINCT FROM s.daily_volatility
        OR p.percentile_volume IS DISTINCT FROM s.percentile_volume
        OR p.percentile_volatility IS DISTINCT FROM s.percentile_volatility
        OR p.average_percentile IS DISTINCT FROM s.average_percentile
        OR p.average_percentile_desc IS DISTINCT FROM s.average_percentile_desc) AS changed
FROM screen s JOIN parsed p ON p.symbol = s.symbol AND p.request_date = s.request_date"""


def sequential_request_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history left by replaying every request as its own daily run, in request order.

    Each request's run rewrites the keys its date produces, stamped with its
    own run date, so after the replay every produced key carries the last
    request of its date (the largest ``(requested_at, request_id)``) and
    keys never produced keep their stored rows. That is one upsert of the
    screen whose run date comes from each date's latest request, computed
    here as a single set-based plan.
    """
    from derivscreen.plans.refresh import typed_history

    return typed_history(
        h.upsert_rows(parsed_history(spark, tables_dir), daily_screen(spark, tables_dir))
    )


# Columns of the result table as a relational database declares them; none takes nulls.
RESULT_TABLE_TYPES = {
    "symbol": "varchar(50)",
    "request_date": "date",
    "expiry_date": "date",
    "processed_timestamp": "timestamp",
    "daily_volatility": "decimal(10,4)",
    "trade_volume": "bigint",
    "percentile_volume": "int",
    "percentile_volatility": "int",
    "average_percentile": "decimal(5,2)",
    "average_percentile_desc": "varchar(20)",
    "created_at": "timestamp",
}


def setup_result_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Create the result table unless it exists; per column, how many stored history values it would refuse.

    An existing table keeps its definition and rows, so a second call returns the same.
    """
    from derivscreen.functions.dates import parse_iso_date
    from derivscreen.session import run_folder
    from derivscreen.sources.history import ResultTable

    ResultTable(spark, table_root or run_folder(spark, "result_table")).create_if_absent()
    volatility = F.col("daily_volatility")
    broken = {
        "symbol": F.length("symbol") > h.SYMBOL_MAX_LENGTH,
        "daily_volatility": (volatility < 0) | h.unstorable_volatility(volatility),
        "trade_volume": F.col("trade_volume") < 0,
        "average_percentile_desc": F.length("average_percentile_desc") > h.DESC_MAX_LENGTH,
    }
    for name in ("percentile_volume", "percentile_volatility", "average_percentile"):
        broken[name] = ~F.col(name).between(h.PERCENTILE_MIN, h.PERCENTILE_MAX)
    for name in ("request_date", "expiry_date", "processed_timestamp"):
        broken[name] = parse_iso_date(name).isNull()
    refused = {name: F.count_if(F.col(name).isNull() | rule) for name, rule in broken.items()}
    columns = F.array(
        *(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("data_type"),
                refused.get(name, F.lit(0).cast("bigint")).alias("n_refused"),
            )
            for position, (name, kind) in enumerate(RESULT_TABLE_TYPES.items(), 1)
        )
    )
    return stored_history(spark, tables_dir).agg(columns.alias("columns")).select(F.inline("columns"))


SETUP_RESULT_TABLE_SQL = """
WITH r AS (SELECT *, CAST(NULL AS VARCHAR) AS created_at FROM screen_history)
SELECT position, column_name, data_type, n_refused FROM (
  SELECT 1 AS position, 'symbol' AS column_name, 'varchar(50)' AS data_type,
         count(*) FILTER (WHERE symbol IS NULL OR length(symbol) > 50) AS n_refused FROM r
  UNION ALL SELECT 2, 'request_date', 'date', count(*) FILTER (WHERE try_strptime(request_date, '%Y-%m-%d') IS NULL) FROM r
  UNION ALL SELECT 3, 'expiry_date', 'date', count(*) FILTER (WHERE try_strptime(expiry_date, '%Y-%m-%d') IS NULL) FROM r
  UNION ALL SELECT 4, 'processed_timestamp', 'timestamp',
                   count(*) FILTER (WHERE try_strptime(processed_timestamp, '%Y-%m-%d') IS NULL) FROM r
  UNION ALL SELECT 5, 'daily_volatility', 'decimal(10,4)',
                   count(*) FILTER (WHERE daily_volatility IS NULL OR daily_volatility < 0 OR isnan(daily_volatility)
                                    OR daily_volatility >= 999999.99995) FROM r
  UNION ALL SELECT 6, 'trade_volume', 'bigint', count(*) FILTER (WHERE trade_volume IS NULL OR trade_volume < 0) FROM r
  UNION ALL SELECT 7, 'percentile_volume', 'int',
                   count(*) FILTER (WHERE percentile_volume IS NULL OR percentile_volume NOT BETWEEN 0 AND 100) FROM r
  UNION ALL SELECT 8, 'percentile_volatility', 'int',
                   count(*) FILTER (WHERE percentile_volatility IS NULL OR percentile_volatility NOT BETWEEN 0 AND 100) FROM r
  UNION ALL SELECT 9, 'average_percentile', 'decimal(5,2)',
                   count(*) FILTER (WHERE average_percentile IS NULL OR average_percentile NOT BETWEEN 0 AND 100) FROM r
  UNION ALL SELECT 10, 'average_percentile_desc', 'varchar(20)',
                   count(*) FILTER (WHERE average_percentile_desc IS NULL OR length(average_percentile_desc) > 20) FROM r
  UNION ALL SELECT 11, 'created_at', 'timestamp', 0)"""


def load_history_into_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load the stored history into the typed result table once.

    Rows breaking a constraint other than the duplicate key go to
    ``<table_root>_quarantine`` with their rules; of the rest, one row per
    key (symbol compared ignoring case and accents) is loaded, all of its
    values from one stored row. Returns the loaded rows.
    """
    from derivscreen.session import run_folder
    from derivscreen.sources.history import ResultTable

    table_root = table_root or run_folder(spark, "result_table")
    stored = stored_history(spark, tables_dir)
    unstorable = F.when(h.unstorable_volatility(F.col("daily_volatility")), F.lit("volatility_out_of_range"))
    rules = F.array_union(h.violation_rules(stored), F.array_compact(F.array(unstorable)))
    with_rules = stored.withColumn("_rules", F.array_sort(rules))
    quarantined = with_rules.where(F.size("_rules") > 0)
    quarantined.withColumnRenamed("_rules", "violations").write.mode("overwrite").parquet(
        f"{table_root}_quarantine"
    )
    valid = h.parse_history(with_rules.where(F.size("_rules") == 0).drop("_rules"))
    key = ["request_date", "_key"]
    payload = [c for c, _ in h.TABLE_COLUMNS]
    one_per_key = (
        valid.withColumn("_key", h.fold_symbol("symbol", strip=False))
        .groupBy(*key)
        .agg(F.max(F.struct(*payload)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in payload])
    )
    table = ResultTable(spark, table_root)
    table.create_if_absent()
    table.upsert(h.conform(one_per_key))
    return table.read().select(*payload)


SEQUENTIAL_REQUEST_REPLAY_SQL = _SCREEN_AND_PARSED + """
SELECT symbol, trade_volume, daily_volatility, CAST(percentile_volume AS INTEGER) AS percentile_volume,
       CAST(percentile_volatility AS INTEGER) AS percentile_volatility,
       CAST(average_percentile AS INTEGER) AS average_percentile, average_percentile_desc, expiry_date,
       processed_timestamp, request_date, year_month
FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM screen s WHERE s.symbol = p.symbol AND s.request_date = p.request_date)
UNION ALL
SELECT symbol, trade_volume, daily_volatility, percentile_volume, percentile_volatility, average_percentile,
       average_percentile_desc, expiry_date, processed_timestamp, request_date, strftime(request_date, '%Y%m')
FROM screen"""


def upsert_result_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the conformed daily screen into the typed result table; returns its rows without ``created_at``.

    The table is keyed by ``(symbol, request_date)`` with symbols compared
    ignoring case and accents; of screen rows that differ in these alone, the
    last in source order counts. Matching rows take every supplied column and
    keep their creation time. Without ``table_root`` a new, empty table is
    created under the checkpoint root.
    """
    from derivscreen.session import run_folder
    from derivscreen.sources.history import ResultTable

    table = ResultTable(spark, table_root or run_folder(spark, "result_table"))
    run = DailyScreen(spark, ScreenInputs.load(spark, tables_dir), fold_symbols=True)
    table.upsert(h.conform(run.result))
    run.release()
    return table.read().select(*[c for c, _ in h.TABLE_COLUMNS])


UPSERT_RESULT_TABLE_SQL = CONFORM_RESULT_SQL


def result_table_as_of(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load every request's screen into the result table in the order requested; returns all versions of its rows.

    ``from_load`` and ``to_load`` are the requests that wrote and replaced a
    version, so the table as any request left it can be read. A date is screened
    once, however many requests it has; each request stamps its own run date.
    """
    from derivscreen.functions.dates import next_expiry
    from derivscreen.session import run_folder
    from derivscreen.sources.loads import ResultLoads

    inputs = ScreenInputs.load(spark, tables_dir)
    requests = inputs.requests.select(
        "request_date", "run_date", F.col("request_id").alias("load"), F.col("requested_at").cast("timestamp").alias("loaded_at")
    )
    run = DailyScreen(spark, inputs, fold_symbols=True)
    stamped = (
        run.result.join(requests, "request_date")
        .withColumns({"expiry_date": next_expiry("run_date"), "processed_timestamp": F.col("run_date")})
    )
    table = ResultLoads(spark, table_root or run_folder(spark, "result_loads"))
    table.add(requests, h.conform(stamped, "load", "loaded_at"))
    run.release()
    return table.versions()


RESULT_TABLE_AS_OF_SQL = f"""
WITH batches AS (
  SELECT c.* REPLACE ({q.next_expiry("r.run_date")} AS expiry_date, CAST(r.run_date AS TIMESTAMP) AS processed_timestamp),
         r.request_id AS from_load, r.requested_at
  FROM ({CONFORM_RESULT_SQL}) c JOIN screen_requests r ON r.request_date = c.request_date
),
changed AS (
  SELECT *, row(symbol, expiry_date, processed_timestamp, daily_volatility, trade_volume, percentile_volume,
                percentile_volatility, average_percentile, average_percentile_desc) AS version
  FROM batches
  WINDOW w AS (PARTITION BY request_date, lower(strip_accents(symbol)) ORDER BY requested_at, from_load)
  QUALIFY row_number() OVER w = 1 OR version IS DISTINCT FROM lag(version) OVER w
)
SELECT * EXCLUDE (requested_at, version),
       lead(from_load) OVER (PARTITION BY request_date, lower(strip_accents(symbol)) ORDER BY requested_at, from_load) AS to_load
FROM changed"""
