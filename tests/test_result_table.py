"""The typed result table: upserts keep creation times and fold keys case- and accent-insensitively."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from derivscreen.functions.text import fold_symbol
from derivscreen.operators import history as h
from derivscreen.sources.history import TABLE_FOLDERS, ResultTable

SCHEMA = (
    "symbol string, trade_volume bigint, daily_volatility double, percentile_volume int, "
    "percentile_volatility int, average_percentile int, average_percentile_desc string, "
    "expiry_date date, processed_timestamp date, request_date date"
)
D1, D2 = dt.date(2025, 4, 10), dt.date(2025, 4, 11)
EXP, RUN = dt.date(2025, 4, 24), dt.date(2025, 4, 25)


def rows(spark, data):
    return h.conform(spark.createDataFrame(data, SCHEMA))


def test_upsert_replaces_matching_keys_and_keeps_created_at(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "table"))
    table.upsert(rows(spark, [
        ("AAA", 9000, 0.04, 20, 50, 35, "Low", EXP, RUN, D1),
        ("BBB", 5000, 0.035, 50, 20, 35, "Low", EXP, RUN, D1),
        ("AAA", 7000, 0.05, 60, 60, 60, "High", EXP, RUN, D2),
    ]))
    before = {(r.symbol, r.request_date): r.created_at for r in table.read().collect()}
    table.upsert(rows(spark, [
        ("aaa", 9100, 0.041, 21, 51, 36, "Low", EXP, RUN, D1),
        ("CCC", 5000, 0.05, 50, 100, 75, "High", EXP, RUN, D1),
    ]))
    after = {(r.symbol, r.request_date): r for r in table.read().collect()}
    assert set(after) == {("aaa", D1), ("BBB", D1), ("AAA", D2), ("CCC", D1)}
    assert after[("aaa", D1)].trade_volume == 9100
    assert after[("aaa", D1)].created_at == before[("AAA", D1)]
    assert after[("BBB", D1)].created_at == before[("BBB", D1)]


def test_rows_lie_in_folders_by_year_of_request_date(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "table"))
    days = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2027, 1, 1)]
    table.upsert(rows(spark, [("AAA", 9000, 0.04, 20, 50, 35, "Low", EXP, RUN, day) for day in days]))
    folders = {path.parent.name + "/" + path.name for path in (tmp_path / "table" / "rows").glob("version=*/*/month=*")}
    assert folders == {"partition_name=p_2024/month=202412", "partition_name=p_2025/month=202501", "partition_name=p_max/month=202701"}


def test_empty_batch_changes_nothing(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "table"))
    table.upsert(rows(spark, [("AAA", 9000, 0.04, 20, 50, 35, "Low", EXP, RUN, D1)]))
    first = sorted(table.read().collect())
    table.upsert(rows(spark, []))
    assert sorted(table.read().collect()) == first


def test_unfinished_load_and_colliding_batch_leave_the_table_unchanged(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "table"))
    table.upsert(rows(spark, [("AAA", 9000, 0.04, 20, 50, 35, "Low", EXP, RUN, D1)]))
    first = table.read().collect()
    # A load that stopped after its rows and before its entry in the list of loads.
    stored = table.read().withColumns({"version": F.lit("stopped"), "month": F.lit("202504")})
    stored.write.mode("append").partitionBy(*TABLE_FOLDERS).parquet(f"{table.root}/rows")
    assert table.read().collect() == first
    with pytest.raises(ValueError, match="share the key"):
        table.upsert(rows(spark, [
            ("bbb", 5000, 0.05, 50, 50, 50, "Low", EXP, RUN, D1),
            ("BBB", 6000, 0.05, 50, 50, 50, "Low", EXP, RUN, D1),
        ]))
    assert table.read().collect() == first


def test_jdbc_merge_statement_updates_every_supplied_column():
    from derivscreen.sources.jdbc import merge_statement

    sql = merge_statement("fo_results", "fo_results_staging", ["symbol", "request_date", "trade_volume"])
    assert sql.startswith("INSERT INTO fo_results (symbol, request_date, trade_volume) SELECT")
    assert "ON DUPLICATE KEY UPDATE symbol = VALUES(symbol), request_date = VALUES(request_date)" in sql
    assert "created_at" not in sql


def test_symbols_that_differ_in_accents_or_case_have_one_key(spark):
    same = [("TE", "Ế", "e"), ("A", "ά", "Α"), ("I", "й", "И"), ("C", "Ç", "ç"), ("O", "ố", "O")]
    rows = spark.createDataFrame(same, "name string, one string, other string")
    assert rows.where(fold_symbol("one") != fold_symbol("other")).isEmpty()
    apart = spark.createDataFrame([("ß", "s"), ("한", "하"), ("α", "a"), ("Ł", "K")], "one string, other string")
    assert apart.where(fold_symbol("one") == fold_symbol("other")).isEmpty()
