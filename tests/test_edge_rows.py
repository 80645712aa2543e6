"""Rows at the edges: first days of a calendar, text kept by CSV, keys without dates, late and split feed files."""

from __future__ import annotations

import datetime as dt

from derivscreen.operators import history as h
from derivscreen.operators.calendar import trading_calendar
from derivscreen.plans.feed_jobs import ingest_trades_feed
from derivscreen.sources.feeds import scoped_latest_copies
from derivscreen.sources.history import MonthlyHistory
from derivscreen.streaming.archive import CopyArchive

THURSDAY = dt.date(2025, 4, 24)


def test_first_day_of_a_calendar_has_a_previous_open_day(spark):
    holidays = spark.createDataFrame([(THURSDAY,), (dt.date(2025, 4, 23),)], "holiday date")
    row = trading_calendar(spark, holidays, THURSDAY, THURSDAY).days().first()
    assert (row.cal_date, row.is_closed) == (THURSDAY, True)
    assert (row.prev_open_day, row.next_open_day) == (dt.date(2025, 4, 22), dt.date(2025, 4, 25))


def test_csv_and_parquet_stores_hold_the_same_text(spark, tmp_path):
    # Made-up symbols with padding, quotes, line breaks, an empty text and a null.
    symbols = [" AAA ", "", None, 'B"B', "C\nC", "D,D", "\tE"]
    rows = [(s, 1, 0.5, 1, 1, 1, "Low", THURSDAY, THURSDAY, THURSDAY, "202504") for s in symbols]
    stores = {}
    for fmt in ("csv", "parquet"):
        store = MonthlyHistory(spark, str(tmp_path / fmt), fmt)
        from derivscreen.sources.history import STORED_SCHEMA

        store.write_months(spark.createDataFrame(rows, STORED_SCHEMA))
        stores[fmt] = sorted(repr(r.symbol) for r in store.read().collect())
    assert stores["csv"] == stores["parquet"] == sorted(map(repr, symbols))


def test_colliding_keys_without_a_date_and_with_separate_accents(spark):
    # Made-up symbols: the second writes its accent as a character of its own.
    rows = [("CAFE", None, 1), ("CAFÉ", None, 1), ("X", "2025-04-24", 1), ("X", "2025-04-24", 1)]
    found = h.colliding_keys(spark.createDataFrame(rows, "symbol string, request_date string, v int")).collect()
    assert sorted((r.request_date or "", r.symbol_key, r.n_rows, r.n_distinct_rows) for r in found) == [
        ("", "cafe", 2, 2),
        ("2025-04-24", "x", 2, 1),
    ]


def test_copy_split_over_batches_is_archived_whole_and_replays_change_nothing(spark, tmp_path):
    schema = "src_file string, line_no int, landed_at timestamp, tckr_symb string"
    name, landed = "trades_20250410_g000.csv.zip", dt.datetime(2025, 4, 10, 18)
    parts = [spark.createDataFrame([(name, n, landed, f"S{n}")], schema) for n in (1, 2)]
    archive = CopyArchive(spark, str(tmp_path / "archive"), "trades", parts[0].schema)
    for epoch, part in enumerate(parts):
        assert archive.add(part, epoch).count() == 1
    # The last batch is processed again, as after a stop before its results were written.
    assert archive.add(parts[1], 1).count() == 1
    assert sorted(r.tckr_symb for r in archive.current().collect()) == ["S1", "S2"]


def test_restated_date_without_usable_lines_leaves_no_archived_rows(spark, tmp_path):
    schema = (
        "src_file string, line_no int, landed_at timestamp, tckr_symb string, fin_instrm_tp string, "
        "xpry_dt string, ttl_tradg_vol bigint"
    )
    archive, counts = str(tmp_path / "archive"), []
    for day, expiry in ((10, "2025-04-24"), (11, "not a date")):
        landed = dt.datetime(2025, 4, day, 18)
        lines = [("trades_20250410.csv", 1, landed, "AAA", "STF", expiry, 5)]
        if day == 10:
            lines.append(("trades_20250409.csv", 1, landed, "BBB", "STF", expiry, 5))
        folder = str(tmp_path / str(day))
        spark.createDataFrame(lines, schema).write.parquet(f"{folder}/fo_trades.parquet")
        counts.append(sorted(r.symbol for r in ingest_trades_feed(spark, folder, archive).collect()))
    assert counts == [["AAA", "BBB"], ["BBB"]]


def test_latest_copies_leave_out_names_without_a_requested_date(spark):
    first, second = dt.datetime(2025, 4, 24, 18), dt.datetime(2025, 4, 25, 9)
    # Made-up file names: a restated file, a repeated line, another day, no date and no name.
    lines = [("t_20250424.csv", first), ("t_20250424.csv", second), ("t_20250424.csv", second)]
    lines += [("t_20250424_b.csv", None), ("t_20250425.csv", first), ("t.csv", first), (None, first)]
    raw = spark.createDataFrame(lines, "src_file string, landed_at timestamp")
    dates = spark.createDataFrame([(THURSDAY,), (None,)], "trade_date date")
    found = scoped_latest_copies(raw, "yyyyMMdd", dates, "trade_date").collect()
    assert sorted(map(tuple, found)) == [("t_20250424.csv", THURSDAY, second), ("t_20250424_b.csv", THURSDAY, None)]
