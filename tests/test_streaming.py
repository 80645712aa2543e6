"""Streaming jobs end with the rows a batch run over everything landed gives."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, tables
from derivscreen.plans import streaming_jobs
from derivscreen.plans.screen import ScreenInputs
from derivscreen.sources.feeds import latest_copies
from derivscreen.sources.tables import read_table
from derivscreen.streaming.archive import CopyArchive, archived_trades
from derivscreen.streaming.screen import ArchiveScreen, StreamingScreen


@pytest.mark.parametrize(
    "name",
    ["streaming_feed_manifest", "streaming_missing_feed_alerts", "streaming_raw_archive", "streaming_screen"],
)
def test_streaming_job_matches_sql(spark, name):
    folder = tables("sf0.001")
    got = getattr(streaming_jobs, name)(spark, folder).toPandas()
    expected = duck(folder).execute(getattr(streaming_jobs, f"{name.upper()}_SQL")).df()
    assert_same_rows(got, expected)


def test_archive_resumes_and_keeps_latest_copy(spark, tmp_path):
    """A restatement landing after a restart replaces the earlier copy; nothing is archived twice."""
    import datetime as dt

    from derivscreen.streaming.archive import CopyArchive, archived_trades, run_archive

    schema = (
        "src_file string, line_no int, landed_at timestamp, fin_instrm_tp string, tckr_symb string, "
        "xpry_dt string, ttl_tradg_vol bigint"
    )
    # Made-up trades lines: one file landing twice, the second copy restating a volume.
    first = [
        ("trades_20250410_g000.csv.zip", 1, dt.datetime(2025, 4, 10, 18), "STF", "AAA", "2025-04-24", 9000),
        ("trades_20250410_g000.csv.zip", 2, dt.datetime(2025, 4, 10, 18), "STF", "BBB", "2025-04-24", 5000),
        ("trades_20250410_g000.csv.zip", 2, dt.datetime(2025, 4, 10, 18), "STF", "BBB", "2025-04-24", 5000),
    ]
    second = [
        ("trades_20250410_g000.csv.zip", 1, dt.datetime(2025, 4, 11, 9), "STF", "AAA", "2025-04-24", 9100),
    ]
    landing = tmp_path / "landing"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(landing / "a"))
    source = str(landing / "*")
    archive = CopyArchive(spark, str(tmp_path / "archive"), "trades", spark.createDataFrame(first, schema).schema)
    checkpoint = str(tmp_path / "checkpoint")
    run_archive(spark, source, archive.schema, archive, checkpoint)
    assert sorted(r.trade_volume for r in archived_trades(archive).collect()) == [5000, 9000]

    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(landing / "b"))
    run_archive(spark, source, archive.schema, archive, checkpoint)
    rows = archived_trades(archive).collect()
    assert [(r.symbol, r.trade_volume) for r in rows] == [("AAA", 9100)]

    run_archive(spark, source, archive.schema, archive, checkpoint)
    assert archived_trades(archive).count() == 1


def test_landing_status_resumes_with_new_attempts(spark, tmp_path):
    import datetime as dt

    from derivscreen.streaming.landings import landing_status, run_landing_status

    schema = (
        "landing_id bigint, feed string, file_date date, src_file string, http_status int, "
        "landed_at timestamp, n_bytes bigint, attempt int"
    )
    d = dt.date(2025, 4, 11)
    # Made-up download attempts: a failure, a landing, then a restated copy after a restart.
    first = [
        (1, "trades", d, "trades_20250411_g000.csv.zip", 503, dt.datetime(2025, 4, 11, 18), None, 1),
        (2, "trades", d, "trades_20250411_g000.csv.zip", 200, dt.datetime(2025, 4, 11, 19), 100, 2),
    ]
    second = [(3, "trades", d, "trades_20250411_g000.csv.zip", 200, dt.datetime(2025, 4, 12, 9), 120, 1)]
    landing = tmp_path / "landings"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(landing / "a"))
    out, checkpoint = str(tmp_path / "status"), str(tmp_path / "checkpoint")
    source = str(landing / "*")
    row = run_landing_status(spark, source, spark.createDataFrame(first, schema).schema, out, checkpoint).collect()[0]
    assert (row.attempts, row.landed, row.copies, row.last_status) == (2, True, 1, 200)

    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(landing / "b"))
    resumed = run_landing_status(spark, source, spark.createDataFrame(first, schema).schema, out, checkpoint)
    row = resumed.collect()[0]
    assert (row.attempts, row.copies, row.last_landed_at) == (3, 2, dt.datetime(2025, 4, 12, 9))
    batch = landing_status(spark.createDataFrame(first + second, schema)).collect()
    assert sorted(resumed.collect()) == sorted(batch)


def test_a_missing_feed_is_alerted_once_and_without_an_attempt(spark, tmp_path):
    import datetime as dt

    from derivscreen.streaming.missing_feeds import MissingFeedAlerts

    def at(day, hour):
        return dt.datetime(2025, 4, day, hour)

    # Made-up attempts. Friday the 11th is a holiday; Monday's trades are never tried, Tuesday's land late.
    steps = [
        [(1, "trades", 10, 200, at(10, 18)), (2, "bans", 10, 404, at(9, 20)), (3, "bans", 10, 200, at(10, 0))],
        [(4, "bans", 15, 200, at(14, 23)), (5, "trades", 15, 500, at(15, 20))],
        [(6, "trades", 15, 404, at(16, 0))],
        [(7, "trades", 15, 200, at(16, 9))],
        [(8, "trades", 15, 200, at(16, 10))],
    ]
    schema = "landing_id bigint, feed string, file_date date, http_status int, landed_at timestamp"
    holidays = spark.createDataFrame([(dt.date(2025, 4, 11),)], "holiday date")
    bans_10 = ("bans", 10, 404, at(10, 0))
    bans_14 = ("bans", 14, None, None)
    trades_14 = ("trades", 14, None, None)
    expected = [
        {bans_10},
        {bans_10, bans_14, trades_14},
        {bans_10, bans_14, trades_14, ("trades", 15, 500, None), ("bans", 16, None, None)},
        {bans_10, bans_14, trades_14, ("trades", 15, 500, at(16, 9)), ("bans", 16, None, None)},
    ]
    for step, rows in enumerate(steps):
        rows = spark.createDataFrame([(i, feed, dt.date(2025, 4, day), *rest) for i, feed, day, *rest in rows], schema)
        rows.coalesce(1).write.parquet(str(tmp_path / "log" / str(step)))
        for _ in range(2):  # the second run finds nothing new
            job = MissingFeedAlerts(spark, str(tmp_path / "out"), rows.schema, holidays)
            found = job.run(str(tmp_path / "log" / "*"), str(tmp_path / "checkpoint")).collect()
            assert len(found) == len(expected[min(step, 3)])
            assert {(r.feed, r.file_date.day, r.last_status, r.landed_at) for r in found} == expected[min(step, 3)]


def test_archived_trades_read_only_the_columns_they_return(spark, tmp_path):
    raw = read_table(spark, tables("sf0.001"), "fo_trades")
    archive = CopyArchive(spark, str(tmp_path), "trades", raw.schema)
    archive.add(raw, 0)
    assert "rmks" not in archived_trades(archive)._jdf.queryExecution().executedPlan().toString()


def test_the_screen_streams_typed_columns(spark, tmp_path, monkeypatch):
    seen = {}
    monkeypatch.setattr(StreamingScreen, "process", lambda self, batch, epoch: seen.update(batch.dtypes))
    streaming_jobs.streaming_screen(spark, tables("sf0.001"))
    assert (seen["trades_ttl_tradg_vol"], seen["volatility_applicable_daily_vol"]) == ("bigint", "double")


def test_the_index_names_the_latest_copies_without_reading_lines(spark, tmp_path):
    import datetime as dt

    day = dt.date(2025, 4, 10)
    first, second = dt.datetime(2025, 4, 10, 18), dt.datetime(2025, 4, 11, 9)
    # Made-up lines: a restated file, a repeated line, and lines without a landing time, a date or a name.
    lines = [("t_20250410.csv", 1, first), ("t_20250410.csv", 1, second), ("t_20250410.csv", 1, second)]
    lines += [("t_20250410_b.csv", 1, None), ("t.csv", 1, first), (None, 1, first)]
    raw = spark.createDataFrame(lines, "src_file string, line_no int, landed_at timestamp")
    archive = CopyArchive(spark, str(tmp_path), "trades", raw.schema)
    archive.add(raw, 0)
    stored = {tuple(r) for r in latest_copies(archive.lines()).collect()}
    assert stored == {tuple(r) for r in archive.latest().collect() if r.src_file} == {
        ("t_20250410.csv", second), ("t.csv", first)
    }

    requests = spark.createDataFrame(
        [(0, day, first, day)], "request_id bigint, request_date date, requested_at timestamp, run_date date"
    )
    inputs = ScreenInputs(None, None, None, spark.createDataFrame([], "holiday date"), requests)
    files = ArchiveScreen(spark, inputs, {"trades": archive}).trade_files
    assert [tuple(r) for r in files.collect()] == [("t_20250410.csv", day, second)]
