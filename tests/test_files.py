"""Raw feed files decode to the landed-table layout: an exact round trip through files made up here."""

from __future__ import annotations

import zipfile

from derivscreen.sources.files import read_ban_files, read_feed_files, snake_case, volatility_column


def test_header_names():
    assert snake_case(" TckrSymb ") == "tckr_symb"
    assert snake_case("ChngInOpnIntrst") == "chng_in_opn_intrst"
    assert volatility_column("Applicable Daily Volatility (M) = Max (E or K)") == "applicable_daily_vol"
    assert volatility_column(" Symbol") == "symbol"


def test_zipped_trades_round_trip(spark, tmp_path):
    # Made-up trades file: padded headers and type, a bad expiry, an empty volume.
    csv = (
        " TckrSymb ,FinInstrmTp,XpryDt,TtlTradgVol,Rmks\n"
        "AAA,STF,2025-04-24,9000,\n"
        "BBB, STF ,not-a-date,,late, restated\n"
    )
    csv = csv.replace("late, restated", '"late, restated"')
    folder = tmp_path / "landing"
    folder.mkdir()
    with zipfile.ZipFile(folder / "trades_20250411_g000.csv.zip", "w") as archive:
        archive.writestr("trades_20250411.csv", csv)
        archive.writestr("second_member_ignored.csv", "TckrSymb\nZZZ\n")
    rows = read_feed_files(spark, str(folder), "trades").orderBy("line_no").collect()
    assert [(r.src_file, r.line_no, r.tckr_symb, r.fin_instrm_tp, r.xpry_dt, r.ttl_tradg_vol, r.rmks) for r in rows] == [
        ("trades_20250411_g000.csv.zip", 1, "AAA", "STF", "2025-04-24", "9000", None),
        ("trades_20250411_g000.csv.zip", 2, "BBB", " STF ", "not-a-date", None, "late, restated"),
    ]
    assert all(r.landed_at is not None for r in rows)


def test_volatility_and_ban_files(spark, tmp_path):
    folder = tmp_path / "vol"
    folder.mkdir()
    (folder / "volatility_11042025_g000.csv").write_text(
        "Date,Symbol,Underlying Close Price (A),Applicable Daily Volatility (M) = Max (E or K)\n"
        "11-Apr-2025,AAA,101.5,0.04\n11-Apr-2025,BBB ,99,NaN\n"
    )
    vol = read_feed_files(spark, str(folder), "volatility").orderBy("line_no").collect()
    assert [(r.symbol, r.underlying_close, r.applicable_daily_vol) for r in vol] == [
        ("AAA", "101.5", "0.04"), ("BBB ", "99", "NaN")
    ]
    bans = tmp_path / "bans"
    bans.mkdir()
    (bans / "banlist_15042025_g000.csv").write_bytes(b"Securities in ban period:\r\n1,EEE\r\n\r\n2,DDD\r\n")
    lines = read_ban_files(spark, str(bans)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [
        (1, "Securities in ban period:\r"), (2, "1,EEE\r"), (3, "\r"), (4, "2,DDD\r")
    ]


def test_ban_files_feed_the_ban_parser(spark, tmp_path):
    from derivscreen.sources.feeds import parse_ban_lines

    folder = tmp_path / "bans"
    folder.mkdir()
    # Made-up ban file: title, two entries in mixed styles, a blank line.
    (folder / "banlist_15042025_g000.csv").write_bytes(b"Banned securities for 15-APR-2025:\r\n1,EEE\r\n\r\n2 DDD \r\n")
    raw = read_ban_files(spark, str(folder))
    assert [(r.ban_date.isoformat(), r.symbol) for r in parse_ban_lines(raw).collect()] == [("2025-04-15", "DDD")]
    assert sorted(r.symbol for r in parse_ban_lines(raw, skip_rows=0).collect()) == ["DDD", "EEE"]
