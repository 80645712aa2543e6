"""Loads of the result table stay readable: compared with tables kept in dictionaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from derivscreen.sources.loads import ROWS_SCHEMA, VALUES, ResultLoads

DAYS = [dt.date(2025, 4, 10), dt.date(2025, 4, 11)]
EXPIRY, RUN = dt.date(2025, 4, 24), dt.datetime(2025, 4, 25)


def loaded_at(load):
    # Loads 3 and 4 run at the same time, and load 9 runs before load 5.
    return dt.datetime(2025, 5, 1, {3: 4, 9: 4}.get(load, load), load == 9)


def batch(load, cells):
    return [(symbol, day, EXPIRY, RUN, None, volume, 20, 50, None, "Low", load, loaded_at(load)) for symbol, day, volume in cells]


def add(spark, table, batches):
    loads = spark.createDataFrame([(load, loaded_at(load)) for load in batches], "load bigint, loaded_at timestamp")
    rows = [row for load, cells in batches.items() for row in batch(load, cells)]
    table.add(loads, spark.createDataFrame(rows, ROWS_SCHEMA))


def cells(rows):
    return sorted((row.symbol, row.request_date, row.trade_volume) for row in rows.collect())


def test_every_load_stays_readable(spark, tmp_path):
    rng = random.Random(3)
    order = [1, 2, 3, 4, 9, 5, 6]
    batches = {
        load: [(rng.choice([name, name.lower()]), day, rng.randrange(2)) for name in ("AÉ", "B", "C") for day in DAYS if rng.random() < 0.6]
        for load in order
    }
    batches[6] = []
    expected, current = {}, {}
    for load in order:
        current = current | {(s.lower(), day): (s, day, volume) for s, day, volume in batches[load]}
        expected[load] = sorted(current.values())

    table = ResultLoads(spark, str(tmp_path / "table"))
    for group in ([1], [2, 3, 4], [9], [5, 6]):
        add(spark, table, {load: batches[load] for load in group})
    for load in order:
        assert cells(table.as_of(load)) == expected[load]
    changed = cells(table.changes(2, 5))
    assert changed == sorted(set(expected[5]) - set(expected[2])) and changed
    versions = table.versions().collect()
    assert sorted((r.symbol, r.request_date, r.trade_volume) for r in versions if r.to_load is None) == expected[6]
    for row in versions:
        cell = (row.symbol, row.request_date, row.trade_volume)
        end = order.index(row.to_load) if row.to_load else len(order)
        assert all(cell in expected[load] for load in order[order.index(row.from_load) : end])

    table.forget_before(9)
    for load in (9, 5, 6):
        assert cells(table.as_of(load)) == expected[load]
    assert table.versions().count() < len(versions)
    with pytest.raises(ValueError, match="were removed"):
        table.as_of(4)


def test_refused_loads_leave_the_table_unchanged(spark, tmp_path):
    table = ResultLoads(spark, str(tmp_path / "table"))
    assert table.versions().columns == [*VALUES, "from_load", "to_load"] and table.versions().isEmpty()
    add(spark, table, {2: [("A", DAYS[0], 1)]})
    with pytest.raises(ValueError, match="does not come after"):
        add(spark, table, {1: [("A", DAYS[0], 2)]})
    with pytest.raises(ValueError, match="several rows"):
        add(spark, table, {3: [("a", DAYS[0], 2), ("A", DAYS[0], 3)]})
    with pytest.raises(ValueError, match="no load 3"):
        table.as_of(3)
    assert cells(table.as_of(2)) == [("A", DAYS[0], 1)]
