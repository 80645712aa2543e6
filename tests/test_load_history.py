"""Loading the stored history into the result table, checked against a pandas brute force."""

from __future__ import annotations

import unicodedata

import pytest

from table_checks import tables
from derivscreen.plans import history_jobs


def fold(symbol: str) -> str:
    decomposed = unicodedata.normalize("NFKD", symbol)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loaded_rows_are_unique_valid_stored_rows(spark, scale):
    folder = tables(scale)
    loaded = history_jobs.load_history_into_table(spark, folder).toPandas()
    broken = history_jobs.validate_result_rows(spark, folder).toPandas()
    stored = spark.read.parquet(f"{folder}/screen_history.parquet").toPandas()

    keys = [(fold(s), d) for s, d in zip(loaded.symbol, loaded.request_date)]
    assert len(keys) == len(set(keys))

    bad = {
        (s, d) for s, d, v in zip(broken.symbol, broken.request_date, broken.violations)
        if any(r != "duplicate_key" for r in v)
    }
    valid = stored[[(s, d) not in bad for s, d in zip(stored.symbol, stored.request_date)]]
    candidates = {
        (r.symbol, r.request_date, r.trade_volume, r.percentile_volume, r.percentile_volatility,
         r.average_percentile, r.average_percentile_desc)
        for r in valid.itertuples()
    }
    for r in loaded.itertuples():
        row = (r.symbol, r.request_date.isoformat(), r.trade_volume, r.percentile_volume,
               r.percentile_volatility, int(r.average_percentile), r.average_percentile_desc)
        assert row in candidates
    valid_keys = {(fold(s), d) for s, d in zip(valid.symbol, valid.request_date)}
    assert {(k, d.isoformat()) for k, d in keys} == valid_keys
