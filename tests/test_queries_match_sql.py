"""Every job with an SQL statement returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, tables
from derivscreen.plans import (
    audit_jobs,
    calendar_jobs,
    feed_jobs,
    history_jobs,
    market_jobs,
    outcome_jobs,
    report_jobs,
    screen,
)

CASES = {
    "daily_screen": (screen.daily_screen, screen.DAILY_SCREEN_SQL),
    "backfill_screen_request_expiry": (
        screen.backfill_screen_request_expiry,
        screen.BACKFILL_SCREEN_REQUEST_EXPIRY_SQL,
    ),
    "daily_screen_full_ban": (screen.daily_screen_full_ban, screen.DAILY_SCREEN_FULL_BAN_SQL),
    "ingest_trades_feed": (feed_jobs.ingest_trades_feed, feed_jobs.INGEST_TRADES_FEED_SQL),
    "ingest_volatility_feed": (feed_jobs.ingest_volatility_feed, feed_jobs.INGEST_VOLATILITY_FEED_SQL),
    "parse_ban_lines": (feed_jobs.parse_ban_lines, feed_jobs.PARSE_BAN_LINES_SQL),
    "liquid_monthly_futures": (feed_jobs.liquid_monthly_futures, feed_jobs.LIQUID_MONTHLY_FUTURES_SQL),
    "mean_volatility_daily": (feed_jobs.mean_volatility_daily, feed_jobs.MEAN_VOLATILITY_DAILY_SQL),
    "above_mean_volatility": (feed_jobs.above_mean_volatility, feed_jobs.ABOVE_MEAN_VOLATILITY_SQL),
    "join_trades_volatility": (feed_jobs.join_trades_volatility, feed_jobs.JOIN_TRADES_VOLATILITY_SQL),
    "exclude_banned": (feed_jobs.exclude_banned, feed_jobs.EXCLUDE_BANNED_SQL),
    "percentile_scores": (feed_jobs.percentile_scores, feed_jobs.PERCENTILE_SCORES_SQL),
    "dedup_keep_last": (feed_jobs.dedup_keep_last, feed_jobs.DEDUP_KEEP_LAST_SQL),
    "stage_counts": (screen.stage_counts, screen.STAGE_COUNTS_SQL),
}
for _module in (audit_jobs, calendar_jobs, history_jobs, market_jobs, outcome_jobs, report_jobs):
    for _const in dir(_module):
        if _const.endswith("_SQL") and not _const.startswith("_"):
            _name = _const[: -len("_SQL")].lower()
            CASES[_name] = (getattr(_module, _name), getattr(_module, _const))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables(scale)
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(got, expected)
