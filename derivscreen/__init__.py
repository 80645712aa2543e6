"""Spark-native screening of exchange-traded stock futures.

The library turns three daily feeds (contract trades, per-symbol volatility
and the trading-ban list) into a scored, banded cross-section of liquid,
unbanned stock futures that are more volatile than the day's average, and
keeps a monthly history of the results.

Every step is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function keyed by date, so one trading day and a multi-year backfill run as
the same Spark plan.

Sub-packages:

* ``functions`` - column expressions (calendar arithmetic, text cleanup,
  score bands).
* ``sources`` - readers of landed feed tables, ban lists, holidays and the
  stored result history.
* ``operators`` - relational building blocks (calendar, feed filters,
  distributed percentile ranking, history upserts, audits, reports).
* ``plans`` - end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
