"""Score arithmetic and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands, highest first, with their inclusive lower bounds.
BANDS = [
    ("Very High", 80),
    ("High", 60),
    ("Moderate", 40),
    ("Low", 20),
    ("Very Low", None),
]
UNKNOWN_BAND = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentile_from_rank(avg_rank: Column, n: Column) -> Column:
    """``ceil(avg_rank / n * 100)`` in double arithmetic, divided before multiplying.

    The order matters: rank 5.5 of 10 gives 55.00000000000001, hence 56.
    """
    return F.ceil(avg_rank.cast("double") / n.cast("double") * F.lit(100.0)).cast("int")


def composite_score(a: Column | str, b: Column | str) -> Column:
    """Ceiling of the mean of two already-rounded percentiles."""
    return F.ceil((_col(a) + _col(b)) / F.lit(2.0)).cast("int")


def score_band(score: Column | str) -> Column:
    """Band label of a score; NULL gives ``Unknown``."""
    score = _col(score)
    expr = None
    for label, lower in BANDS:
        cond = score >= lower if lower is not None else score.isNotNull()
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_BAND)
