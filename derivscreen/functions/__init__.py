"""Column expressions used across the library."""

from derivscreen.functions.dates import (
    file_date,
    last_weekday_of_month,
    next_expiry,
    parse_iso_date,
    year_month,
)
from derivscreen.functions.scoring import (
    BANDS,
    composite_score,
    percentile_from_rank,
    score_band,
)
from derivscreen.functions.text import ban_symbol, fold_symbol, strip_ws

__all__ = [
    "BANDS",
    "ban_symbol",
    "composite_score",
    "file_date",
    "fold_symbol",
    "last_weekday_of_month",
    "next_expiry",
    "parse_iso_date",
    "percentile_from_rank",
    "score_band",
    "strip_ws",
    "year_month",
]
