"""Column expressions used across the operators; all run JVM-side."""

from pitlake.functions.dates import (
    month_ends,
    parse_event_date,
    quarter_first_day,
    quarter_of,
    session_date,
    yyyymmdd_to_date,
)
from pitlake.functions.tickers import clean_ticker

__all__ = [
    "clean_ticker",
    "month_ends",
    "parse_event_date",
    "quarter_first_day",
    "quarter_of",
    "session_date",
    "yyyymmdd_to_date",
]
