"""Ticker text cleaning for scraped index tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no ticker" once upper-cased.
NULL_TICKERS = ("NAN", "NONE", "<NA>", "", "-", "—", "N/A")

# A ticker: upper-case letter, then letters, digits, dots or hyphens (class shares).
TICKER_PATTERN = r"^([A-Z][A-Z0-9.\-]*)"


def clean_ticker(c: Column | str) -> Column:
    """Trim, upper-case and keep the leading ticker; null when there is none.

    'abcd |' gives 'ABCD', 'brk.b' gives 'BRK.B', 'n/a' and '—' give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    found = F.regexp_extract(text, TICKER_PATTERN, 1)
    return F.when(text.isNull() | text.isin(*NULL_TICKERS), F.lit(None).cast("string")).otherwise(
        F.nullif(found, F.lit(""))
    )
