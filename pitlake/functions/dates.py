"""Date expressions: integer dates, session dates, free-text dates, quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlake.schemas import EXCHANGE_TZ


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: Column | str) -> Column:
    """A YYYYMMDD integer as a date; null unless it has eight digits and names a real day."""
    return F.when(_col(c).between(10_000_000, 99_999_999), F.try_to_date(_col(c).cast("string"), "yyyyMMdd"))


def session_date(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """The exchange-local calendar date of a UTC instant, whatever the session zone."""
    local_micros = F.unix_micros(F.from_utc_timestamp(_col(ts), tz))
    return F.date_from_unix_date(F.floor(local_micros / F.lit(86_400_000_000)).cast("int"))


_LONG_DATE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_event_date(c: Column | str) -> Column:
    """Dates written as 'June 5, 2024', 'Jun 5, 2024' or '2024-06-05'.

    The trimmed text must be exactly one of these shapes; anything else,
    footnote marks included, gives null.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    long_form = F.coalesce(
        F.try_to_date(text, "MMMM d, yyyy"),
        F.try_to_date(text, "MMM d, yyyy"),
    )
    return (
        F.when(text.rlike(_LONG_DATE), long_form)
        .when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    )


def quarter_of(d: Column | str) -> Column:
    """'YYYYqN' label of the calendar quarter holding a date."""
    return F.concat(F.year(_col(d)).cast("string"), F.lit("q"), F.quarter(_col(d)).cast("string"))


def quarter_first_day(label: Column | str) -> Column:
    """First day of the quarter named 'YYYYqN'; null for a malformed label."""
    lab = _col(label)
    ok = lab.rlike(r"^[0-9]{4}q[1-4]$")
    year = F.substring(lab, 1, 4).cast("int")
    q = F.substring(lab, 6, 1).cast("int")
    return F.when(ok, F.make_date(year, q * 3 - 2, F.lit(1)))


def month_ends(start: str, end: str) -> list[dt.date]:
    """Every calendar month end from start to end inclusive (ISO strings)."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    out = []
    y, m = s.year, s.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        last = nxt - dt.timedelta(days=1)
        if last > e:
            break
        if last >= s:
            out.append(last)
        y, m = nxt.year, nxt.month
    return out
