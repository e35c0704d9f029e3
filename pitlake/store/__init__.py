"""The Parquet store: validated, partitioned writes and queryable views.

Layout under a store root::

    prices/batch=<b>/date=<d>/      one replaceable unit per landing batch (read through ``read_prices``)
    fundamentals/quarter=<q>/       one replaceable unit per source quarter
    membership/                     the timeline, replaced whole
    cik_map/, splits/, dividends/   replaced whole

Spark's commit protocol stages files under ``_temporary`` until a job
commits, and readers ignore folders starting with ``_``, so a reader
never sees files being written.
"""

from pitlake.store.views import StoreViews, open_store
from pitlake.store.writers import (
    conform_prices,
    read_fundamentals,
    read_membership,
    read_prices,
    write_fundamentals,
    write_membership,
    write_prices,
    write_table,
)

__all__ = [
    "StoreViews",
    "conform_prices",
    "open_store",
    "read_fundamentals",
    "read_membership",
    "read_prices",
    "write_fundamentals",
    "write_membership",
    "write_prices",
    "write_table",
]
