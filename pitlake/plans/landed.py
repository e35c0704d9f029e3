"""The landed raw tables of a data root and the stored tables derived from them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitlake.operators.fundamentals import build_fundamentals, fundamentals_history, resolve_cik
from pitlake.operators.membership import constituents_on, membership_timeline
from pitlake.operators.prices import clean_bars, process_prices
from pitlake.operators.snapshot import StoreTables
from pitlake.session import configure, materialize
from pitlake.sources.landed import (
    load,
    read_cik_map,
    read_dividends,
    read_numeric_facts,
    read_raw_bars,
    read_splits,
    read_submissions,
)
from pitlake.sources.pages import extract_change_tables, newest_page, normalize_changes


@dataclass
class Landed:
    """Lazy access to the landed tables under ``root`` and their stored forms."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]

    # raw readers
    def raw_bars(self) -> DataFrame:
        return read_raw_bars(self.table("price_bars"))

    def splits(self) -> DataFrame:
        return read_splits(self.table("split_events"))

    def dividends(self) -> DataFrame:
        return read_dividends(self.table("dividend_events"))

    def submissions(self) -> DataFrame:
        return read_submissions(self.table("filings"))

    def numeric_facts(self) -> DataFrame:
        return read_numeric_facts(self.table("filing_facts"))

    def cik_map(self) -> DataFrame:
        return read_cik_map(self.table("registry_docs"))

    def requests(self) -> DataFrame:
        return self.table("lookup_requests").select("request_id", "ticker", "as_of_date")

    def pages(self) -> DataFrame:
        return self.table("index_pages")

    # stored forms
    def prices(self, adjust_as_of: dt.date | str | None = None) -> DataFrame:
        return process_prices(self.raw_bars(), self.splits(), adjust_as_of)

    def fundamentals(self) -> DataFrame:
        return build_fundamentals(self.submissions(), self.numeric_facts())

    def changes(self) -> DataFrame:
        """Normalized change rows of the newest stored page."""
        return normalize_changes(extract_change_tables(newest_page(self.pages())))

    def spells(self) -> DataFrame:
        return self._cache["spells"] if "spells" in self._cache else membership_timeline(self.changes())

    def tables_for(self, keys: DataFrame) -> StoreTables:
        """The stored tables as far as lookups of the keys' tickers need them.

        Prices are processed in passing, from the landed bars of these tickers.  Only
        the fundamentals of their companies are written, since every part of a filing
        state reads them.
        """
        tickers = keys.select("ticker").distinct()
        companies = resolve_cik(self.cik_map()).join(tickers, "ticker", "left_semi").select("cik").distinct()
        known = materialize(self.spark, self.fundamentals().join(companies, "cik", "left_semi"), "known-facts")
        bars = self.raw_bars()
        return StoreTables(
            prices=process_prices(bars.join(tickers, "ticker", "left_semi"), self.splits()),
            spells=self.spells(),
            cik_map=self.cik_map(),
            fundamentals=known,
            splits=self.splits(),
            history=fundamentals_history(known),
            sessions=clean_bars(bars).select("date"),
        )

    def members_on(self, dates: DataFrame) -> DataFrame:
        """Index members on each date, written once, like the timeline: all of a lookup starts from them."""
        self._cache["spells"] = materialize(self.spark, self.spells(), "spells")
        return materialize(self.spark, constituents_on(dates, self.spells()), "members")

    def store(self) -> StoreTables:
        """The stored tables derived from the landed ones, each computed once.

        The derived tables that a snapshot plan reads several times (prices,
        spells, fundamentals states) are written once under the shared
        checkpoint folder and read back, as a written store would be.
        """
        sp = self.spark
        tables = StoreTables(
            prices=materialize(sp, self.prices(), "prices"),
            spells=materialize(sp, self.spells(), "spells"),
            cik_map=self.cik_map(),
            fundamentals=self.fundamentals(),
            splits=self.splits(),
        )
        tables.history = materialize(sp, tables.fundamentals_history(), "fundamentals-history")
        return tables
