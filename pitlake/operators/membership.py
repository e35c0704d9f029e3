"""Index membership: add/remove events to half-open spells, and interval lookups.

A ticker is a member on date d when a spell has entry_date <= d and either
no exit_date or d < exit_date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.tickers import clean_ticker

_ADD, _REMOVE = 0, 1


def membership_timeline(changes: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Spells (ticker, entry_date, exit_date) from normalized change rows; see ``spells_with_rows``."""
    return spells_with_rows(changes, seeds).select("ticker", "entry_date", "exit_date")


def spells_with_rows(changes: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Spells with the change rows (``entry_seq``, ``exit_seq``) that opened and closed them.

    Events are taken per ticker by (date, seq), a row's add before its
    remove.  An add for a member and a remove for a non-member change
    nothing, so the state after any event equals its kind and the effective
    events are those whose kind differs from the previous one (a ticker
    starts outside).  Each effective add opens a spell that the next
    effective remove closes.  ``seeds`` (ticker, date) adds members older
    than the log as add events ordered before the log rows of their date.
    """
    adds = changes.select(
        F.col("ticker_added").alias("ticker"), "date", F.col("seq").cast("long").alias("seq"),
        F.lit(_ADD).alias("kind"),
    )
    removes = changes.select(
        F.col("ticker_removed").alias("ticker"), "date", F.col("seq").cast("long").alias("seq"),
        F.lit(_REMOVE).alias("kind"),
    )
    events = adds.unionByName(removes)
    if seeds is not None:
        events = events.unionByName(
            seeds.select("ticker", "date", F.lit(-1).cast("long").alias("seq"), F.lit(_ADD).alias("kind"))
        )
    events = events.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date", "seq", "kind")
    effective = events.withColumn("_prev", F.lag("kind", 1, _REMOVE).over(w)).where(
        F.col("kind") != F.col("_prev")
    )
    return (
        effective.withColumn("exit_date", F.lead("date").over(w))
        .withColumn("exit_seq", F.lead("seq").over(w))
        .where(F.col("kind") == _ADD)
        .select("ticker", F.col("date").alias("entry_date"), "exit_date", F.col("seq").alias("entry_seq"), "exit_seq")
    )


def _covers(d: F.Column) -> F.Column:
    return (F.col("entry_date") <= d) & (F.col("exit_date").isNull() | (d < F.col("exit_date")))


def membership_spell(keys: DataFrame, spells: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """Per (ticker, date) key: in_sp500 and the covering spell with the smallest entry_date.

    The join is on ticker with the interval as a residual condition; a
    ticker has only a handful of spells, so each key meets few candidates.
    """
    k = keys.select("ticker", date_col).where(
        F.col("ticker").isNotNull() & F.col(date_col).isNotNull()
    ).distinct()
    s = spells.select("ticker", "entry_date", "exit_date")
    hit = (
        k.join(s, "ticker")
        .where(_covers(F.col(date_col)))
        .groupBy("ticker", date_col)
        .agg(F.min(F.struct("entry_date", "exit_date")).alias("spell"))
    )
    return hit.select(
        "ticker",
        date_col,
        F.lit(True).alias("in_sp500"),
        F.col("spell.entry_date").alias("sp500_entry_date"),
        F.col("spell.exit_date").alias("sp500_exit_date"),
    )


def dates_frame(spark: SparkSession, dates: Sequence[dt.date | str], name: str = "as_of_date") -> DataFrame:
    """A one-column DataFrame of the given calendar dates."""
    vals = [(d if isinstance(d, dt.date) else dt.date.fromisoformat(d),) for d in dates]
    return spark.createDataFrame(vals, f"{name} date")


def constituents_on(dates: DataFrame, spells: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """All members on each date: (date, ticker), one row even if two spells cover it.

    Dates and spells meet through an equi-join on calendar year: each spell
    is expanded to the years it spans and each date carries its year, so no
    date is compared with spells of other years.
    """
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    bound = d.agg(F.max(F.year(date_col)).alias("y")).first()
    last_year = bound["y"] if bound and bound["y"] is not None else None
    if last_year is None:
        return d.select(date_col, F.lit(None).cast("string").alias("ticker")).where(F.lit(False))
    end = F.coalesce(F.year("exit_date"), F.lit(last_year))
    start = F.year("entry_date")
    s = spells.where(F.col("entry_date").isNotNull() & (start <= F.least(end, F.lit(last_year)))).select(
        "ticker", "entry_date", "exit_date",
        F.explode(F.sequence(start, F.least(end, F.lit(last_year)))).alias("_y"),
    )
    return (
        d.withColumn("_y", F.year(date_col))
        .join(s, "_y")
        .where(_covers(F.col(date_col)))
        .select(date_col, "ticker")
        .distinct()
    )


def index_turnover(spells: DataFrame) -> DataFrame:
    """Per calendar year: spells entering, spells leaving and distinct members on Dec 31."""
    entries = spells.groupBy(F.year("entry_date").alias("year")).agg(F.count(F.lit(1)).alias("entries"))
    exits = (
        spells.where(F.col("exit_date").isNotNull())
        .groupBy(F.year("exit_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    years = entries.select("year").unionByName(exits.select("year")).where(F.col("year").isNotNull()).distinct()
    year_ends = years.select(F.make_date("year", F.lit(12), F.lit(31)).alias("as_of_date"), "year")
    members = (
        constituents_on(year_ends, spells)
        .groupBy(F.year("as_of_date").alias("year"))
        .agg(F.countDistinct("ticker").alias("members_at_end"))
    )
    return (
        years.join(entries, "year", "left")
        .join(exits, "year", "left")
        .join(members, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
            F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
            F.coalesce("members_at_end", F.lit(0)).cast("bigint").alias("members_at_end"),
        )
    )


def turnover_by_reason(spells: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per calendar year and reason: spells entering and leaving.

    ``spells`` come from ``spells_with_rows``, ``reasons`` holds (seq, reason) of
    the same change rows.  A missing reason is a reason of its own (null).
    """
    moves = spells.select(F.col("entry_date").alias("date"), F.col("entry_seq").alias("seq"), F.lit(1).alias("entry")).unionByName(
        spells.where(F.col("exit_date").isNotNull()).select(
            F.col("exit_date").alias("date"), F.col("exit_seq").alias("seq"), F.lit(0).alias("entry")))
    return moves.join(reasons, "seq", "left").groupBy(F.year("date").alias("year"), "reason").agg(
        F.sum("entry").alias("entries"), F.sum(1 - F.col("entry")).alias("exits"))


def compare_constituents(lists: DataFrame, spells: DataFrame) -> DataFrame:
    """Tickers that only a historical list or only the timeline has on the list's date.

    ``lists`` holds (list_date, tickers), the tickers as one text parted by commas.
    """
    listed = lists.select("list_date", F.explode(F.split("tickers", ",")).alias("ticker")).select(
        "list_date", clean_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    members = constituents_on(lists, spells, "list_date")
    both = listed.withColumn("_listed", F.lit(True)).join(
        members.withColumn("_member", F.lit(True)), ["list_date", "ticker"], "full")
    return both.where(F.col("_listed").isNull() | F.col("_member").isNull()).select(
        "list_date", "ticker", F.when(F.col("_listed"), "list").otherwise("timeline").alias("found_in"))


def limit_universe(spells: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` distinct ever-member tickers in code-point order (a top-k)."""
    return spells.select("ticker").where(F.col("ticker").isNotNull()).distinct().orderBy("ticker").limit(n)


def spell_companies(changes: DataFrame, filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Membership spells with the company that filed under the name the index added.

    Names match in lower case with runs of white space as one blank.  ``cik`` is
    null if no company, or more than one, filed under the name.  ``registry_cik``
    is what today's map (ticker, cik) says, which may be a later user of the ticker.
    """
    def plain(name: str) -> F.Column:
        return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))

    named = spells_with_rows(changes).join(changes.select(F.col("seq").alias("entry_seq"), F.col("name_added").alias("name")), "entry_seq", "left")
    filed = filings.groupBy(plain("name").alias("_name")).agg(F.min("cik").alias("_least"), F.max("cik").alias("_most"))
    return (
        named.withColumn("_name", plain("name")).join(filed, "_name", "left")
        .join(registry.withColumnRenamed("cik", "registry_cik"), "ticker", "left")
        .select("ticker", "entry_date", "exit_date", "name", F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("cik"), "registry_cik")
    )
