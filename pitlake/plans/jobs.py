"""Named queries for the store jobs, sources and reports.

Jobs that write take a fresh store folder under the shared checkpoint
root for each call, so every call starts from an empty store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlake.functions.dates import month_ends
from pitlake.jobs import store_jobs as sj
from pitlake.operators import fundamentals as fu
from pitlake.operators.membership import membership_timeline
from pitlake.plans.landed import Landed
from pitlake.schemas import NUMERIC_FACT_SCHEMA, SUBMISSION_SCHEMA
from pitlake.session import scratch_folder
from pitlake.sources import archives as ar
from pitlake.sources.pages import read_constituent_snapshots as constituent_rows
from pitlake.store import open_store as open_views
from pitlake.store import writers as wr

# Default cutoff of the price update: after the backfill landed, before the daily batches.
DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, 12, 0, tzinfo=dt.timezone.utc)
# Default user query of the store SQL report.
DEFAULT_STORE_SQL = (
    "SELECT p.ticker, count(*) AS bars, min(p.date) AS first_date, max(p.date) AS last_date "
    "FROM prices p GROUP BY p.ticker"
)


def _store(spark: SparkSession) -> str:
    return scratch_folder(spark, "store")


def build_store(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a new store from the landed tables; rows and distinct keys per stored table."""
    return sj.build_store(spark, root, _store(spark))


def ingest_new_quarters(spark: SparkSession, root: str) -> DataFrame:
    """First run of the quarter loader on an empty store: a status per landed quarter."""
    return sj.ingest_new_quarters(spark, root, _store(spark))


def load_quarter_archives(spark: SparkSession, root: str) -> DataFrame:
    """Load a new store's fundamentals from the landed zip archives; the stored rows."""
    store = _store(spark)
    sj.load_quarter_archives(spark, Landed(spark, root).table("archive_files"), store)
    return wr.read_fundamentals(spark, store)


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the filing, fact and tag files in every readable landed archive."""
    return ar.unpack_archives(Landed(spark, root).table("archive_files"))


def archive_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How the layout of the quarterly data sets changes, and what a lenient load cuts or turns into null."""
    def taken(schema: T.StructType) -> T.StructType:
        return T.StructType([f for f in schema if f.name != "source_quarter"])

    declared = {"sub.txt": taken(SUBMISSION_SCHEMA), "num.txt": taken(NUMERIC_FACT_SCHEMA), "tag.txt": T.StructType([])}
    return ar.archive_drift(Landed(spark, root).table("archive_files"), declared)


def update_prices(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store bars landed up to ``cutoff``, then append what landed after it; the updated store."""
    store = _store(spark)
    lt = Landed(spark, root)
    base = lt.raw_bars().where(F.col("landed_at") <= F.lit(cutoff))
    from pitlake.operators.prices import process_prices

    wr.write_prices(spark, process_prices(base, lt.splits()), store, sj.BACKFILL_BATCH)
    return sj.update_prices(spark, root, store, cutoff)


def refresh_quarter(spark: SparkSession, root: str, quarter: str | None = None) -> DataFrame:
    """Store all fundamentals, then rebuild and replace one quarter (default the newest filed)."""
    store = _store(spark)
    wr.write_fundamentals(spark, Landed(spark, root).fundamentals(), store)
    return sj.refresh_quarter(spark, root, store, quarter)


def refresh_membership(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored timeline from the newest stored page."""
    return sj.refresh_membership(spark, root, _store(spark))


def write_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Write every quarter's fundamentals as its own unit and read the store back."""
    return wr.write_fundamentals(spark, Landed(spark, root).fundamentals(), _store(spark))


def fact_versions(spark: SparkSession, root: str) -> DataFrame:
    """Store every company fact with the days on which each version was the known one."""
    versions = fu.fact_versions(Landed(spark, root).fundamentals())
    return wr.write_fact_versions(spark, versions, _store(spark)).drop("until_year")


def facts_at_month_ends(spark: SparkSession, root: str, start: str = "2010-01-31", end: str = "2025-12-31") -> DataFrame:
    """What was known of every company fact on every month end, from the stored versions in one run."""
    versions = wr.write_fact_versions(spark, fu.fact_versions(Landed(spark, root).fundamentals()), _store(spark))
    return fu.facts_on(versions, spark.createDataFrame([(d,) for d in month_ends(start, end)], "as_of_date date"))


def write_membership(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored timeline with the newest page's and read it back."""
    return wr.write_membership(spark, Landed(spark, root).spells(), _store(spark))


def write_prices(spark: SparkSession, root: str, batch: str = sj.BACKFILL_BATCH) -> DataFrame:
    """Validate processed prices and write them as one batch; the stored table with batch."""
    return wr.write_prices(spark, Landed(spark, root).prices(), _store(spark), batch)


def open_store(spark: SparkSession, root: str) -> DataFrame:
    """Views of a freshly built store and the rows a reader sees in each."""
    store = _store(spark)
    sj.build_store(spark, root, store)
    return _materialize_summary(spark, open_views(spark, store))


def _materialize_summary(spark, views) -> DataFrame:
    rows = [tuple(r) for r in views.summary().collect()]
    return spark.createDataFrame(rows, "view_name string, rows bigint")


def store_sql(spark: SparkSession, root: str, sql: str = DEFAULT_STORE_SQL) -> DataFrame:
    """Run user SQL over the views of a freshly built store."""
    store = _store(spark)
    sj.build_store(spark, root, store, skip=("fundamentals", "cik_map", "splits", "dividends"))
    return open_views(spark, store).sql(sql)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts reported after a load: price rows, dates and tickers, facts per quarter, spells."""
    lt = Landed(spark, root)
    p = lt.prices()
    f = lt.fundamentals()
    s = lt.spells()
    price = p.agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_distinct("date").alias("price_dates"),
        F.count_distinct("ticker").alias("price_tickers"),
    )
    price_rows = price.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
                      for c in ("price_rows", "price_dates", "price_tickers")])
        ).alias("m")
    ).select("m.metric", F.lit("").alias("scope"), "m.value")
    facts = f.groupBy("quarter").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("facts").alias("metric"), F.col("quarter").alias("scope"), F.col("value").cast("bigint")
    )
    spells = s.agg(F.count(F.lit(1)).alias("spells"), F.count_distinct("ticker").alias("member_tickers")).select(
        F.explode(
            F.array(
                F.struct(F.lit("spells").alias("metric"), F.col("spells").cast("bigint").alias("value")),
                F.struct(F.lit("member_tickers").alias("metric"), F.col("member_tickers").cast("bigint").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", F.lit("").alias("scope"), "m.value")
    return price_rows.unionByName(facts).unionByName(spells)


def quarter_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per landed quarter folder, the missing required files and whether it is complete."""
    return ar.quarter_completeness(Landed(spark, root).table("quarter_archives"))


def pending_quarters(spark: SparkSession, root: str, stored: tuple[str, ...] = ()) -> DataFrame:
    """Complete landed quarters not in the stored set (default none stored)."""
    return ar.pending_quarters(Landed(spark, root).table("quarter_archives"), stored)


def quarter_calendar(spark: SparkSession, root: str, start: str = "2009q2", end: str = "2025q4",
                     today: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    """Quarters due for publication by ``today`` and whether each landed complete."""
    return ar.quarter_calendar(spark, Landed(spark, root).table("quarter_archives"), start, end, today)


def read_constituent_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Constituent list rows of every stored page: ticker, name and date added."""
    return constituent_rows(Landed(spark, root).pages())


def seeded_membership_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline of the newest page with members older than its log seeded as adds.

    A seed is a ticker on the page's constituent list whose first log event
    is a removal (it was a member before the log began) or that never
    appears in the log at all; it enters on its listed date-added, or the
    day before the log's first event when that is unknown or later.
    """
    lt = Landed(spark, root)
    changes = lt.changes()
    seeds = seed_members(changes, constituent_rows(_newest(lt)))
    return membership_timeline(changes, seeds)


def _newest(lt: Landed) -> DataFrame:
    from pitlake.sources.pages import newest_page

    return newest_page(lt.pages())


def seed_members(changes: DataFrame, constituents: DataFrame) -> DataFrame:
    """(ticker, date) add events for members that predate the change log."""
    from pyspark.sql import Window

    ev = changes.select(F.col("ticker_added").alias("ticker"), "date", "seq", F.lit(0).alias("kind")).unionByName(
        changes.select(F.col("ticker_removed").alias("ticker"), "date", "seq", F.lit(1).alias("kind"))
    ).where(F.col("ticker").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date", "seq", "kind")
    first = ev.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    log_start = changes.agg(F.min("date").alias("d")).first()["d"]
    early_removed = first.where(F.col("kind") == 1).select("ticker")
    listed = constituents.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("date_added").alias("date_added"))
    never = listed.join(ev.select("ticker").distinct(), "ticker", "left_anti").select("ticker")
    cands = early_removed.unionByName(never).distinct()
    if log_start is None:
        return listed.select("ticker", F.col("date_added").alias("date")).where(F.col("date").isNotNull())
    start = F.lit(log_start)
    return cands.join(listed, "ticker", "left").select(
        "ticker",
        F.when(F.col("date_added").isNotNull() & (F.col("date_added") < start), F.col("date_added"))
        .otherwise(F.date_sub(start, 1))
        .alias("date"),
    )


# ---------------------------------------------------------------- streaming


def stream_price_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed bar files into a new store; the stored prices at the end."""
    from pitlake.streaming.jobs import stream_price_updates as run

    lt = Landed(spark, root)
    return run(spark, f"{root}/price_bars.parquet", lt.splits(), _store(spark), scratch_folder(spark, "stream-prices"))


def stream_snapshot_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer the landed lookup requests as a stream against the store; all answers."""
    from pitlake.streaming.jobs import stream_snapshot_requests as run

    lt = Landed(spark, root)
    return run(spark, f"{root}/lookup_requests.parquet", lt.store(), scratch_folder(spark, "answers"),
               scratch_folder(spark, "stream-requests"))


def stream_new_filings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed filing index and fact files into stored fundamentals."""
    from pitlake.streaming.jobs import stream_new_filings as run

    return run(spark, f"{root}/filings.parquet", f"{root}/filing_facts.parquet", _store(spark),
               scratch_folder(spark, "stream-filings"))
