"""Jobs that build and maintain the store from landed raw tables.

Every job is rerunnable: each write replaces a whole unit (a price batch,
a source quarter, a whole small table), so a rerun or a restart after a
stop leaves the same rows.  Writes validate first and then replace, so a
failed validation writes nothing for that table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.operators.fundamentals import build_fundamentals
from pitlake.operators.membership import limit_universe, membership_timeline
from pitlake.operators.prices import process_prices
from pitlake.plans.landed import Landed
from pitlake.schemas import NUMERIC_FACT_SCHEMA, PRICE_COLUMNS, SUBMISSION_SCHEMA
from pitlake.session import checkpoint_root, materialize, scratch_folder
from pitlake.sources.archives import (
    archive_lines,
    folder_lines,
    inspect_archives,
    member_table,
    quarter_completeness,
    quarter_folders,
)
from pitlake.sources.landed import read_numeric_facts, read_submissions
from pitlake.sources.pages import extract_change_tables, newest_page, normalize_changes
from pitlake.store.writers import (
    current_prices,
    newest_prices,
    read_fundamentals,
    read_membership,
    read_prices,
    stored_quarters,
    table_exists,
    table_path,
    write_fundamentals,
    write_membership,
    write_prices,
    write_table,
)

log = logging.getLogger(__name__)

BACKFILL_BATCH = "backfill"
PARTS = ("prices", "splits", "dividends", "fundamentals", "membership", "cik_map")


def _quarters_in_range(q: DataFrame, first: str | None, last: str | None) -> DataFrame:
    if first:
        q = q.where(F.col("quarter") >= first)
    if last:
        q = q.where(F.col("quarter") <= last)
    return q


def build_store(spark: SparkSession, landed_root: str, store_root: str,
                first_quarter: str | None = None, last_quarter: str | None = None,
                skip: Iterable[str] = (), max_tickers: int | None = None) -> DataFrame:
    """Backfill the store: prices, splits, dividends, fundamentals, membership, ticker map.

    Only complete landed quarters within [first_quarter, last_quarter] load;
    ``max_tickers`` keeps prices of the first N ever-members only; parts
    named in ``skip`` keep what is stored.  Returns (table_name, rows,
    distinct_keys) for every stored table.
    """
    lt = Landed(spark, landed_root)
    skip = set(skip)
    spells = None
    if "membership" not in skip or max_tickers:
        spells = membership_timeline(lt.changes())
    if "prices" not in skip:
        bars = lt.raw_bars()
        if max_tickers:
            bars = bars.join(limit_universe(spells, max_tickers), "ticker", "left_semi")
        write_prices(spark, lt.prices() if not max_tickers else _prices_of(bars, lt), store_root, BACKFILL_BATCH)
    if "splits" not in skip:
        write_table(spark, lt.splits(), store_root, "splits")
    if "dividends" not in skip:
        write_table(spark, lt.dividends(), store_root, "dividends")
    if "fundamentals" not in skip:
        complete = quarter_completeness(lt.table("quarter_archives")).where("complete").select("quarter")
        complete = _quarters_in_range(complete, first_quarter, last_quarter)
        fund = lt.fundamentals().join(F.broadcast(complete), "quarter", "left_semi")
        write_fundamentals(spark, fund, store_root)
    if "membership" not in skip:
        write_membership(spark, spells, store_root)
    if "cik_map" not in skip:
        write_table(spark, lt.cik_map(), store_root, "cik_map")
    return store_summary(spark, store_root)


def _prices_of(bars: DataFrame, lt: Landed) -> DataFrame:
    return process_prices(bars, lt.splits())


def store_summary(spark: SparkSession, store_root: str) -> DataFrame:
    """Rows and distinct keys of every stored table."""
    parts = []
    keys = {
        "prices": ["ticker", "date"],
        "splits": ["ticker", "date"],
        "dividends": ["ticker", "date"],
        "fundamentals": ["adsh"],
        "membership": ["ticker"],
        "cik_map": ["ticker"],
    }
    for name in PARTS:
        if not table_exists(spark, store_root, name):
            continue
        if name == "prices":
            df = current_prices(spark, store_root)
        elif name == "fundamentals":
            df = read_fundamentals(spark, store_root)
        else:
            df = spark.read.parquet(table_path(store_root, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*keys[name]).alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_new_quarters(spark: SparkSession, landed_root: str, store_root: str) -> DataFrame:
    """Load landed quarters not yet stored; report a status and fact count per quarter.

    status is 'skipped' (already stored), 'incomplete' (a required file is
    missing), 'failed' (its rows could not be built, or there were none) or
    'written'.  All new quarters are written in one job if that works; otherwise
    halves are tried, down to the quarters at fault.  Each quarter is its own
    replaceable unit, so a stop part way resumes with those still unwritten.
    """
    lt = Landed(spark, landed_root)
    comp = quarter_completeness(lt.table("quarter_archives"))
    stored = materialize(spark, stored_quarters(spark, store_root).withColumn("_stored", F.lit(True)), "stored-quarters")
    plan = comp.join(stored, "quarter", "left")
    # One row for each quarter since the data sets began.
    new = sorted(r["quarter"] for r in plan.where(F.col("complete") & F.col("_stored").isNull()).select("quarter").collect())
    written = _write_quarters(spark, lt.fundamentals(), new, store_root)
    if written:
        counts = read_fundamentals(spark, store_root).where(F.col("quarter").isin(written)).groupBy("quarter").agg(
            F.count("*").alias("_built"))
    else:
        counts = spark.createDataFrame([], "quarter string, _built bigint")
    status = (
        F.when(F.col("_stored").isNotNull(), F.lit("skipped"))
        .when(~F.col("complete"), F.lit("incomplete"))
        .when(F.col("_built").isNull(), F.lit("failed"))
        .otherwise(F.lit("written"))
    )
    report = plan.join(counts, "quarter", "left").select(
        "quarter",
        status.alias("status"),
        F.when(status == "written", F.col("_built")).otherwise(F.lit(0)).cast("bigint").alias("facts"),
    )
    return _materialize(spark, report)


def load_quarter_archives(spark: SparkSession, archives: DataFrame, store_root: str) -> DataFrame:
    """Load stored fundamentals from landed zip archives (path, content).

    All complete archives of a quarter form one data set, which replaces the stored
    quarter; a filing that they list twice counts once.  Returns (path, quarter,
    status): 'written', 'incomplete' (a required file is missing, or the file name
    has no quarter) or 'failed' (unreadable).
    """
    found = materialize(spark, inspect_archives(archives), "archives")
    usable = found.where((F.col("state") == "complete") & F.col("quarter").isNotNull()).select("path", "quarter")
    contents = archives.join(usable, "path", "left_semi")

    built = _from_lines(lambda member: archive_lines(contents, [member]), usable.withColumnRenamed("path", "archive"))
    write_fundamentals(spark, built, store_root)
    status = F.when(F.col("state") == "failed", "failed").when(
        (F.col("state") == "complete") & F.col("quarter").isNotNull(), "written").otherwise("incomplete")
    return found.select("path", "quarter", status.alias("status"))


def _from_lines(lines_of: Callable[[str], DataFrame], quarters: DataFrame) -> DataFrame:
    """Fundamentals from the text lines of each member; ``quarters`` says which (archive, quarter) they belong to."""
    def rows(member: str, schema) -> DataFrame:
        names = [f.name for f in schema.fields if f.name != "source_quarter"]
        return member_table(lines_of(member), names).join(quarters.withColumnRenamed("quarter", "source_quarter"), "archive")

    filings = read_submissions(rows("sub.txt", SUBMISSION_SCHEMA)).distinct()
    return build_fundamentals(filings, read_numeric_facts(rows("num.txt", NUMERIC_FACT_SCHEMA)))


def load_quarter_folders(spark: SparkSession, landing: str, store_root: str) -> DataFrame:
    """Load stored fundamentals from folders of plain text files, named by quarter.

    All complete folders of a quarter form one data set; quarters already stored
    stay as they are.  Returns (folder, quarter, status): 'written', 'skipped'
    (its quarter was stored before), 'incomplete' (a required file is missing, or
    the name has no quarter) or 'failed' (its quarter could not be read, or gave no rows).
    """
    stored = stored_quarters(spark, store_root).withColumn("stored", F.lit(True))
    found = materialize(spark, quarter_folders(spark, landing).join(stored, "quarter", "left"), "folders")
    # One row for each folder since the data sets began.
    new = found.where("complete and stored is null").select("folder", "quarter").collect()
    if new:
        quarters = spark.createDataFrame(new, "archive string, quarter string")
        built = _from_lines(lambda member: folder_lines(spark, [r["folder"] for r in new], member), quarters)
        _write_quarters(spark, built, sorted({r["quarter"] for r in new}), store_root)
    now = stored_quarters(spark, store_root).withColumn("now", F.lit(True))
    status = F.when(~F.col("complete"), "incomplete").when(F.col("stored"), "skipped").when(F.col("now"), "written").otherwise("failed")
    return _materialize(spark, found.join(now, "quarter", "left").select("folder", "quarter", status.alias("status")))


def _write_quarters(spark: SparkSession, built: DataFrame, quarters: list[str], store_root: str) -> list[str]:
    """Store the given quarters and return those that could be built."""
    if not quarters:
        return []
    try:
        write_fundamentals(spark, built.where(F.col("quarter").isin(quarters)), store_root)
        return quarters
    except (PySparkException, Py4JJavaError) as error:
        if len(quarters) == 1:
            log.warning("quarter %s could not be built: %s", quarters[0], str(error)[:500])
            return []
    half = len(quarters) // 2
    return [q for part in (quarters[:half], quarters[half:]) for q in _write_quarters(spark, built, part, store_root)]


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a small report once so later reads do not re-run the job's plan."""
    path = scratch_folder(spark, "report")
    df.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def update_prices(spark: SparkSession, landed_root: str, store_root: str,
                  cutoff: dt.datetime, batch: str | None = None) -> DataFrame:
    """Bring stored tickers up to date with bars landed after ``cutoff``, as one batch.

    Late sessions and corrected deliveries change older rows too (adjusted
    closes, gap flags), so each stored ticker with a new bar is processed anew
    from all its landed bars.  The batch holds the rows that no other batch has in
    that form; running it again, also after more bars have landed, replaces it.
    Returns the stored prices after the update, one row per (ticker, date), equal
    to processing all landed bars of the stored tickers.
    """
    lt = Landed(spark, landed_root)
    name = batch or f"update-{cutoff:%Y-%m-%dT%H%M%S}"
    stored = read_prices(spark, store_root, written=True)
    bars = lt.raw_bars()
    changed = bars.where(F.col("landed_at") > F.lit(cutoff)).select("ticker").distinct().join(
        stored.select("ticker").distinct(), "ticker")
    rebuilt = process_prices(bars.join(changed, "ticker", "left_semi"), lt.splits())
    others = newest_prices(stored.where(F.col("batch") != name))
    staged = materialize(spark, rebuilt.select(*PRICE_COLUMNS).subtract(others), "price-update")
    if staged.limit(1).count() > 0:
        write_prices(spark, staged, store_root, name)
    return current_prices(spark, store_root)


def refresh_quarter(spark: SparkSession, landed_root: str, store_root: str,
                    quarter: str | None = None) -> DataFrame:
    """Rebuild one source quarter and replace only its stored unit.

    The build is staged to the shared checkpoint folder first; the stored
    quarter is replaced only after the build succeeded and is non-empty.
    Default quarter: the quarter of the newest filed date.
    """
    lt = Landed(spark, landed_root)
    subs = lt.submissions()
    if quarter is None:
        newest = subs.agg(F.max("filed").alias("f")).first()["f"]
        d = dt.date(newest // 10000, newest // 100 % 100, newest % 100)
        quarter = f"{d.year}q{(d.month - 1) // 3 + 1}"
    fund = build_fundamentals(
        subs.where(F.col("source_quarter") == quarter),
        lt.numeric_facts().where(F.col("source_quarter") == quarter),
    )
    staged_path = scratch_folder(spark, f"quarter-{quarter}")
    fund.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if staged.limit(1).count() == 0:
        raise ValueError(f"quarter {quarter} built no rows; stored rows left unchanged")
    write_fundamentals(spark, staged, store_root)
    return read_fundamentals(spark, store_root).where(F.col("quarter") == quarter)


def refresh_membership(spark: SparkSession, landed_root: str, store_root: str) -> DataFrame:
    """Rebuild the timeline from the newest stored page and replace the stored one.

    The new timeline is computed in full (a page without a change table
    fails here) before anything is replaced.
    """
    checkpoint_root(spark)
    lt = Landed(spark, landed_root)
    spells = membership_timeline(normalize_changes(extract_change_tables(newest_page(lt.pages()))))
    staged = materialize(spark, spells, "membership")
    write_membership(spark, staged, store_root)
    return read_membership(spark, store_root)
