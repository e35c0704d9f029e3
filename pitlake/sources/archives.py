"""Landed quarterly financial-statement data sets: folder listings and zip archives.

The listing functions work from a table (path, bytes, modified) such as a
``binaryFile`` scan without content or a cloud inventory, so deciding what to
load never opens the large files themselves.  The archive functions take a
``binaryFile`` scan with content and stream the members of each archive.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_ROOT = "landing/financial-statements"
# Member files a quarter needs before it can be loaded, in reporting order.
REQUIRED_FILES = ("sub.txt", "num.txt", "tag.txt")
# Days after the first day of a quarter's last month until its data set is published.
PUBLICATION_LAG_DAYS = 45


def landed_files(listing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """(quarter, file) for files directly inside YYYYqN folders under ``root``.

    Folders starting with '_' (staging) and the zip files beside the
    folders do not match.
    """
    pat = "^" + root.rstrip("/").replace(".", r"\.") + r"/([0-9]{4}q[1-4])/([^/]+)$"
    return listing.select(
        F.regexp_extract("path", pat, 1).alias("quarter"),
        F.regexp_extract("path", pat, 2).alias("file"),
    ).where(F.col("quarter") != "")


def quarter_completeness(listing: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Per landed quarter folder: which required files are missing, and whether none is."""
    files = landed_files(listing, root).groupBy("quarter").agg(F.collect_set("file").alias("files"))
    req = F.array(*[F.lit(x) for x in REQUIRED_FILES])
    missing = F.filter(req, lambda x: ~F.array_contains(F.col("files"), x))
    return files.select("quarter", (F.size(missing) == 0).alias("complete"), missing.alias("missing"))


def pending_quarters(listing: DataFrame, stored: DataFrame | Iterable[str] = (),
                     root: str = LANDING_ROOT) -> DataFrame:
    """Complete landed quarters not yet in the stored set."""
    comp = quarter_completeness(listing, root).where("complete").select("quarter")
    if isinstance(stored, DataFrame):
        return comp.join(stored.select("quarter"), "quarter", "left_anti")
    done = list(stored)
    return comp.where(~F.col("quarter").isin(done)) if done else comp


def _first_day(label: str) -> dt.date | None:
    """First day of the quarter named 'YYYYqN'; None for a malformed label."""
    if len(label) != 6 or label[4] != "q" or not label[:4].isdigit() or label[5] not in "1234":
        return None
    return dt.date(int(label[:4]), 3 * int(label[5]) - 2, 1)


def quarter_calendar(spark: SparkSession, listing: DataFrame, start: str = "2009q2", end: str = "2025q4",
                     today: dt.date | str = dt.date(2026, 1, 10), root: str = LANDING_ROOT) -> DataFrame:
    """Quarters from start to end whose data sets are due by ``today``, and whether each landed.

    A quarter is due once ``today`` reaches the first day of its last month
    plus the publication lag.
    """
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    s, e = _first_day(start), _first_day(end)
    if s is None or e is None or s > e:
        return spark.createDataFrame([], "quarter string, landed boolean")
    qs = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 3 months"))).alias("first_day")
    )
    due = F.date_add(F.add_months("first_day", 2), PUBLICATION_LAG_DAYS)
    cal = qs.where(F.lit(today) >= due).select(
        F.concat(F.year("first_day").cast("string"), F.lit("q"), F.quarter("first_day").cast("string")).alias("quarter")
    )
    comp = quarter_completeness(listing, root).select("quarter", "complete")
    return cal.join(comp, "quarter", "left").select(
        "quarter", F.coalesce("complete", F.lit(False)).alias("landed")
    )


# ---------------------------------------------------------------- archives

# Characters of a member read at a time, and so the size of a batch of lines.
CHARS_PER_BATCH = 8_000_000
LINES_SCHEMA = "archive string, member string, line_no bigint, header string, line string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError)


def _members(zf: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    return {i.filename.rsplit("/", 1)[-1]: i for i in zf.infolist()}


def _state(content: bytes) -> str:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            if zf.testzip() is not None:
                return "failed"
            return "complete" if set(REQUIRED_FILES) <= set(_members(zf)) else "incomplete"
    except UNREADABLE:
        return "failed"


def inspect_archives(archives: DataFrame) -> DataFrame:
    """(path, quarter, state) per archive.

    ``quarter`` is the YYYYqN that its file name starts with (else null).  The state
    is 'failed' if any member cannot be read in full, else 'incomplete' if a
    required file is missing, else 'complete'.
    """
    def states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "state": [_state(c) for c in pdf["content"]]})

    quarter = F.regexp_extract("path", r"(?:^|/)([0-9]{4}q[1-4])[^/]*$", 1)
    return archives.select("path", "content").mapInPandas(states, "path string, state string").select(
        "path", F.nullif(quarter, F.lit("")).alias("quarter"), "state")


def _blocks(text: io.TextIOBase) -> Iterator[list[str]]:
    """The lines of a text in lists of bounded size."""
    while lines := text.readlines(CHARS_PER_BATCH):
        yield [line.rstrip("\r\n") for line in lines]


def archive_lines(archives: DataFrame, members: Iterable[str] = REQUIRED_FILES) -> DataFrame:
    """Every line below the header of the given members, with that header and its line number.

    One task streams an archive in batches, so no unpacked member is held whole.
    The archives must be readable (see ``inspect_archives``).
    """
    members = tuple(members)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    found = _members(zf)
                    for name in members:
                        if name not in found:
                            continue
                        with zf.open(found[name]) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n")
                            header, start = text.readline().rstrip("\r\n"), 1
                            for block in _blocks(text):
                                yield pd.DataFrame({"archive": path, "member": name, "line_no": range(start, start + len(block)),
                                                    "header": header, "line": block})
                                start += len(block)

    return archives.select("path", "content").mapInPandas(lines, LINES_SCHEMA).where(F.col("line") != "")


def _cell(name: str) -> F.Column:
    """A line's cell under a header name: null if it is empty, or if the line or header lacks it."""
    at = F.array_position(F.split("header", "\t"), name).cast("int")
    return F.when(at > 0, F.nullif(F.try_element_at(F.split("line", "\t"), at), F.lit("")))


def member_table(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lines of one member as text columns, taken by header name whatever their order."""
    return lines.select("archive", *[_cell(c).alias(c) for c in columns])


def readable_archives(archives: DataFrame) -> DataFrame:
    """Archives whose every member can be read, but for those still under way, whose names start with ``_``."""
    landed = archives.where(~F.col("path").rlike(r"(^|/)_[^/]*$"))
    return landed.join(inspect_archives(landed).where("state != 'failed'"), "path", "left_semi")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """The rows of the sub, num and tag members of all readable archives.

    Returns (archive, member, line, cells); ``line`` counts the lines below the
    header from 1, and ``cells`` maps each header name to the row's text.  Missing
    cells are null, those beyond the header are cut.
    """
    names, values = F.split("header", "\t"), F.split("line", "\t")
    cells = F.map_from_entries(F.transform(
        F.array_distinct(names),
        lambda n: F.struct(n.alias("key"), F.nullif(F.try_element_at(values, F.array_position(names, n).cast("int")), F.lit("")))))
    rows = archive_lines(readable_archives(archives)).withColumn("cells", cells)
    return rows.select("archive", "member", F.col("line_no").alias("line"), "cells")


def member_headers(archives: DataFrame, members: Iterable[str] = REQUIRED_FILES) -> DataFrame:
    """(archive, member, header) of the given members, also of those without any line below."""
    members = tuple(members)

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    found = _members(zf)
                    own = [name for name in members if name in found]
                    lines = []
                    for name in own:
                        with zf.open(found[name]) as raw:
                            lines.append(io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n").readline().rstrip("\r\n"))
                yield pd.DataFrame({"archive": path, "member": own, "header": lines})

    return archives.select("path", "content").mapInPandas(headers, "archive string, member string, header string")


def archive_drift(archives: DataFrame, declared: dict[str, T.StructType]) -> DataFrame:
    """Layout of every member of the readable archives, and what a lenient load loses there.

    ``declared`` names the columns and types that a load takes from each member.  Counts lines
    with too few or too many cells, and cells with text that its column's type
    does not take.  ``layout_changed`` compares a header with that of the same
    member in the archive before it, by path.
    """
    usable = readable_archives(archives)
    cells = F.size(F.split("line", "\t")) - F.size(F.split("header", "\t"))
    bad = F.lit(0)
    for member, schema in declared.items():
        wrong = [F.when(_cell(f.name).isNotNull() & _cell(f.name).try_cast(f.dataType).isNull(), 1).otherwise(0)
                 for f in schema if f.dataType != T.StringType()]
        bad = F.when(F.col("member") == member, sum(wrong, F.lit(0))).otherwise(bad)
    counts = archive_lines(usable, declared).groupBy("archive", "member").agg(
        F.count("*").alias("lines"), F.count_if(cells < 0).alias("short_lines"), F.count_if(cells > 0).alias("long_lines"), F.sum(bad).alias("bad_cells"))
    names = F.split("header", "\t")
    missing = F.array().cast("array<string>")
    for member, schema in declared.items():
        missing = F.when(F.col("member") == member, F.array_except(F.array(*(F.lit(n) for n in schema.names)).cast("array<string>"), names)).otherwise(missing)
    before = F.lag("header").over(Window.partitionBy("member").orderBy("archive"))  # one row for each archive
    return member_headers(usable, declared).withColumn("_before", before).join(counts, ["archive", "member"], "left").select(
        "archive", "member", names.alias("header"), missing.alias("missing"),
        F.coalesce(F.col("header") != F.col("_before"), F.lit(False)).alias("layout_changed"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "short_lines", "long_lines", "bad_cells")))


# ---------------------------------------------------------------- folders


def quarter_folders(spark: SparkSession, landing: str) -> DataFrame:
    """(folder, quarter, complete) of the folders of text files below ``landing``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select(
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"), F.regexp_extract("path", "[^/]*$", 0).alias("file"))
    quarter = F.nullif(F.regexp_extract("folder", "/([0-9]{4}q[1-4])[^/]*$", 1), F.lit(""))
    required = F.array(*(F.lit(f) for f in REQUIRED_FILES))
    return files.groupBy("folder").agg(F.collect_set("file").alias("files")).select(
        "folder", quarter.alias("quarter"), (quarter.isNotNull() & (F.size(F.array_except(required, "files")) == 0)).alias("complete"))


def folder_lines(spark: SparkSession, folders: Iterable[str], member: str) -> DataFrame:
    """Lines of one member file of each folder with its header, like ``archive_lines``.

    Large files are split between tasks.  The header is the line that starts a
    file; a later line just like it is left out too.
    """
    text = spark.read.option("lineSep", "\n").text([f"{folder}/{member}" for folder in folders]).select(
        F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("archive"), F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", "^\ufeff|\r+$", "").alias("line"), F.monotonically_increasing_id().alias("row"))
    headers = text.where("start = 0").groupBy("archive").agg(F.min_by("line", "row").alias("header"))
    return text.join(headers, "archive").where("line != '' and line != header").select("archive", "header", "line")
