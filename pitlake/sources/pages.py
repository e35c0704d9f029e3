"""Tables of stored index web pages.

HTML parsing is per-document Python work, so it runs inside ``mapInPandas``:
Spark spreads the pages over tasks and each task parses its own pages with
the standard-library parser.  Everything after the cell texts (header
mapping, date parsing, ticker cleaning, timelines) is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.dates import parse_event_date

CHANGE_TABLE_SCHEMA = "page_id bigint, seq int, headers array<string>, cells array<string>"
CONSTITUENT_SCHEMA = "page_id bigint, seq int, headers array<string>, cells array<string>"

# How many header cells are searched for the 'added' and 'removed' labels.
HEADER_CELLS_SEARCHED = 12

_SKIP = {"script", "style"}


class _Tables(HTMLParser):
    """Collects every table as rows of (tag, text, rowspan, colspan) cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self._stack: list[dict] = []
        self._cell: dict | None = None
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in _SKIP:
            self._skip += 1
        elif tag == "table":
            t = {"classes": (a.get("class") or "").split(), "rows": []}
            self.tables.append(t)
            self._stack.append(t)
        elif tag == "tr" and self._stack:
            self._stack[-1]["rows"].append([])
        elif tag in ("td", "th") and self._stack:
            rows = self._stack[-1]["rows"]
            if not rows:
                rows.append([])
            self._cell = {
                "tag": tag,
                "text": [],
                "rowspan": _span(a.get("rowspan")),
                "colspan": _span(a.get("colspan")),
            }
            rows[-1].append(self._cell)
        elif tag == "br" and self._cell is not None:
            self._cell["text"].append(" ")

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self._skip = max(0, self._skip - 1)
        elif tag == "table" and self._stack:
            self._stack.pop()
            self._cell = None
        elif tag in ("td", "th"):
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None and not self._skip:
            self._cell["text"].append(data)


def _span(v) -> int:
    try:
        return max(1, int(str(v).strip()))
    except (TypeError, ValueError):
        return 1


def _grid(rows: list[list[dict]]) -> list[list[dict | None]]:
    """Expand row and column spans so a spanning cell repeats in each position."""
    grid: list[list[dict | None]] = []
    pending: dict[tuple[int, int], dict] = {}
    for r, row in enumerate(rows):
        out: dict[int, dict] = {}
        for (pr, pc), cell in list(pending.items()):
            if pr == r:
                out[pc] = cell
                del pending[(pr, pc)]
        c = 0
        for cell in row:
            while c in out:
                c += 1
            for dc in range(cell["colspan"]):
                out[c + dc] = cell
                for dr in range(1, cell["rowspan"]):
                    pending[(r + dr, c + dc)] = cell
            c += cell["colspan"]
        width = max(out) + 1 if out else 0
        grid.append([out.get(i) for i in range(width)])
    return grid


def _text(cell: dict | None) -> str | None:
    if cell is None:
        return None
    return "".join(cell["text"]).strip()


def _split_header(grid: list[list[dict | None]]) -> tuple[list[list], list[list]]:
    n = 0
    while n < len(grid) and grid[n] and all(c is not None and c["tag"] == "th" for c in grid[n]):
        n += 1
    return grid[:n], grid[n:]


def _rows_of(table: dict) -> tuple[list[str], list[list[str | None]]]:
    grid = _grid([r for r in table["rows"] if r])
    head, body = _split_header(grid)
    width = max((len(r) for r in grid), default=0)
    headers = []
    for i in range(width):
        parts = [_text(r[i]) for r in head if i < len(r) and r[i] is not None]
        headers.append(" ".join(p for p in parts if p is not None))
    cells = [[_text(r[i]) if i < len(r) else None for i in range(width)] for r in body]
    return headers, cells


def is_change_table(table: dict) -> bool:
    """A wikitable whose first header cells mention both 'added' and 'removed'."""
    if "wikitable" not in table["classes"]:
        return False
    ths = [c for row in table["rows"] for c in row if c["tag"] == "th"][:HEADER_CELLS_SEARCHED]
    texts = ["".join(c["text"]).lower() for c in ths]
    return any("added" in t for t in texts) and any("removed" in t for t in texts)


def parse_tables(html: str) -> list[dict]:
    p = _Tables()
    p.feed(html or "")
    p.close()
    return p.tables


def change_table_rows(page_id: int, html: str) -> list[tuple]:
    """(page_id, seq, headers, cells) for the change table of one page; fails without one."""
    for t in parse_tables(html):
        if is_change_table(t):
            headers, body = _rows_of(t)
            return [(page_id, i + 1, headers, cells) for i, cells in enumerate(body)]
    raise ValueError(f"page {page_id} has no index change table")


def _change_rows_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for pid, html in zip(pdf["page_id"], pdf["html"]):
            out.extend(change_table_rows(int(pid), html))
        yield pd.DataFrame(out, columns=["page_id", "seq", "headers", "cells"])


def extract_change_tables(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's change table, spans expanded, cells as text."""
    return pages.select("page_id", "html").mapInPandas(_change_rows_batches, CHANGE_TABLE_SCHEMA)


def constituent_table_rows(page_id: int, html: str) -> list[tuple]:
    """Rows of the first wikitable that is not a change table and names a symbol column."""
    for t in parse_tables(html):
        if "wikitable" in t["classes"] and not is_change_table(t):
            headers, body = _rows_of(t)
            low = [h.lower() for h in headers]
            if any("symbol" in h or "ticker" in h for h in low):
                return [(page_id, i + 1, headers, cells) for i, cells in enumerate(body)]
    return []


def _constituent_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for pid, html in zip(pdf["page_id"], pdf["html"]):
            out.extend(constituent_table_rows(int(pid), html))
        yield pd.DataFrame(out, columns=["page_id", "seq", "headers", "cells"])


def extract_constituent_tables(pages: DataFrame) -> DataFrame:
    """Body rows of each page's constituent list table, as header and cell texts."""
    return pages.select("page_id", "html").mapInPandas(_constituent_batches, CONSTITUENT_SCHEMA)


def _header_name(h) -> F.Column:
    """Change-table column name of a header text; the first matching test wins."""
    k = F.regexp_replace(F.lower(h), " ", "_")
    added, removed = k.contains("added"), k.contains("removed")
    named = k.contains("security") | k.contains("name")
    return (
        F.when(k.contains("date"), F.lit("date"))
        .when(added & k.contains("ticker"), F.lit("ticker_added"))
        .when(added & named, F.lit("name_added"))
        .when(removed & k.contains("ticker"), F.lit("ticker_removed"))
        .when(removed & named, F.lit("name_removed"))
    )


def _clean_name(c: F.Column) -> F.Column:
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def normalize_changes(rows: DataFrame) -> DataFrame:
    """Map change-table headers to named columns, parse dates, clean tickers, drop undated rows."""
    from pitlake.functions.tickers import clean_ticker

    targets = ("date", "ticker_added", "name_added", "ticker_removed", "name_removed")
    with_names = rows.select("page_id", "seq", "cells", F.transform("headers", _header_name).alias("names"))
    positions = with_names.select(
        "page_id", "seq", "cells",
        *[F.array_position("names", F.lit(t)).cast("int").alias(f"_p_{t}") for t in targets],
    )
    named = positions.select(
        "page_id",
        "seq",
        *[
            F.when(F.col(f"_p_{t}") > 0, F.try_element_at("cells", F.col(f"_p_{t}"))).alias(t)
            for t in targets
        ],
    )
    return named.select(
        "page_id",
        "seq",
        parse_event_date("date").alias("date"),
        clean_ticker("ticker_added").alias("ticker_added"),
        _clean_name(F.col("name_added")).alias("name_added"),
        clean_ticker("ticker_removed").alias("ticker_removed"),
        _clean_name(F.col("name_removed")).alias("name_removed"),
    ).where(F.col("date").isNotNull())


def change_reasons(rows: DataFrame) -> DataFrame:
    """(page_id, seq, reason) of change-table rows: the first column headed 'reason', trimmed, blank as null."""
    at = F.array_position(F.transform("headers", lambda h: F.lower(h).contains("reason")), True)
    cell = F.when(at > 0, F.try_element_at("cells", at.cast("int")))
    return rows.select("page_id", "seq", _clean_name(cell).alias("reason"))


def newest_page(pages: DataFrame) -> DataFrame:
    """The stored page with the greatest fetched_at (ties: larger page_id)."""
    top = pages.select("page_id", "fetched_at").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc()
    ).limit(1)
    return pages.join(top.select("page_id"), "page_id", "left_semi")


def read_constituent_snapshots(pages: DataFrame) -> DataFrame:
    """Constituent list rows as (page_id, seq, ticker, name, date_added).

    Columns are free-form and picked by keyword: a symbol or ticker column,
    a security or name column, and a date column.
    """
    from pitlake.functions.tickers import clean_ticker

    rows = extract_constituent_tables(pages)
    low = F.transform("headers", lambda h: F.lower(h))

    def pick(pred) -> F.Column:
        idx = F.array_position(F.transform(low, lambda h: F.when(pred(h), F.lit(1)).otherwise(F.lit(0))), 1)
        return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))

    return rows.select(
        "page_id",
        "seq",
        clean_ticker(pick(lambda h: h.contains("symbol") | h.contains("ticker"))).alias("ticker"),
        _clean_name(pick(lambda h: h.contains("security") | h.contains("name"))).alias("name"),
        parse_event_date(pick(lambda h: h.contains("date"))).alias("date_added"),
    )
