"""Removing repeated passages of lines, found through overlapping three-line windows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.session import Workspace

WINDOW = 3


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window: its document and text, first and last line, and 128-bit hash."""
    for batch in batches:
        out = []
        for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            lines = [(i, x) for i, line in enumerate(text.as_py().split("\n")) if (x := line.strip())]
            for k in range(len(lines) - WINDOW + 1):
                part = lines[k : k + WINDOW]
                h = xxhash.xxh3_128_digest("\n".join([x for _, x in part]).encode("utf-8", "replace"))
                out.append((doc_id, key, part[0][0], part[-1][0], h))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["doc_id", "text_key", "line", "last", "window"])


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the lines of their spans; overlapping spans count once."""
    out = []
    for text, gone in zip(texts, spans):
        if gone.as_py() and text.as_py() is not None:
            covered = {i for s in gone.as_py() for i in range(s["line"], s["last"] + 1)}
            out.append("\n".join([x for i, x in enumerate(text.as_py().split("\n")) if i not in covered]))
        else:
            out.append(text.as_py())
    return pa.array(out, pa.string())


def remove_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove later occurrences of every three consecutive lines that repeat anywhere.

    Lines end at a line feed and are compared without surrounding white space;
    blank lines belong to no window.  Every three lines in a row form a window,
    so windows overlap and cover a repeated passage of any length.  The
    occurrence with the smallest doc_id, then line, stays; the lines of all later
    ones are removed, their positions merged.  Windows are judged on the input.

    ``docs`` needs ``doc_id`` and ``text``; all its columns are returned, with
    ``text`` cut.  Texts of fewer than three lines, null texts and rows without
    an id stay as they are.  A document that loses every line keeps an empty
    text.  Repeated rows keep the same lines as each other; different texts with one
    id are told apart by a hash.
    """
    ws = Workspace(spark, "lines")
    windows = ws.write(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").where("doc_id is not null and text is not null")
        .mapInArrow(_windows, "doc_id long, text_key long, line int, last int, window binary"), "windows")
    repeated = windows.groupBy("window").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "line")).alias("first")).where("copies > 1")
    later = (
        windows.join(repeated, "window").where(F.struct("doc_id", "text_key", "line") > F.col("first"))
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("line", "last")).alias("spans"))
    )
    cut = F.arrow_udf(_without, "string")(F.col("docs.text"), F.col("later.spans"))
    same = (F.col("docs.doc_id") == F.col("later.doc_id")) & (F.xxhash64("docs.text") == F.col("later.text_key"))
    joined = docs.alias("docs").join(later.alias("later"), same, "left")
    return joined.select(*(cut.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
