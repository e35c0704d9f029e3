"""Finding repeated windows of tokens over a whole corpus, exactly, without sorting all of it.

A window is a run of ``width`` tokens (bytes or words) of one document.  Every
window names one of its ``gram``-token substrings as its anchor: the one whose
hash is smallest, the leftmost on a tie.  Equal windows therefore have equal
anchors at the same place, and consecutive windows mostly share one.  A *piece*
is a longest run of windows of one document with the same anchor occurrence,
about ``(width - gram) / 2`` windows.  Work then goes by piece, not by token:

1. pieces whose anchor occurs once in the corpus hold no repeat and are left out;
2. equal pieces are counted by hash, which settles all their windows at once;
3. different pieces with one anchor are compared token by token by the caller's
   ``compare`` function, a few megabytes of text at a time.  Groups of more than
   ``GROUP_LIMIT`` different pieces are split into their single windows, which
   are counted by hash with a partial aggregate before the shuffle.

Nothing is sampled or capped, and no step holds more than one group below the
limit or one document in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.session import Workspace

# Positions handled at once; also the span of positions packed beside a hash.
CHUNK = 1 << 16
POSITION_BITS = np.uint64(17)
# Groups of more different pieces than this are split into single windows.
GROUP_LIMIT = 4000
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` codes, built from runs of doubling length."""
    total, done, run, span, power = None, 0, codes, 1, BASE
    with np.errstate(over="ignore"):
        while True:
            if length & span:
                if total is None:
                    total = run
                else:
                    n = len(codes) - done - span + 1
                    total = total[:n] * power + run[done : done + n]
                done += span
            if done == length:
                return mix(total[: max(0, len(codes) - length + 1)])
            run = run[:-span] * power + run[span:] if len(run) > span else run[:0]
            span, power = span * 2, power * power


def anchors(codes: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window start, the position of the window's anchor and the leading bits of its hash."""
    picked, hashes = [], []
    for at in range(0, len(codes) - width + 1, CHUNK):
        part = codes[at : at + CHUNK + width - 1]
        keys = gram_hashes(part, gram) >> POSITION_BITS << POSITION_BITS
        keys |= np.arange(len(keys), dtype=np.uint64)
        reach, span = width - gram + 1, 1
        while span * 2 <= reach:
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        if reach > span:
            keys = np.minimum(keys[: len(keys) - (reach - span)], keys[reach - span :])
        picked.append((keys & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64) + at)
        hashes.append((keys >> POSITION_BITS).view(np.int64))
    return (np.concatenate(picked), np.concatenate(hashes)) if picked else (np.zeros(0, np.int64),) * 2


@dataclass(frozen=True)
class Unit:
    """How text becomes tokens, and how wide windows and anchors are."""

    width: int
    gram: int
    # UTF-8 bytes -> (codes, first byte of each token, end byte of each token)
    tokens: Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def byte_tokens(data: bytes):
    at = np.arange(len(data))
    return BYTE_CODES[np.frombuffer(data, np.uint8)], at, at + 1


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_tokens(data: bytes):
    """Words are the longest runs without space, tab, line feed, VT, FF or CR."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[raw], [True]))))
    first, end = edges[::2], edges[1::2]
    if len(_powers[0]) <= len(raw):
        with np.errstate(over="ignore"):
            size = 2 * len(raw) + 2
            for k, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps)
    with np.errstate(over="ignore"):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[raw] * _powers[0][: len(raw)])))
        codes = mix((sums[end] - sums[first]) * _powers[1][first])
    return codes, first, end


def _pieces(unit: Unit):
    """Batches of documents to one row per piece: its place, anchor hash and content hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                if doc_id is None or text.as_py() is None:
                    continue
                codes = unit.tokens(text.as_py())[0]
                if len(codes) < unit.width:
                    continue
                at, hashes = anchors(codes, unit.width, unit.gram)
                starts = np.flatnonzero(np.diff(at, prepend=-1))
                counts = np.diff(starts, append=len(at))
                view = memoryview(np.ascontiguousarray(codes)).cast("B")
                spans = zip((starts * 8).tolist(), ((starts + counts + unit.width - 1) * 8).tolist())
                content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64, len(starts))
                out.append((hashes[starts], content.view(np.int64), np.full(len(starts), doc_id, np.int64),
                            np.full(len(starts), key, np.int64), starts.astype(np.int32), counts.astype(np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["anchor", "content", "doc_id", "text_key", "start", "n"])

    return run


def _cut(unit: Unit):
    """Documents with their wanted pieces to one row per piece with its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"].flatten()
            start, n = (np.asarray(wanted.field(c)) for c in ("start", "n"))
            kept = [wanted.field(c) for c in CUT_NAMES[:-1]]
            pieces, size, done, at = [], 0, 0, 0
            for text, count in zip(batch["text"], batch["wanted"].value_lengths().to_pylist()):
                data, own = text.as_py(), slice(at, at + count)
                _, first, end = unit.tokens(data)
                last = start[own] + n[own] + (unit.width - 2)
                pieces += [data[a:b] for a, b in zip(first[start[own]].tolist(), end[last].tolist())]
                at += count
                size += len(data) + 100 * count
                if size > 2_000_000 or at == len(start):
                    yield pa.RecordBatch.from_arrays([*(c.slice(done, at - done) for c in kept), pa.array(pieces, pa.binary())], CUT_NAMES)
                    pieces, size, done = [], 0, at

    return run


CUT_NAMES = ["anchor", "content", "copies", "doc_id", "variants", "piece"]
CUT_SCHEMA = "anchor long, content long, copies long, doc_id long, variants long, piece binary"
RUNS_SCHEMA = "anchor long, content long, runs array<struct<at:int,n:int>>"


def runs_of(flags: np.ndarray) -> list[dict]:
    """Runs of true flags as (first position, length)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    return [{"at": a, "n": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _grouped(compare: Callable, limit: int = 1_500_000):
    """Hands whole anchor groups of up to about ``limit`` bytes at once to ``compare``."""

    def flush(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = [(r[0], r[1], runs_of(f)) for r, f in zip(rows, compare(rows)) if f.any()]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2] for x in found], pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())])))],
                ["anchor", "content", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "copies", "doc_id", "piece"))):
                if size > limit and row[0] != rows[-1][0]:
                    yield from flush(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield from flush(rows)

    return run


def _windows(unit: Unit):
    """Pieces to one row per window with the window's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                found = [gram_hashes(unit.tokens(p.as_py())[0], unit.width) for p in part["piece"]]
                sizes = np.array([len(x) for x in found])
                owner = np.repeat(np.arange(len(found)), sizes)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kept = [part[c].take(pa.array(owner)) for c in ("anchor", "content", "copies", "doc_id")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(at.astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))],
                    ["anchor", "content", "copies", "doc_id", "at", "window"])

    return run


def as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's UTF-8 bytes and their hash, which tells texts apart that share an id."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return docs.withColumn("text_key", F.xxhash64("text"))


def repeated_windows(spark: SparkSession, docs: DataFrame, unit: Unit, compare: Callable, earlier: bool) -> DataFrame:
    """(doc_id, text_key, runs): the repeated windows of each document that has any.

    ``docs`` comes from ``as_bytes``.  A window counts as repeated
    if it also starts anywhere else or, with ``earlier``, in a document with a
    smaller ``doc_id``.  ``compare`` gets a list of ``(anchor, content, copies,
    doc_id, bytes)``, ordered by anchor and doc_id, and returns for each an
    array that flags its repeated windows.  ``runs`` holds the first
    window and the length of each run of repeated windows.
    """
    ws = Workspace(spark, "repeats")
    places = ws.write(docs.mapInArrow(_pieces(unit), "anchor long, content long, doc_id long, text_key long, start int, n int"), "places")
    # Written first, so that the join can split the rows of a very common anchor.
    shared = ws.write(places.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    places = ws.write(places.join(shared, "anchor", "left_semi"), "shared")
    ws.drop("places", "anchors")
    kinds = ws.write(
        places.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "n")).alias("first")), "kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("copies").alias("fewest"))
    several = several.where("variants > 1" if earlier else "variants > 1 and fewest = 1").drop("fewest")
    wanted = (
        kinds.join(several, "anchor")
        .select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"),
                F.struct("anchor", "content", "copies", "first.doc_id", "variants", "first.start", "first.n").alias("w"))
        .groupBy("doc_id", "text_key").agg(F.collect_list("w").alias("wanted"))
    )
    cut = ws.write(docs.join(wanted, ["doc_id", "text_key"]).select("text", "wanted").mapInArrow(_cut(unit), CUT_SCHEMA), "cut")
    within = (
        cut.where(F.col("variants") <= GROUP_LIMIT).drop("variants")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "content")
        .mapInArrow(_grouped(compare), RUNS_SCHEMA)
    )
    single = cut.where(F.col("variants") > GROUP_LIMIT).mapInArrow(
        _windows(unit), "anchor long, content long, copies long, doc_id long, at int, window long")
    counted = single.groupBy("anchor", "window").agg(F.sum("copies").alias("all_copies"), F.min("doc_id").alias("first_doc"))
    by_window = (
        single.join(counted, ["anchor", "window"])
        .where("first_doc < doc_id" if earlier else "all_copies > 1")
        .groupBy("anchor", "content").agg(F.collect_list(F.struct("at", F.lit(1).alias("n"))).alias("runs"))
    )
    found = kinds.join(within.unionByName(by_window), ["anchor", "content"], "left")
    found = ws.write(
        found.select("anchor", "content", "copies", F.col("first.doc_id").alias("first_doc"), "runs")
        .where("runs is not null or copies > 1"), "found")
    ws.drop("kinds", "cut")
    settled = F.col("doc_id") > F.col("first_doc") if earlier else F.col("copies") > 1
    everything = F.array(F.struct(F.lit(0).alias("at"), F.col("n")))
    return (
        places.join(found, ["anchor", "content"])
        .select("doc_id", "text_key", "start", F.when(settled, everything).otherwise(F.col("runs")).alias("runs"))
        .where("runs is not null")
        .select("doc_id", "text_key", F.transform("runs", lambda r: F.struct((F.col("start") + r["at"]).alias("at"), r["n"].alias("n"))).alias("runs"))
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )


def covered(n_tokens: int, width: int, runs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Flags the tokens that lie in any of the runs (first window, length) of repeated windows."""
    at, n = runs
    opened = np.bincount(at, minlength=n_tokens + 1)
    closed = np.bincount(at + n + (width - 1), minlength=n_tokens + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def cut_documents(docs: DataFrame, repeated: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Apply ``cut(doc_id, bytes, runs) -> row`` to every document, with or without repeats."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"].flatten()
            at, n = (np.asarray(runs.field(c)) for c in ("at", "n"))
            ends = np.cumsum(batch["runs"].value_lengths().fill_null(0)).tolist()
            rows = [cut(d, t.as_py() or b"", (at[a:b], n[a:b]))
                    for d, t, a, b in zip(batch["doc_id"].to_pylist(), batch["text"], [0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if any(x is not None for x in c) else pa.array(c, pa.int64())
                                              for c in map(list, zip(*rows))], names) if rows else batch.slice(0, 0)

    return docs.join(repeated, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(run, schema)
