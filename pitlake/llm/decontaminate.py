"""Finding benchmark items inside training documents, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.session import Workspace

SHINGLE = 5
# Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
# Shingle tables of the benchmark up to this many rows (some 50 MB) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not at every place (or loop step) that names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, so that punctuation added to a copy does not hide it.

    In scripts without spaces every character counts as a word.
    """
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """64-bit hash of every five (or ``length``) words in a row; none for fewer words."""
    return let(words, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(0), F.size(w) - length),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(length))))).otherwise(F.array().cast("array<long>")))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash: each bit that more than half of the hashes have."""
    bit = lambda b: F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, b) == 1)) * 2 > F.size(hashes)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda done, b: done.bitwiseOR(
        F.when(bit(b), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))))


def blocks(fingerprint: Column, radius: int) -> Column:
    """Bit blocks, one more than ``radius``: two fingerprints within it agree in at least one."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two bags of shingles; a shingle weighs as often as it occurs."""
    times = lambda bag, x: F.size(F.filter(bag, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def within(found: Column, start: Column, n_words: Column) -> Column:
    """The window at ``start``, moved to the document's edge if it would leave it, with its shingles."""
    inside = F.greatest(F.lit(0), F.least(start, F.size(found) + (SHINGLE - 1) - n_words))
    return F.struct(inside.alias("start"), n_words.alias("n_words"), F.slice(found, inside + 1, n_words - (SHINGLE - 1)).alias("shingles"))


def short_passages(ws: Workspace, docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Exact copies of items of fewer than five words, each taken as one shingle; nothing if there are no such items."""
    words = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
    items = words.where(F.size("words").between(1, SHINGLE - 1)).select(
        "item_id", F.size("words").alias("n_words"),
        F.coalesce(*(F.when(F.size("words") == n, F.get(shingles(F.col("words"), n), F.lit(0))) for n in range(1, SHINGLE))).alias("shingle"))
    items = ws.write(items.distinct(), "short_items")
    lengths = sorted(r[0] for r in items.select("n_words").distinct().collect())
    if not lengths:
        return None
    runs = let(words_of(F.col("text")), lambda w: F.array(*(
        F.struct(F.lit(n).alias("n_words"), shingles(w, n).alias("found")) for n in lengths)))
    return (
        docs.where("doc_id is not null").select("doc_id", F.explode(runs).alias("run"))
        .select("doc_id", "run.n_words", F.posexplode("run.found").alias("start", "shingle"))
        .join(F.broadcast(items) if items.count() <= BROADCAST_ROWS else items, ["n_words", "shingle"])
        .select("doc_id", "item_id", "start", "n_words", F.lit(1.0).alias("similarity"))
    )


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                       radius: int = 20) -> DataFrame:
    """Passages of documents that match a benchmark item: ``doc_id, item_id, start, n_words, similarity``.

    A window of as many words as the item, anywhere in a document (or all of a
    shorter document), matches if the
    weighted Jaccard similarity of their five-word shingles is ``threshold`` or
    more; the best (then first) window of each document and item is returned.

    Only windows that have a shingle of an item where the item has it can come
    near that threshold, so these are fingerprinted.  Their SimHashes and those of
    the items meet in ``radius + 1`` bit blocks, which miss no fingerprint within
    ``radius`` bits, and the exact similarity decides.  At the threshold two
    fingerprints differ in 10 bits on average, and hardly ever in over 20.

    An item of fewer than five words matches exact copies of all its words.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``.  Null
    texts and ids and items without words match nothing; repeated rows are
    reported once.
    """
    ws = Workspace(spark, "benchmark")
    items = benchmark.where("item_id is not null").select("item_id", shingles(words_of(F.col("text"))).alias("item_shingles"))
    items = ws.write(items.where(F.size("item_shingles") > 0).distinct()
                     .withColumn("n_words", F.size("item_shingles") + (SHINGLE - 1)), "items")
    places = ws.write(items.select("n_words", F.posexplode("item_shingles").alias("place", "shingle")).distinct(), "shingles")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    hashed = docs.where("doc_id is not null").select("doc_id", shingles(words_of(F.col("text"))).alias("found"))
    starts = (
        hashed.select("doc_id", F.posexplode("found").alias("at", "shingle"))
        .join(places, "shingle")
        .select("doc_id", "n_words", (F.col("at") - F.col("place")).alias("start"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    )
    starts = ws.write(starts, "starts")
    windows = (
        docs.select(F.col("doc_id"), "text").join(starts, "doc_id")
        .select("doc_id", F.explode(let(shingles(words_of(F.col("text"))), lambda found: F.transform(
            "windows", lambda w: within(found, w["start"], w["n_words"])))).alias("w"))
        .select("doc_id", "w.*")
    )
    # Equal windows, as in copies of a document, are compared once.
    windows = ws.write(windows, "windows")
    kinds = windows.groupBy("n_words", "shingles").agg(F.lit(1)).select("n_words", "shingles", simhash(F.col("shingles")).alias("print"))
    known = items.select("item_id", "n_words", "item_shingles", simhash(F.col("item_shingles")).alias("item_print"))
    pairs = (
        kinds.select("*", F.explode(blocks(F.col("print"), radius)).alias("in"))
        .join(known.select("*", F.explode(blocks(F.col("item_print"), radius)).alias("in")), ["n_words", "in"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("n_words", "shingles", "item_id", "item_shingles").distinct()
        .select("n_words", "shingles", "item_id", similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    found = windows.join(pairs, ["n_words", "shingles"]).select("doc_id", "item_id", "start", "n_words", "similarity")
    short = short_passages(ws, docs, benchmark)
    return (
        (found if short is None else found.unionByName(short))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.similarity")
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark item was found, with all their columns; rows without an id stay."""
    found = benchmark_passages(spark, docs, benchmark).select(F.col("doc_id").alias("found_in")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_in"], "left_anti")
