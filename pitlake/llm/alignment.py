"""Aligning the tokens that two tokenizers make of the same texts.

Both rows of tokens cover the same bytes.  Where a token of each ends at the same
byte, a group ends.  Most groups hold one token of each, so a whole stretch of
them shows as equal pieces of the two arrays of ends, at the current difference
of indexes.  Steps of doubling length find how far a stretch goes; only the
groups between stretches are walked token by token, and set the next difference.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from pitlake.session import Workspace

# Characters tokenized at once.
SLICE = 1 << 19
SEAM = re.compile(r"(?<=\w) (?=\w)")
# How byte-level tokenizers part words: contractions, letters, digits, marks, blanks.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{2000}")
# Documents whose links are looked up together.
BLOCK_BITS = 12


class ByteTokens:
    """Byte-level tokenizer from the content of a ``tokenizers`` JSON file; special tokens are plain text."""

    def __init__(self, content: str):
        self.plain = Tokenizer.from_str(content)
        self.plain.encode_special_tokens = True
        special = {t["id"] for t in json.loads(content)["added_tokens"]}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocabulary = self.plain.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if i in special else bytes(map(byte.__getitem__, token))
        ranks = {b: i for i, b in enumerate(self.bytes) if b and i not in special}
        self.sizes = np.array([len(b) for b in self.bytes])
        self.fast = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):  # too deep for the other one's patterns
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """SentencePiece tokenizer from the content of its model file."""

    def __init__(self, proto: bytes):
        self.reader = SentencePieceProcessor(model_proto=proto)
        name = self.reader.id_to_piece
        self.bytes = [bytes([int(name(i)[1:-1], 16)]) if self.reader.is_byte(i) else name(i).replace("▁", " ").encode()
                      for i in range(len(self.reader))]
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> list[int]:
        return self.reader.encode(text, num_threads=1)


def irregular(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups that are not one token of each: (first of a, after its last, first of b, after its last).

    ``a`` and ``b`` are the tokens' ends and rise to the same last value.
    """
    i = j = 0
    while True:
        step = 1
        while a[i : i + step] == b[j : j + step] and i + step <= len(a):
            i, j, step = i + step, j + step, step * 2
        while step > 1:
            step //= 2
            if i + step <= len(a) and a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i == len(a):
            return
        p, q = i, j
        while a[p] != b[q]:
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        yield i, p + 1, j, q + 1
        i, j = p + 1, q + 1


def written(a: np.ndarray, b: np.ndarray, first: tuple[np.ndarray, np.ndarray], signs: list[str]) -> str:
    """Groups as ``;a1,a2|b1``, given which tokens are the first of their side of a group."""
    starts = [np.flatnonzero(f) for f in first]
    group = [np.cumsum(f, dtype=np.int64) - 1 for f in first]
    # A token of A stands after all tokens of B in earlier groups, one of B after all of A up to its own group.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + starts[1][group[0]]] = a * 4 + first[0]
    order[np.arange(len(b)) + np.append(starts[0][1:], len(a))[group[1]]] = b * 4 + 2 + first[1]
    return "".join(map(signs.__getitem__, order.tolist()))


def align(text: str, ours: ByteTokens, theirs: PieceTokens, signs: list[str]) -> tuple | None:
    """(tokens of each, groups, their text, linked id pairs, times) of one text.

    None if the text is empty or the tokens' bytes are not those of the text after a space.
    """
    if not text:
        return None
    sizes, groups, parts, found, start = [0, 0], 0, [], [], 0
    while start < len(text):
        cut = SEAM.search(text, start + SLICE)
        part = text[start : cut.start() if cut else len(text)]
        start += len(part) + 1  # each tokenizer puts the space at the seam before the next word
        ids, data = (ours.encode(" " + part), theirs.encode(part)), (" " + part).encode()
        if any(b"".join(map(t.bytes.__getitem__, i)) != data for t, i in zip((ours, theirs), ids)):
            return None
        a, b = (np.array(i, np.int64) for i in ids)
        ends = np.cumsum(ours.sizes[a]), np.cumsum(theirs.sizes[b])
        first = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        for i, i2, j, j2 in irregular(ends[0].tolist(), ends[1].tolist()):
            first[0][i + 1 : i2] = 0
            first[1][j + 1 : j2] = 0
        sizes = [sizes[0] + len(a), sizes[1] + len(b)]
        groups += int(first[0].sum())
        parts.append(written(a, b, first, signs))
        # Between two neighbouring ends of either side lies the overlap of one token of each.
        either = np.union1d(*ends)
        linked = a[np.searchsorted(ends[0], either)] << 32 | b[np.searchsorted(ends[1], either)]
        found.append(np.unique(linked, return_counts=True))
    pairs, times = (np.concatenate(c) for c in zip(*found))
    if len(found) > 1:
        pairs, at = np.unique(pairs, return_inverse=True)
        times = np.bincount(at, times).astype(np.int64)
    return *sizes, groups, "".join(parts)[1:], pairs, times


@cache
def load(content: str, proto: bytes) -> tuple:
    """Both tokenizers, and how their ids are written in a group, built once in each Python worker."""
    ours, theirs = ByteTokens(content), PieceTokens(proto)
    ids = range(max(len(ours.bytes), len(theirs.bytes)))
    return ours, theirs, [f"{sign}{i}" for i in ids for sign in (",", ";", ",", "|")]


SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
NONE = 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays)))


def align_texts(spark: SparkSession, docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Tokens of every text by a byte-level tokenizer (A) and a SentencePiece one (B), aligned.

    Returns ``doc_id, n_a, n_b, n_groups, groups, pairs, times``.  ``groups`` reads
    like ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the different pairs of ids whose
    tokens overlap, A's in the upper half, and ``times`` how often each does.
    Null and empty texts, and those that a tokenizer does not keep byte for byte,
    have no tokens.  ``docs`` needs ``doc_id, text``; repeated rows are aligned alike.
    """
    with open(bytes_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load(*files.value)
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = align(text.as_py() or "", *loaded) or NONE
                rows.append((doc_id, *found))
                size += found[0]
                if size > 1_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *plain, groups, pairs, times = zip(*rows)
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in plain), pa.array(groups, pa.string()), _lists(pairs), _lists(times)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def count_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """Replaces ``pairs, times`` by ``n_links, n_best, count_sum``.

    A pair's count is how many links of all documents join its two ids.
    ``n_best`` are the document's links whose count no other pair with the same B
    id exceeds, and ``count_sum`` adds up the counts of its links.  Documents
    fetch counts a block at a time, so a pair that all documents have is sent
    once for each block, not for each document.
    """
    ws = Workspace(spark, "links")
    rows = ws.write(aligned.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "aligned")
    sums = (rows.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")))
    sums = ws.write(sums, "sums")
    counts = ws.write(sums.groupBy("pair").agg(F.sum("n").alias("count")), "counts")
    theirs = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = counts.groupBy(theirs.alias("b")).agg(F.max("count").alias("most"))
    # One row for each id of B, so the vocabulary bounds what is broadcast.
    counts = counts.join(F.broadcast(best), theirs == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    fetched = sums.select("block", "pair").join(counts, "pair")
    kept = [f for f in rows.schema if f.name not in ("pairs", "times", "block")]

    def look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        pairs, times = (docs[c].combine_chunks() for c in ("pairs", "times"))
        ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])
        n = np.asarray(times.flatten())
        sums = [n]
        if len(n):
            order = np.argsort(np.asarray(known["pair"]))
            at = order[np.searchsorted(np.asarray(known["pair"]), np.asarray(pairs.flatten()), sorter=order)]
            sums += [n * known["best"].to_numpy()[at], n * np.asarray(known["count"])[at]]
        sums = [np.concatenate(([0], np.cumsum(c)))[ends] for c in sums + [n] * (3 - len(sums))]
        return pa.table([docs[f.name] for f in kept] + [pa.array(np.diff(c), pa.int64()) for c in sums],
                        [f.name for f in kept] + ["n_links", "n_best", "count_sum"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_links long, n_best long, count_sum long"])
    return rows.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(look_up, schema)
