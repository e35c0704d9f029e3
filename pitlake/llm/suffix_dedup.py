"""Removing repeated byte strings, found by merging Burrows-Wheeler transforms.

The pieces of text that ``repeats`` brings together are dealt into shards.
Each shard gets the Burrows-Wheeler transform of its suffixes.  The transforms
are then merged by refining their interleaving: after round ``h`` the merged
order, kept only as "which shard comes next", is right for the first ``h``
symbols, and a round is one stable distribution of the preceding symbols.  No
suffix of the union is sorted again.  The round in which two neighbours part
gives their common prefix; neighbours still together when the prefix covers
``length`` bytes form a repeated interval.

A symbol is half of ``length``, read at every byte offset, so that two rounds
decide and every byte position still has its own suffix.  For the same
reason the shards' own transforms are sorted by two symbols, not to the end.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitlake.llm.repeats import BYTE_CODES, Unit, as_bytes, byte_tokens, covered, cut_documents, gram_hashes, repeated_windows, runs_of

ROUNDS = 2
SHARDS = 4


def stable_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in stable order of small non-negative integers."""
    bits = np.uint64(max(1, len(symbols)).bit_length())
    keys = (symbols.astype(np.uint64) << bits) | np.arange(len(symbols), dtype=np.uint64)
    keys.sort()
    return (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def shard_transform(nodes: np.ndarray, symbol: np.ndarray, before: np.ndarray, step: int, rounds: int):
    """Suffixes of one shard in order of their first ``rounds`` symbols, and the symbol before each (0: none).

    Suffixes that agree so far stay unordered: a merge of as many rounds only
    counts the symbols before them.
    """
    ends = nodes[symbol[nodes] == 0]
    order = nodes
    for _ in range(rounds):
        rest = order[before[order] > 0]
        order = np.concatenate((ends, rest[stable_order(before[rest])] - step))
    return order, before[order]


def merge_transforms(transforms: list[np.ndarray], ends: list[int], rounds: int):
    """Interleaving of the shards and the interval of each merged suffix after ``rounds`` symbols."""
    shard = np.repeat(np.arange(len(transforms), dtype=np.int8), [len(t) for t in transforms])
    interval = np.zeros(len(shard), np.int64)
    fixed = np.repeat(np.arange(len(transforms), dtype=np.int8), ends)
    for _ in range(rounds):
        before = np.empty(len(shard), np.int64)
        for k, t in enumerate(transforms):
            before[shard == k] = t
        rest = np.flatnonzero(before)
        rest = rest[stable_order(before[rest])]
        parts = np.ones(len(rest), bool)
        parts[1:] = (np.diff(before[rest]) != 0) | (np.diff(interval[rest]) != 0)
        shard = np.concatenate((fixed, shard[rest]))
        interval = np.concatenate((np.arange(len(fixed)), len(fixed) - 1 + np.cumsum(parts)))
    return shard, interval


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its ``length``-byte strings also start elsewhere in the pieces."""
    step = length // ROUNDS
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(len(text)) - np.repeat(bounds[:-1], sizes)
    left = np.repeat(sizes, sizes) - 1 - place
    whole = np.flatnonzero(left >= step)
    symbol = np.zeros(len(text), np.int64)
    grams = gram_hashes(BYTE_CODES[text], step)[whole]
    symbol[whole] = pd.factorize(grams)[0] + 1
    before = np.zeros(len(text), np.int64)
    follows = np.flatnonzero(place >= step)
    before[follows] = symbol[follows - step]
    cuts = bounds[np.unique(np.linspace(0, len(pieces), SHARDS + 1).astype(int))]
    shards = [shard_transform(np.arange(a, b), symbol, before, step, ROUNDS) for a, b in pairwise(cuts)]
    ends = [int((symbol[a:b] == 0).sum()) for a, b in pairwise(cuts)]
    shard, interval = merge_transforms([t for _, t in shards], ends, ROUNDS)
    repeated = np.bincount(interval)[interval] > 1
    flags = np.zeros(len(text), bool)
    for k, (order, _) in enumerate(shards):
        flags[order] = repeated[shard == k]
    return [flags[a : max(a, b - length)] for a, b in pairwise(bounds.tolist())]


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, length: int = 200, anchor: int = 32) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; texts count as UTF-8 bytes, a null
    text as empty, and matches never cross documents.  Strings are judged on
    the input, so all copies go, the first one included.  A repeated row, or
    another text with the same id, is one more occurrence.  Rows without a doc_id are returned uncut.  ``length`` must
    be even.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` with the
    remaining bytes in ``kept``.
    """
    if length % ROUNDS or not 0 < anchor <= length:
        raise ValueError(f"length must be a multiple of {ROUNDS} and no shorter than the anchor")
    unit = Unit(length, anchor, byte_tokens)
    docs = as_bytes(docs)
    repeated = repeated_windows(spark, docs, unit, lambda rows: repeated_starts([r[4] for r in rows], length), earlier=False)

    def cut(doc_id, data, runs):
        gone = covered(len(data), length, runs)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        return doc_id, len(data), int(gone.sum()), len(runs_of(gone)), hashlib.sha256(kept).hexdigest(), kept

    return cut_documents(docs, repeated, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
