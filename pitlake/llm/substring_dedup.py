"""Removing word passages that an earlier document already has, by relative Lempel-Ziv parsing.

Each document is factored against the blocks of all documents with a smaller
id that share an anchor with it (see ``repeats``).  At each position the parser
looks up the next ``length`` words in the index of all blocks and extends the
factor from the first block that has them as far as both texts agree.  Such a
factor is a duplicate span; shorter ones are passed over word by word.  The next factor starts
inside the last ``length - 1`` words of the one before, so that passages which
cross a factor boundary are checked as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pitlake.llm.repeats import Unit, as_bytes, covered, cut_documents, repeated_windows, word_tokens


def earlier_factors(rows: list[tuple], length: int) -> list[np.ndarray]:
    """For each block, which ``length``-word windows lie in factors of blocks from earlier documents.

    Rows are ``(anchor, content, copies, doc_id, bytes)`` ordered by anchor and
    doc_id; the index of reference blocks starts anew with every anchor.
    """
    flags, anchor, index, blocks, sources = [], None, {}, [], []
    for row in rows:
        if row[0] != anchor:
            anchor, index, blocks, sources = row[0], {}, [], []
        words, doc_id = row[4].split(), row[3]
        n = len(words) - length + 1
        keys = [hash(tuple(words[i : i + length])) for i in range(n)]
        found = np.zeros(n, bool)
        i = 0
        while i < n:
            hit = index.get(keys[i])
            if hit is None or sources[hit[0]] >= doc_id:
                i += 1
                continue
            block, at = blocks[hit[0]], hit[1]
            size = 0
            while i + size < len(words) and at + size < len(block) and words[i + size] == block[at + size]:
                size += 1
            if size >= length:
                found[i : i + size - length + 1] = True
            i += max(1, size - length + 1)
        for i, key in enumerate(keys):
            index.setdefault(key, (len(blocks), i))
        blocks.append(words)
        sources.append(doc_id)
        flags.append(found)
    return flags


def remove_earlier_passages(spark: SparkSession, docs: DataFrame, length: int = 50, anchor: int = 8) -> DataFrame:
    """Remove every word in a ``length``-word window that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``.  Words are the runs without ASCII
    white space, compared as they are; a null text has none.  Windows are judged
    on the input.  Rows that share an id don't remove each other's words.
    Rows without a doc_id are returned uncut.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept`` with the remaining
    words, joined by one space, in ``kept``.
    """
    unit = Unit(length, anchor, word_tokens)
    docs = as_bytes(docs)
    repeated = repeated_windows(spark, docs, unit, lambda rows: earlier_factors(rows, length), earlier=True)

    def cut(doc_id, data, runs):
        words = data.split()
        gone = covered(len(words), length, runs)
        kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
        return doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept

    return cut_documents(docs, repeated, cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary")
