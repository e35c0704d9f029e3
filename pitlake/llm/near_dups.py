"""Near-duplicate documents by SimHash, compared around the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.components import components
from pitlake.session import Workspace

# Cells with more different fingerprints are split by anchors of other bits.
CELL_LIMIT = 5000


def simhash(data: bytes, words: int) -> int:
    """64-bit SimHash of the word runs of a UTF-8 text, A-Z lower-cased; 0 without words.

    A bit is set if more than half of the runs have it in their XXH64 (seed 42).
    Fewer words than ``words`` count as one run.
    """
    found = data.lower().split()
    if not found:
        return 0
    text = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(words, len(found)) - 1 :].tolist()
    h = xxhash.xxh64_intdigest
    hashes = np.fromiter((h(text[a:b], 42) for a, b in zip(starts.tolist(), last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py() or b"", words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def code_moves(bits: int) -> np.ndarray:
    """For each syndrome of the Hamming code of this length, the changes that lead to anchors within distance two.

    The code is perfect: every word has exactly one codeword within distance
    one, its home anchor.  Two words that differ in one bit at most therefore
    share an anchor if each goes to all codewords within two.
    """
    moves = np.zeros((bits + 1, (bits + 1) // 2), np.uint64)
    for s in range(1, bits + 1):
        pairs = [(1 << (s - 1))] + [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, bits + 1) if i < i ^ s]
        moves[s] = pairs
    return moves


def anchor_cells(prints: np.ndarray, shifts: list[int], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors near each print in the bit ranges that start at ``shifts``: (index of the print, cell)."""
    moves, who, cells = code_moves(bits), [], []
    for k, shift in enumerate(shifts):
        word = (prints >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for i in range(bits):
            syndrome ^= ((word >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * (i + 1)
        near = word[:, None] ^ moves[syndrome]
        keep = np.ones(near.shape, bool)
        keep[syndrome == 0, 1:] = False  # a codeword has no other one within two
        who.append(np.nonzero(keep)[0])
        cells.append(near[keep].astype(np.int64) | (k << bits))
    return np.concatenate(who), np.concatenate(cells)


def _place(shifts: list[int], bits: int, within: bool):
    """Fingerprints to one row per anchor near them; ``within`` splits the cell that they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch["print"]).view(np.uint64)
            who, cells = anchor_cells(prints, shifts, bits)
            outer = np.asarray(batch["cell"])[who] if within else cells
            inner = cells if within else np.full(len(cells), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(outer), pa.array(inner), batch["print"].take(pa.array(who)), batch["node"].take(pa.array(who))],
                ["cell", "inner", "print", "node"])

    return run


def _link_group(prints: np.ndarray, nodes: np.ndarray, distance: int, out: list) -> None:
    """Links that connect all near prints of a cell: each print is linked when first reached."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            k = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[k]) <= distance
            if near.any():
                new = left[near]
                out.append((np.full(len(new), nodes[k]), nodes[new]))
                reached.extend(new.tolist())
                left = left[~near]


def _links(distance: int):
    """Rows ordered by cell to links between near fingerprints of one cell."""

    def flush(parts: list[pa.RecordBatch], last: bool):
        table = pa.Table.from_batches(parts)
        cell, inner, prints, nodes = (np.asarray(table[c].combine_chunks()) for c in ("cell", "inner", "print", "node"))
        prints, out = prints.view(np.uint64), []
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(cell) != 0) | (np.diff(inner) != 0))))
        keep = len(cell) if last else starts[-1]  # the last cell may go on
        sizes = np.diff(starts, append=len(cell))
        first = np.repeat(starts, sizes)
        small = np.repeat(sizes <= 4, sizes)
        for s in (1, 2, 3):
            i = np.flatnonzero((first[s:] == first[:-s]) & small[s:]) if len(first) > s else np.zeros(0, int)
            i = i[np.bitwise_count(prints[i] ^ prints[i + s]) <= distance]
            out.append((nodes[i], nodes[i + s]))
        for a, n in zip(starts[sizes > 4].tolist(), sizes[sizes > 4].tolist()):
            if a < keep:
                _link_group(prints[a : a + n], nodes[a : a + n], distance, out)
        return out, table.slice(keep).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            parts.append(batch)
            rows += batch.num_rows
            if rows > 200_000:
                out, parts = flush(parts, last=False)
                rows = sum(p.num_rows for p in parts)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b"])
        if rows:
            out, _ = flush(parts, last=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b"])

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    Documents are linked if the SimHashes of their ``words``-word runs differ in
    ``distance`` bits at most (0 to 3); a component holds all that links reach and
    is named by its smallest doc_id.  One half of two linked fingerprints differs
    in one bit at most.  The codewords of a Hamming code over 31 bits of each half
    are the anchors: covering radius one plus that one bit brings every such pair
    to a common anchor, and fingerprints are compared per anchor only.

    Equal fingerprints become one before that.  A crowded anchor is split by a
    second code over the bits of the other half.  Links form a tree per anchor,
    not all pairs.  Null and blank texts have fingerprint zero and are linked like
    any other.  Rows without a doc_id get no component.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors find fingerprints up to 3 bits apart")
    ws = Workspace(spark, "near-duplicates")
    prints = ws.write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                      .mapInArrow(_fingerprints(words), "doc_id long, print long"), "prints")
    nodes = ws.write(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    schema = "cell long, inner long, print long, node long"
    placed = ws.write(nodes.mapInArrow(_place([0, 32], 31, within=False), schema), "placed")
    crowded = placed.groupBy("cell").count().where(F.col("count") > CELL_LIMIT).select("cell")
    # The halves' cells are numbered apart: the cell's top bit says which half is still free to split by.
    split = placed.join(crowded, "cell").select("cell", "print", "node")
    low, high = F.shiftright("cell", 31) == 0, F.shiftright("cell", 31) == 1
    inner = (split.where(low).mapInArrow(_place([32, 48], 15, within=True), schema)
             .unionByName(split.where(high).mapInArrow(_place([0, 16], 15, within=True), schema)))
    cells = placed.join(crowded, "cell", "left_anti").unionByName(inner)
    links = (cells.repartition("cell", "inner").sortWithinPartitions("cell", "inner")
             .mapInArrow(_links(distance), "a long, b long"))
    found = components(spark, links).withColumnRenamed("node", "member")
    named = nodes.join(found, nodes["node"] == found["member"], "left").select(
        F.col("print").alias("same"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, prints["print"] == named["same"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
