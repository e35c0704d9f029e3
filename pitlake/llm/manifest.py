"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a
last tree.  Only every second level is written.  A proof needs the levels
between too: they are computed again from the written nodes below, a subtree of
``FANOUT ** LEVELS`` nodes at a time, and go as soon as its proofs are done.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.session import Workspace

# Children of a node, and levels from one written level to the next.
FANOUT, LEVELS = 16, 2
STEPS = "array<struct<before:string,after:string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values, each with its UTF-8 length, so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parents(digests: list[str]) -> list[str]:
    """Hashes of the runs of up to ``FANOUT`` digests in a row."""
    return [sha256("".join(digests[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(digests), FANOUT)]


def subtree(digests: list[str], levels: int) -> list[list[str]]:
    """The given nodes and all levels above them up to ``levels``."""
    found = [digests]
    for _ in range(levels):
        found.append(parents(found[-1]))
    return found


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """Digests before and after a node and each of its ancestors in their runs, from below."""
    steps = []
    for level in tree[:-1]:
        first = at - at % FANOUT
        steps.append(("".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])))
        at //= FANOUT
    return steps


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def numbered(ws: Workspace, rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the position of each row in its ``tree``, and the tree's ``size``.

    Rows are sorted by range, and places follow from the number of rows in the
    ranges before, so a tree may spread over any number of tasks.
    """
    # Equal rows are told apart by where they were read, so that a range can end between them.
    rows = ws.write(rows, "rows").withColumn("read_at", F.monotonically_increasing_id())
    rows = rows.repartitionByRange("tree", *order, "read_at").sortWithinPartitions("tree", *order, "read_at")
    rows = ws.write(rows.drop("read_at").withColumn("row", F.monotonically_increasing_id()), "sorted")
    ws.drop("rows")
    part, tree = F.shiftright("row", 33), Window.partitionBy("tree")
    counts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    counts = counts.select(F.col("tree").alias("of"), "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (rows.join(counts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .withColumn("place", F.col("row") + F.col("shift")).drop("of", "part", "row", "shift"))


def depth(size: Column) -> Column:
    """Levels above the leaves until one node remains."""
    return F.when(size <= 1, 0).otherwise(F.length(F.hex(size - 1)))  # FANOUT is 16: one hex digit a level


def _by_subtree(nodes: DataFrame, compute: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``compute`` to the rows of every subtree, ordered by place."""
    arrow = nodes.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        made = (new for _, own in groupby(rows, lambda row: (row["tree"], row["block"])) for new in compute(own))
        for part in batched(made, 500):
            yield pa.RecordBatch.from_pylist(list(part), arrow)

    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(run, schema)


def _top(rows: Iterator[dict]) -> Iterator[dict]:
    """The node above a whole subtree."""
    nodes = list(rows)
    digest = subtree([n["digest"] for n in nodes], nodes[0]["levels"])[-1][0]
    yield {"tree": nodes[0]["tree"], "place": nodes[0]["block"], "depth": nodes[0]["depth"], "digest": digest}


def _proofs(rows: Iterator[dict]) -> Iterator[dict]:
    """Each node of a subtree with its siblings up to the root; the first row brings those above the subtree."""
    above, *nodes = rows
    tree = subtree([n["digest"] for n in nodes], nodes[0]["levels"])
    for at, node in enumerate(nodes):
        steps = [{"before": b, "after": a} for b, a in siblings(tree, at)]
        yield {**node, "top": above["top"], "steps": steps + above["steps"]}


@dataclass(frozen=True)
class Trees:
    """The written levels of all trees, leaves first.

    Each has ``tree, place, depth, digest``; the leaves keep their other columns.
    A tree has no nodes in the levels above its root.
    """

    levels: list[DataFrame]

    def topped(self, k: int) -> DataFrame:
        """Roots that lie at or right below written level ``k``."""
        return self.levels[k].where(F.col("depth") <= k * LEVELS)

    def roots(self) -> DataFrame:
        """``tree, digest`` of every root."""
        found = [self.topped(k).select("tree", "digest") for k in range(len(self.levels))]
        for more in found[1:]:
            found[0] = found[0].unionByName(more)
        return found[0]


def _blocks(level: DataFrame, k: int) -> DataFrame:
    """Nodes of written level ``k`` with their subtree and the levels from them to its top."""
    left = F.least(F.lit(LEVELS), F.greatest(F.lit(0), F.col("depth") - k * LEVELS))
    return level.withColumn("block", F.floor(F.col("place") / FANOUT**LEVELS)).withColumn("levels", left)


def grow(spark: SparkSession, leaves: DataFrame, order: list[str]) -> Trees:
    """Build a tree for each value of ``tree`` from its leaves' ``digest``, in the order of the given columns.

    While several nodes remain, every ``FANOUT`` in a row (the last ones may be
    fewer) become the hash of their joined digests.  Null is a tree of its own,
    a lone leaf is its own root, and an empty table has no trees.
    """
    ws = Workspace(spark, "manifest")
    rows = numbered(ws, leaves, order)
    levels = [ws.write(rows.withColumn("depth", depth(F.col("size"))).drop("size"), "level-0")]
    ws.drop("sorted")
    deepest = levels[0].agg(F.max("depth")).first()[0] or 0
    for k in range(-(-deepest // LEVELS)):
        below = _blocks(levels[k].select("tree", "place", "depth", "digest"), k).where("levels > 0")
        levels.append(ws.write(_by_subtree(below, _top, "tree string, place long, depth int, digest string"), f"level-{k + 1}"))
    return Trees(levels)


def proofs(trees: Trees, above: DataFrame | None = None) -> DataFrame:
    """All leaves with ``steps``, the siblings on the way to the root, and ``top``, the root of their tree.

    A step holds the joined digests ``before`` and ``after`` the node in its run.
    ``above`` (``tree, top, steps``) continues each tree's steps beyond its root.
    """
    if above is None:
        above = trees.roots().select("tree", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    above = above.select(F.col("tree").alias("of"), "top", "steps")
    found = None
    for k in reversed(range(len(trees.levels))):
        heads = trees.topped(k).join(above, F.col("tree").eqNullSafe(F.col("of"))).select("tree", F.col("place").alias("block"), "top", "steps")
        if found is not None:
            heads = heads.unionByName(found.select("tree", F.col("place").alias("block"), "top", "steps"))
        nodes = _blocks(trees.levels[k], k)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in trees.levels[k].schema) + f", top string, steps {STEPS}"
        # A null place comes first in its subtree.
        found = _by_subtree(nodes.unionByName(heads, allowMissingColumns=True), _proofs, schema)
    return found


def dataset_proofs(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """Proofs of all leaves against one root over all trees: adds ``top, steps, root``.

    The roots of the trees, ordered by the UTF-8 bytes of their names, null
    first, are the leaves of the last tree.
    """
    trees = grow(spark, leaves, order)
    last = grow(spark, trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    above = proofs(last).select(F.col("name").alias("tree"), F.col("digest").alias("top"), "steps")
    root = last.roots().first()
    return proofs(trees, above).withColumn("root", F.lit(root and root["digest"]))
