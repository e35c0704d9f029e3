"""Mixing sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.session import materialize

# Key ranges per source; the documents of one are put in order by one task.
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Words to take from each source, given ``source, source_size``.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times all words by weight.  No target exceeds ``repeats`` times its
    source; the excess goes to the others by weight.  In order of the level at
    which sources fill up, running sums give the common level directly: the
    first source that stays below its own limit sets it.  The windows without a
    key hold one row per source.
    """
    if not 0 <= share <= repeats:
        raise ValueError("the shared words must fit into the allowed repeats")
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    ranked = ranked.withColumn("full_at", F.col("source_size") * repeats / F.col("weight"))
    everyone = Window.partitionBy(F.lit(0))
    by_level = everyone.orderBy("full_at", F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    ranked = ranked.withColumn(
        "level",
        (share * F.sum("source_size").over(everyone)
         - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after))
    ranked = ranked.withColumn("place", F.row_number().over(by_level))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everyone)["level"]
    target = F.least(F.col("source_size") * repeats, F.coalesce(level, F.col("full_at")) * F.col("weight"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def source_cuts(ranges: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Where the mix cuts each source, from the words in its key ranges (``source, range, range_size``).

    Returns one row per source: ``source, source_size, target``, how often it is
    taken ``whole``, and ``cut``: the range that the rest ends in, with the words
    left for it.  A source without words has no cut.
    """
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, repeats)
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
                             (budget - whole * F.col("source_size")).alias("rest"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    left = F.col("rest") - F.col("offset")
    reached = F.when(F.col("range_size") > left, F.struct("range", left.alias("left")))
    return ranges.join(targets, ranges["source"].eqNullSafe(targets["of"])).groupBy(
        "source", "source_size", "target", "whole").agg(F.min(reached).alias("cut"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    Every document gets a key from the hash of its id, its text and ``seed`` and
    stands in key order within its source.  A source with a target beyond its size
    is taken whole as often as it fits; the rest is cut from the ordered words at
    the exact budget, so the last document may be taken in part.  Running sums over
    the totals of key ranges tell which range each source is cut in.  Only
    documents of those ranges are shuffled and sorted; all others are taken or left
    where they are read.  The result depends on ids, texts and sources alone.

    ``docs`` needs ``doc_id, text, source``.  Null sources form one source; a
    null or blank text has size 0 and is taken 0 times.  Equal keys, as of
    repeated rows, are ordered by id and size.  Returns every row with all its
    columns and ``size, source_size, target, taken``, which replace columns of
    the same names.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    rows = rows.withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES - 1).bit_length()))
    size = word_count(F.col("doc.text"))
    ranges = rows.groupBy(F.col("doc.source").alias("source"), "range").agg(F.sum(size).alias("range_size"))
    # One row per source, written so that its size is known before the join.
    cuts = materialize(docs.sparkSession, source_cuts(ranges, weights, share, repeats), "mix-cuts")
    placed = rows.join(cuts, F.col("doc.source").eqNullSafe(cuts["source"]))
    at_cut = F.col("range").eqNullSafe(F.col("cut.range"))
    within = F.coalesce(F.col("range") < F.col("cut.range"), F.lit(False)).cast("long")
    decided = placed.where(~at_cut).withColumn("size", size).withColumn("part", F.col("size") * within)
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("cut.left") - so_far + F.col("size")
    cut = placed.where(at_cut).withColumn("size", size).withColumn("part", F.least(F.col("size"), F.greatest(F.lit(0), left)))
    taken = F.col("whole") * F.col("size") + F.col("part")
    found = ("size", "source_size", "target", "taken")
    return decided.unionByName(cut).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in found), *found[:3], taken.alias("taken"))
