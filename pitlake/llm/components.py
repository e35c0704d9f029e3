"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.session import Workspace


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Link every node's neighbours (those below it, or those above it) to its least neighbour."""
    both = links if small else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # "high" is the centre; with small stars its neighbours are all below it.
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("centre"), F.least("least", "high").alias("least"))
    moved = both.join(least, both["high"] == least["centre"])
    if small:
        ends = moved.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    else:
        ends = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return ends.where("low < high").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its least node.

    ``links`` has two columns of long ids.  Large and small stars alternate: each
    replaces links by links to a smaller neighbour and keeps what is connected,
    until every node hangs on the least node of its component, after a number of
    steps that grows with the logarithm of the graph.  Each step is written, and
    only its count and checksum reach the driver.  Self-links and repeated or
    reversed links are fine; links with a null are ignored.
    """
    ws = Workspace(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    links = ws.write(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                     .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "step0")
    step, before = 0, None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before, step = state, step + 1
        links = ws.write(_stars(_stars(links, small=False), small=True), f"step{step}")
        ws.drop(f"step{step - 1}")
