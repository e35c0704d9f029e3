"""Nearest vectors by inner product, through a permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.session import Workspace

QUERY_BLOCK = 4000
VECTOR_BLOCK = 16_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good) & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is too large or small
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def postings(vectors: np.ndarray, pivots: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each vector's nearest pivots in order, and for each pivot the vectors that name it with its place there."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]
    who, place = np.divmod(np.argsort(order, axis=None, kind="stable"), order.shape[1])
    ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
    return order, list(zip(np.split(who, ends), np.split(place.astype(np.int32), ends)))


def footrules(order: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], n: int, length: int) -> np.ndarray:
    """Footrule distances of ``n`` posted vectors to an order of pivots, less what is the same for all.

    A pivot missing from a list stands at its end.
    """
    footrule = np.zeros(n, np.int64)
    for place, pivot in enumerate(order):
        who, there = lists[pivot]
        footrule[who] += np.abs(there - place) - (length - there) - (length - place)
    return footrule


def cosine_line(pivots: np.ndarray, length: int) -> tuple[float, float]:
    """Start and slope of the line that tells the cosine of two vectors from their footrule distance, fitted to the pivots."""
    order, lists = postings(pivots, pivots, length)
    others = ~np.eye(len(pivots), dtype=bool)
    distance = np.stack([footrules(o, lists, len(pivots), length) for o in order])[others]
    cosine = (pivots @ pivots.T)[others]
    if not len(distance) or distance.min() == distance.max():
        return 0.0, -1.0
    slope = min(np.cov(distance, cosine)[0, 1] / distance.var(ddof=1), -1e-9)
    return cosine.mean() - slope * distance.mean(), slope


def smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest values; of equal ones, the first."""
    edge = np.partition(values, count - 1)[count - 1]
    below = np.flatnonzero(values < edge)
    return np.concatenate([below, np.flatnonzero(values == edge)[: count - len(below)]])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 line: tuple[float, float], length: int, share: float, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` best (query, vector, inner product) of one block of vectors for each query."""
    by_id = np.argsort(ids, kind="stable")  # ties go to the smaller id
    ids, vectors = ids[by_id], vectors[by_id]
    pointing, asking = directions(vectors), directions(queries)
    sizes = (vectors * pointing).sum(axis=1)
    _, lists = postings(pointing, pivots, length)
    asked, _ = postings(asking, pivots, length)
    n = len(ids)
    keep = min(n, max(10 * k, math.ceil(share * n)) + 1)
    for query, vector, toward, order in zip(query_ids, queries, asking, asked):
        near = np.arange(n)
        if keep < n:
            cosine = line[0] + line[1] * footrules(order, lists, n, length)
            # The k-th best of a few likely vectors is the bar; the rest are taken by how far their cosine is from reaching it.
            likely = smallest(-sizes * cosine, 10 * k)
            bar = np.partition(np.where(ids[likely] == query, -np.inf, vectors[likely] @ toward), -k)[-k]
            lack = bar / sizes - cosine
            lack[likely] = -np.inf
            near = smallest(lack, keep)
        near = near[ids[near] != query]
        if not len(near):
            continue
        rough = vectors[near] @ vector
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * sizes[near].max() * (vector @ toward)]
        scores = (vectors[near] * vector).sum(axis=1)  # summed in the same order for every vector, so copies tie
        best = np.lexsort((ids[near], -scores))[:k]
        yield from zip([query] * len(best), ids[near][best].tolist(), scores[best].tolist())


def nearest(spark: SparkSession, vectors: DataFrame, asked: Column, k: int = 20, pivots: int = 128, length: int = 32,
            share: float = 0.3) -> DataFrame:
    """The ``k`` nearest vectors of every vector for which ``asked`` holds: ``query_id, rank, vec_id, score``.

    Every vector is described by its ``length`` nearest pivots in order and
    posted in the inverted file of each.  A query adds up footrule distances from
    the files of its own pivots.  These tell directions only, so vectors are
    chosen by the cosine that their distance stands for and the one that a vector
    of their length needs to be among the best.  The first ``share`` of each block
    is ranked again by the exact inner product in double precision.
    ``pivots`` vectors, those with the smallest hashes of their ids, serve as
    pivots; every vector is indexed.  A larger share finds more of the true
    neighbours, all of them at 1.

    ``vectors`` needs ``vec_id, embedding``.  Vectors that are null, zero, not
    finite or of another dimension than most take no part, nor do rows without an
    id.  Ties go to the smaller id.  Rows that repeat an id count once.
    Queries and vectors meet in blocks, so no task holds more than one of each.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    good = good.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(asked, F.lit(False)).alias("asked"))
    good = Workspace(spark, "vectors").write(good.dropDuplicates(["vec_id"]), "good")
    schema = "query_id long, rank int, vec_id long, score double"
    width = good.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not width:
        return spark.createDataFrame([], schema)
    good = good.where(F.size("embedding") == width["width"])
    points = directions(np.array([r[0] for r in good.orderBy(F.xxhash64("vec_id")).select("embedding").limit(pivots).collect()]))
    length = min(length, len(points))
    line = cosine_line(points, length)
    n, n_asked = good.agg(F.count("*"), F.count(F.when(F.col("asked"), 1))).first()
    rows, columns = math.ceil(max(n_asked, 1) / QUERY_BLOCK), math.ceil(n / VECTOR_BLOCK)
    block = lambda count: F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = good.where("asked").select("vec_id", "embedding", block(rows).alias("row"), every(columns).alias("column"))
    stored = good.select("vec_id", "embedding", block(columns).alias("column"), every(rows).alias("row"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_block(right["vec_id"].to_numpy(), np.stack(right["embedding"]), left["vec_id"].to_numpy(),
                             np.stack(left["embedding"]), points, line, length, share, k) if len(left) and len(right) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = queries.groupBy("row", "column").cogroup(stored.groupBy("row", "column")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
