"""Backward as-of join: for each key, the newest data row at or before its time.

Spark has no as-of join operator, so it is composed from a union and one
running window.  Request keys and data rows are unioned, partitioned by the
equality key and ordered by (time, data before request); a running
``last(payload, ignorenulls)`` then carries the newest data row forward to
every request.  This is a single shuffle on the equality key with no
requests x history blow-up.  The payload travels as one struct so a null
field never borrows a value from an older row.

Partition size is bounded when the caller passes *distinct* request keys and
data deduplicated per (key, time): one partition then holds at most one row
per calendar day for each side, however many requests repeat a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    keys: DataFrame,
    data: DataFrame,
    by: Sequence[str],
    key_time: str,
    data_time: str,
    payload: Sequence[str],
    match_col: str = "match",
    last_col: str | None = None,
) -> DataFrame:
    """Attach to each distinct key row the newest data payload with time <= key time.

    ``keys`` holds the columns ``by`` and ``key_time`` (rows with a null in
    them never match); ``data`` holds ``by``, ``data_time`` and ``payload``
    with at most one row per (by, data_time).  Returns the key columns plus a
    struct column ``match_col`` (null when nothing is at or before the key) and,
    if ``last_col`` is given, the time of the newest data row of all.
    """
    by = list(by)
    d = data.where(F.col(data_time).isNotNull())
    for b in by:
        d = d.where(F.col(b).isNotNull())
    d = d.select(
        *by,
        F.col(data_time).alias("_asof_t"),
        F.lit(0).alias("_asof_k"),
        F.struct(*payload).alias("_asof_p"),
    )
    ptype = d.schema["_asof_p"].dataType
    k = keys.select(
        *by,
        F.col(key_time).alias("_asof_t"),
        F.lit(1).alias("_asof_k"),
        F.lit(None).cast(ptype).alias("_asof_p"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy("_asof_t", "_asof_k")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = d.unionByName(k).withColumn(match_col, F.last("_asof_p", ignorenulls=True).over(w))
    if last_col:
        newest = F.max(F.when(F.col("_asof_k") == 0, F.col("_asof_t")))
        out = out.withColumn(last_col, newest.over(Window.partitionBy(*by)))
    return out.where(F.col("_asof_k") == 1).select(
        *by, F.col("_asof_t").alias(key_time), match_col, *([last_col] if last_col else []))


def asof_backward_bounded(
    keys: DataFrame,
    data: DataFrame,
    by: Sequence[str],
    key_time: str,
    data_time: str,
    payload: Sequence[str],
    match_col: str = "match",
    lookback_days: int = 10,
) -> DataFrame:
    """``asof_backward`` that first reads only recent data, then the rest for misses.

    Phase one uses data dated from ``lookback_days`` before the earliest key
    up to the latest key: on a store partitioned by date this prunes to a
    few partitions for a single-date lookup, and never reads data dated
    after every key.  Keys without a match there can only match data older
    than that window, so phase two runs the same as-of join on the older
    data of those keys' groups alone.  The answer equals ``asof_backward``.
    """
    by = list(by)
    k = keys.select(*by, key_time).where(F.col(key_time).isNotNull())
    bounds = k.agg(F.min(key_time).alias("lo"), F.max(key_time).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return asof_backward(k, data, by, key_time, data_time, payload, match_col)
    lo = F.date_sub(F.lit(bounds["lo"]), lookback_days)
    hi = F.lit(bounds["hi"])
    t = F.col(data_time)
    recent = asof_backward(k, data.where((t >= lo) & (t <= hi)), by, key_time, data_time, payload, match_col)
    found = recent.where(F.col(match_col).isNotNull())
    missing = recent.where(F.col(match_col).isNull()).select(*by, key_time)
    older = data.where(t < lo).join(missing.select(*by).distinct(), by, "left_semi")
    rest = asof_backward(missing, older, by, key_time, data_time, payload, match_col)
    return found.unionByName(rest)
