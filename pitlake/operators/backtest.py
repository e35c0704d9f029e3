"""Backtests on point-in-time data: what a rule, followed on past dates, would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.asof import asof_backward
from pitlake.operators.strict import strict_ttm_for_keys

GROUPS = 5


def with_growth(held: DataFrame, returns: DataFrame) -> DataFrame:
    """Holdings with the last ``bar`` by ``as_of_date`` and their ``growth`` until ``next_date``.

    ``held`` holds (as_of_date, next_date, ticker) and more; ``returns`` the stored
    bars with close_unadj and total_return.  A stock without a bar by the first date
    has no growth; one that stops trading keeps its last price.
    """
    dates = held.select("ticker", "as_of_date").unionByName(
        held.select("ticker", F.col("next_date").alias("as_of_date")).where("as_of_date is not null")).distinct()
    bar = asof_backward(dates, returns, ["ticker"], "as_of_date", "date", ["close_unadj", "total_return"], "bar")
    # Both ends of a holding period lie beside each other in the bars found per date.
    end = bar.select("ticker", F.col("as_of_date").alias("next_date"), F.col("bar.total_return").alias("_end"))
    return held.join(bar, ["ticker", "as_of_date"]).join(end, ["ticker", "next_date"], "left").withColumn(
        "growth", F.try_divide("_end", "bar.total_return")).drop("_end")


def value_groups(members: DataFrame, returns: DataFrame, companies: DataFrame, eps: DataFrame) -> DataFrame:
    """Per rebalance date and earnings-yield group: members, those with a return, and their mean return.

    ``members`` holds (as_of_date, next_date, ticker); ``returns`` the stored bars
    with close_unadj and total_return; ``companies`` (ticker, cik); ``eps`` the
    as-filed facts of basic earnings per share.  A member without a bar by the
    rebalance date has no return; one that stops trading keeps its last price.
    """
    keys = members.select("ticker", "as_of_date").join(companies, "ticker")
    ttm = strict_ttm_for_keys(keys, eps).select("cik", "as_of_date", "ttm")
    earnings = keys.join(ttm, ["cik", "as_of_date"]).select("ticker", "as_of_date", F.col("ttm").alias("eps"))
    ratio = F.try_divide("eps", "bar.close_unadj")
    held = with_growth(members, returns).join(earnings, ["ticker", "as_of_date"], "left").select(
        "as_of_date", "ticker", F.when(~F.isnan(ratio), ratio).alias("ratio"),
        (F.col("growth") - 1).alias("return"))
    # One partition holds the members of one date.
    ranked = Window.partitionBy("as_of_date").orderBy(F.col("ratio").desc_nulls_last(), "ticker")
    rated = F.count("ratio").over(Window.partitionBy("as_of_date"))
    group = F.when(F.col("ratio").isNull(), 0).otherwise(1 + F.floor(GROUPS * (F.row_number().over(ranked) - 1) / rated))
    return held.withColumn("bucket", group.cast("int")).groupBy("as_of_date", "bucket").agg(
        F.count("*").alias("members"), F.count("return").alias("priced"), F.avg("return").alias("mean_return"))


def survivor_returns(held: DataFrame, returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean return and growth, per holding period, of past members and of those that the index has in the end.

    ``held`` flags each (as_of_date, next_date, ticker) as ``member`` or ``survivor``
    or both; ``dates`` lists every ``as_of_date``, also those without members.
    """
    gain = F.col("growth") - 1
    sets = {"": "member", "survivors_": "survivor"}
    stats = [c for prefix, flag in sets.items() for c in (
        F.count_if(flag).alias(f"{flag}s"), F.count(F.when(F.col(flag), gain)).alias(f"{prefix}priced"),
        F.avg(F.when(F.col(flag), gain)).alias(f"{prefix}mean_return"))]
    found = dates.join(with_growth(held, returns).groupBy("as_of_date").agg(*stats), "as_of_date", "left")
    # One row for each date of a calendar.
    so_far = Window.partitionBy(F.lit(0)).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = ["as_of_date"]
    for prefix, flag in sets.items():
        mean = F.col(f"{prefix}mean_return")
        columns += [*(F.coalesce(c, F.lit(0)).alias(c) for c in (f"{flag}s", f"{prefix}priced")), mean,
                    F.product(1 + F.coalesce(mean, F.lit(0.0))).over(so_far).alias(f"{prefix}growth")]
    return found.select(*columns)


def index_level(members: DataFrame, returns: DataFrame, shares: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily level of an index weighted by market capitalization, 1 on the first session.

    ``members`` and ``sessions`` hold as_of_date and next_date, ``shares``
    (ticker, as_of_date, shares_outstanding).  Each session's members carry their
    weights to the next session, so a later change of the index alters no earlier
    level.  Members without a positive capitalization have no weight.
    """
    cap = F.col("bar.close_unadj") * F.col("shares_outstanding")
    weighed = with_growth(members, returns).join(shares, ["ticker", "as_of_date"], "left").withColumn("cap", F.when(cap > 0, cap))
    per_day = weighed.groupBy("as_of_date").agg(
        F.count("*").alias("members"), F.count("cap").alias("weighted"), F.sum("cap").alias("market_cap"),
        F.try_divide(F.sum(F.col("cap") * F.col("growth")), F.sum("cap")).alias("step"))
    before = Window.partitionBy(F.lit(0)).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, -1)
    level = F.product(F.coalesce("step", F.lit(1.0))).over(before)
    return sessions.join(per_day, "as_of_date", "left").select(
        F.col("as_of_date").alias("date"), F.coalesce(level, F.lit(1.0)).alias("level"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("members", "weighted")), F.coalesce("market_cap", F.lit(0.0)).alias("market_cap"))
