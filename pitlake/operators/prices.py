"""Daily price operators: cleaning, one bar per session, split adjustment, gap flags.

All operators take and return DataFrames over every ticker at once.  The
heavy input is the raw bar table; it is reduced to one row per
(ticker, session) by a hash-partitioned aggregate before any per-ticker
window runs, so a window partition holds at most one row per session of
one ticker however often the vendor re-delivered bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.schemas import PRICE_COLUMNS

# Relative close-to-close move above which a bar is flagged as a bad print.
GAP_THRESHOLD = 0.50


def _as_date(d: dt.date | str | None) -> Column | None:
    if d is None:
        return None
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with no session date or with a null, NaN or non-positive close."""
    close = F.col("close")
    return bars.where(
        F.col("date").isNotNull() & close.isNotNull() & ~F.isnan(close) & (close > 0)
    )


def latest_delivery(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): greatest landed_at, then larger close, then larger volume.

    A grouped max over a struct keeps the aggregate map-side combinable;
    the trailing fields make the choice total, so reruns pick the same row.
    """
    if "stock_splits" not in bars.columns:
        bars = bars.withColumn("stock_splits", F.lit(0.0))
    best = F.max(
        F.struct(
            "landed_at", "close", "volume", "open", "high", "low", "stock_splits"
        )
    ).alias("b")
    return bars.groupBy("ticker", "date").agg(best).select("ticker", "date", "b.*")


def split_table(splits: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Known splits per (ticker, date) with same-day ratios multiplied.

    A (ticker, date, ratio) listed twice counts once; with ``as_of`` only
    splits dated on or before it count.
    """
    s = splits.select("ticker", "date", "split_ratio").where(
        F.col("date").isNotNull() & F.col("ticker").isNotNull()
    )
    if as_of is not None:
        s = s.where(F.col("date") <= _as_date(as_of))
    return (
        s.dropDuplicates(["ticker", "date", "split_ratio"])
        .groupBy("ticker", "date")
        .agg(F.product("split_ratio").alias("ratio"))
    )


def split_arrays(splits: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per ticker, its known splits as an array of (date, ratio), newest first.

    The array is small (a ticker splits a handful of times), so joining it
    to bars on ticker adjusts every bar without a per-split row blow-up.
    """
    return (
        split_table(splits, as_of)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("date", "ratio")), asc=False).alias("splits"))
    )


def divisor_after(bar_date: Column, split_array: Column) -> Column:
    """Product of the ratios of splits dated strictly after ``bar_date``; 1 if none.

    Multiplied newest first, as a running product over the split history.
    """
    later = F.filter(F.coalesce(split_array, F.array()), lambda s: s["date"] > bar_date)
    return F.aggregate(later, F.lit(1.0), lambda acc, s: acc * s["ratio"])


def adjust(prices: DataFrame, splits: DataFrame, as_of: dt.date | str | None = None,
           close_col: str = "close_unadj", out_col: str = "close_adj") -> DataFrame:
    """Divide each close by the product of ratios with bar date < split date <= as_of.

    A bar dated on the split day itself is unchanged.
    """
    arr = split_arrays(splits, as_of)
    out = prices.join(arr, "ticker", "left")
    return out.withColumn(
        out_col, F.try_divide(F.col(close_col), divisor_after(F.col("date"), F.col("splits")))
    ).drop("splits")


def split_factors(splits: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per (ticker, split_date), the divisor applied to bars before that split date.

    The factor is the product of the ratios of all counted splits on or after
    the date, so a 7:1 then a 4:1 give 28 and 4.
    """
    st = split_table(splits, as_of)
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("date").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    arr = F.collect_list(F.col("ratio")).over(w)
    return st.select(
        "ticker",
        F.col("date").alias("split_date"),
        F.aggregate(arr, F.lit(1.0), lambda acc, r: acc * r).alias("factor"),
    )


def gap_flags(prices: DataFrame, close_col: str = "close", splits_col: str = "stock_splits") -> DataFrame:
    """Add prev_date, prev_close and price_gap_flag against the previous row of the ticker.

    The flag is set when the close moved more than 50% and the bar carries
    no split (a null or NaN split field also suppresses it); the first row
    of a ticker is never flagged.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag(close_col).over(w)
    moved = F.abs(F.try_divide(F.col(close_col), F.col("prev_close")) - 1) > GAP_THRESHOLD
    no_split = F.col(splits_col) == 0
    return (
        prices.withColumn("prev_close", prev)
        .withColumn("prev_date", F.lag("date").over(w))
        .withColumn("price_gap_flag", F.coalesce(moved & no_split, F.lit(False)))
    )


def process_prices(bars: DataFrame, splits: DataFrame,
                   adjust_as_of: dt.date | str | None = None) -> DataFrame:
    """Raw vendor bars to the ten stored price columns.

    ``bars`` is the output of ``read_raw_bars`` (session ``date`` already
    derived), ``splits`` that of ``read_splits``.  Cleans, keeps one bar per
    (ticker, session), flags zero volume, adjusts the close for splits known
    by ``adjust_as_of`` (all splits when None) and flags price gaps.
    """
    return _stored(gap_flags(latest_delivery(clean_bars(bars))), splits, adjust_as_of).select(*PRICE_COLUMNS)


def process_batches(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """``process_prices`` of every landing batch on its own, in one plan, with its ``batch``."""
    series = bars.withColumn("ticker", F.struct("batch", "ticker"))
    flagged = gap_flags(latest_delivery(clean_bars(series)))
    named = flagged.withColumn("batch", F.col("ticker.batch")).withColumn("ticker", F.col("ticker.ticker"))
    return _stored(named, splits).select(*PRICE_COLUMNS, "batch")


def _stored(flagged: DataFrame, splits: DataFrame, adjust_as_of: dt.date | str | None = None) -> DataFrame:
    """Cleaned and flagged bars with the stored price columns, beside any others they have."""
    adjusted = adjust(flagged.withColumnRenamed("close", "close_unadj"), splits, adjust_as_of)
    return adjusted.withColumns({
        "volume": F.col("volume").cast("bigint"),
        "volume_zero": F.coalesce(F.col("volume") == 0, F.lit(False)),
    })


def flagged_gaps(bars: DataFrame) -> DataFrame:
    """Stored-bar view of the gap flag: the flagged rows with their previous bar."""
    one = latest_delivery(clean_bars(bars))
    g = gap_flags(one)
    return g.where("price_gap_flag").select(
        "ticker",
        "date",
        F.col("close"),
        "prev_date",
        "prev_close",
        (F.col("close") / F.col("prev_close") - 1).alias("change"),
    )


def total_return(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Stored bars with ``total_return``: growth of one unit since the first bar, dividends reinvested.

    A dividend buys more of the stock at the close of the next bar on or after its
    date.  Those up to the first bar or after the last one never count, nor do null
    amounts; an event listed twice counts once.  Bars and dividends meet in one
    pass: each dividend joins the bar that the same number of bars precede.
    """
    paid = dividends.where(F.col("dividend_amount").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date", "dividend_amount").distinct()
    bars = prices.select("ticker", "date", F.lit(1).alias("_bar"), F.struct("close_unadj", "close_adj").alias("_close"))
    both = bars.unionByName(paid.withColumn("_bar", F.lit(0)), allowMissingColumns=True)
    # On one day, dividends come before the bar.
    before = Window.partitionBy("ticker").orderBy("date", "_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bar = (
        both.withColumn("_n", F.sum("_bar").over(before) - F.col("_bar"))
        .groupBy("ticker", "_n")
        .agg(F.max(F.when(F.col("_bar") == 1, F.col("date"))).alias("date"), F.max("_close").alias("_close"),
             F.coalesce(F.sum("dividend_amount"), F.lit(0.0)).alias("_paid"))
        .where(F.col("date").isNotNull())
    )
    since = Window.partitionBy("ticker").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("_n") == 0
    units = F.product(F.when(first, 1.0).otherwise(1 + F.col("_paid") / F.col("_close.close_unadj"))).over(since)
    growth = F.col("_close.close_adj") / F.first("_close.close_adj").over(since)
    return per_bar.select("ticker", "date", "_close.close_unadj", F.when(first, 1.0).otherwise(growth * units).alias("total_return"))


def latest_bar(prices: DataFrame) -> DataFrame:
    """The newest stored bar of every ticker (top-1 per group)."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return prices.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def price_date_range(prices: DataFrame) -> DataFrame:
    """First and last stored bar date and the bar count of every ticker."""
    return prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )


def adjusted_history(prices: DataFrame, splits: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Close history adjusted only for splits known on ``as_of``, as a backtest saw it.

    With ``as_of`` set, rows dated after it are left out as well.
    """
    p = prices.select("ticker", "date", "close_unadj")
    if as_of is not None:
        p = p.where(F.col("date") <= _as_date(as_of))
    return adjust(p, splits, as_of).select("ticker", "date", "close_unadj", "close_adj")


def split_audit(prices: DataFrame, bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Every split that the events or the bars report, and whether the closes around it are as traded.

    ``bars`` are the landed bars with their split field; of several that report a
    split of one day the last delivery counts.  Closes are ``as_traded`` if the
    split explains part of the move from the close before it to the first one on
    or after it; bars that were adjusted already do not move.
    """
    field = F.col("stock_splits")
    told = bars.where(F.col("date").isNotNull() & field.isNotNull() & ~F.isnan(field) & (field != 0)).groupBy("ticker", "date").agg(
        F.max(F.struct("landed_at", "stock_splits"))["stock_splits"].alias("bar_ratio"))
    both = split_table(splits).withColumnRenamed("ratio", "event_ratio").join(told, ["ticker", "date"], "full").withColumnRenamed("date", "split_date")
    # A ticker splits a handful of times, so its bars repeat no more often than that.
    day = F.col("date")
    around = prices.join(both.select("ticker", "split_date"), "ticker").groupBy("ticker", "split_date").agg(
        F.max(F.when(day < F.col("split_date"), F.struct("date", "close_unadj")))["close_unadj"].alias("prev_close"),
        F.min(F.when(day >= F.col("split_date"), F.struct("date", "close_unadj")))["close_unadj"].alias("close"))
    one, other = F.col("event_ratio"), F.col("bar_ratio")
    ratio, move = F.coalesce(one, other), F.col("prev_close") / F.col("close")
    agree = F.abs(one - other) <= 1e-9 * F.greatest(F.abs(one), F.abs(other))
    traded = F.when((ratio > 0) & (ratio != 1), F.abs(F.log(move / ratio)) < F.abs(F.log(move)))
    return both.join(around, ["ticker", "split_date"], "left").select(
        "ticker", "split_date", "event_ratio", "bar_ratio", F.coalesce(agree, F.lit(False)).alias("sources_agree"),
        "prev_close", "close", traded.alias("as_traded"))
