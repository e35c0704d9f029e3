"""Point-in-time snapshots: the 38-field row per (ticker, date) request.

Requests are first reduced to distinct (ticker, as_of_date) keys, so a
panel with millions of repeated requests does the lookup work once per key;
the answers are joined back to the requests at the end (adaptive execution
splits a hot key on that join).  Each key meets:

* prices through a backward as-of join on ticker,
* the ticker's last stored bar date (one aggregate per ticker),
* membership spells through an equi-join on ticker with an interval filter,
* the company id from today's registry,
* the company's fundamentals state through a backward as-of join on cik.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.asof import asof_backward, asof_backward_bounded
from pitlake.operators.fundamentals import (
    FUNDAMENTAL_FIELDS,
    fundamentals_history,
    resolve_cik,
)
from pitlake.operators.membership import membership_spell
from pitlake.operators.prices import divisor_after, split_arrays
from pitlake.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

STALE_PRICE_WARNING = "No trading data on %s; using last available: %s"

PRICE_PAYLOAD = ["bar_date", "open", "high", "low", "close_unadj", "close_adj", "volume"]


@dataclass
class StoreTables:
    """The stored tables a snapshot reads.

    prices: stored price rows; spells: membership timeline; cik_map: the
    registry entries; fundamentals: stored as-filed fundamentals; splits:
    split events (only needed for strict adjustment); history: filing states
    if they are stored; sessions: every stored ``date``, if prices hold the
    requested tickers only; last_dates: each ticker's last stored date, if it is
    kept.  ``dated`` says that prices lie in one folder for
    each date, so that lookups gain by reading recent dates first.
    """

    prices: DataFrame
    spells: DataFrame
    cik_map: DataFrame
    fundamentals: DataFrame
    splits: DataFrame | None = None
    history: DataFrame | None = None
    sessions: DataFrame | None = None
    last_dates: DataFrame | None = None
    dated: bool = False

    def fundamentals_history(self) -> DataFrame:
        if self.history is None:
            self.history = fundamentals_history(self.fundamentals)
        return self.history


def open_tables(spark, store_root: str) -> StoreTables:
    """The snapshot inputs of a written store (see ``pitlake.store``).

    Prices are read through their date partitions, so date filters of the
    lookups prune folders; one row per (ticker, date) across batches.
    """
    from pitlake.store.writers import current_prices, price_ranges, read_fundamentals, read_membership, table_path

    return StoreTables(
        prices=current_prices(spark, store_root),
        spells=read_membership(spark, store_root),
        cik_map=spark.read.parquet(table_path(store_root, "cik_map")),
        fundamentals=read_fundamentals(spark, store_root),
        splits=spark.read.parquet(table_path(store_root, "splits")),
        last_dates=price_ranges(spark, store_root).select("ticker", "last_date"),
        dated=True,
    )


def distinct_keys(requests: DataFrame) -> DataFrame:
    """Distinct non-null (ticker, as_of_date) pairs of a request table."""
    return (
        requests.select("ticker", "as_of_date")
        .where(F.col("ticker").isNotNull() & F.col("as_of_date").isNotNull())
        .distinct()
    )


# Days before the earliest request date read in the first as-of pass.
PRICE_LOOKBACK_DAYS = 10


def price_as_of(keys: DataFrame, prices: DataFrame, lookback_days: int = PRICE_LOOKBACK_DAYS) -> DataFrame:
    """Per key: the newest stored bar on or before its date, however old (null if none).

    Bars near the request dates are searched first and older history only
    for the tickers still unmatched, so a single-date lookup over a
    date-partitioned store reads a few partitions; the answer has no
    staleness limit either way.
    """
    data = prices.select("ticker", "date", F.col("date").alias("bar_date"), *PRICE_PAYLOAD[1:])
    return asof_backward_bounded(keys, data, ["ticker"], "as_of_date", "date", PRICE_PAYLOAD, "bar", lookback_days)


def price_and_last_date(keys: DataFrame, prices: DataFrame) -> DataFrame:
    """``price_as_of`` with the ticker's last stored date (``last_date``), in one pass over all bars."""
    data = prices.select("ticker", "date", F.col("date").alias("bar_date"), *PRICE_PAYLOAD[1:])
    return asof_backward(keys, data, ["ticker"], "as_of_date", "date", PRICE_PAYLOAD, "bar", "last_date")


def price_fields(bar: Column, as_of: Column) -> list[Column]:
    """The snapshot's price columns from a matched bar struct (null when unmatched)."""
    has = bar.isNotNull()
    stale = has & (bar["bar_date"] < as_of)
    warn = F.format_string(STALE_PRICE_WARNING, as_of.cast("string"), bar["bar_date"].cast("string"))
    return [
        bar["close_unadj"].alias("close"),
        bar["close_adj"].alias("close_adj"),
        bar["open"].alias("open"),
        bar["high"].alias("high"),
        bar["low"].alias("low"),
        bar["volume"].alias("volume"),
        has.alias("has_price"),
        (has & (bar["bar_date"] == as_of)).alias("is_trading_day"),
        F.when(stale, F.array(warn)).otherwise(F.array().cast("array<string>")).alias("data_warnings"),
    ]


def _nz(c: Column) -> Column:
    """Null when the value is null or zero."""
    return F.when(c != 0, c)


def valuation(close: Column, shares: Column, eps: Column, equity: Column) -> list[Column]:
    """market_cap, pe_ratio, pb_ratio; null when an input is null or zero, sign kept."""
    mcap = _nz(close) * _nz(shares.cast("double"))
    return [
        mcap.alias("market_cap"),
        (_nz(close) / _nz(eps)).alias("pe_ratio"),
        (_nz(mcap) / _nz(equity)).alias("pb_ratio"),
    ]


def last_trading_dates(prices: DataFrame) -> DataFrame:
    """Each ticker's last stored bar date over the whole store."""
    return prices.groupBy("ticker").agg(F.max("date").alias("last_date"))


def key_fundamentals(keys: DataFrame, tables: StoreTables) -> DataFrame:
    """Per key: cik and the fundamentals state in force on its date (null fields if none)."""
    cik = resolve_cik(tables.cik_map)
    kc = keys.join(cik, "ticker", "left")
    if tables.history is not None:
        history = tables.history
    else:
        # Only the requested companies' filing states are built.
        wanted = kc.select("cik").where(F.col("cik").isNotNull()).distinct()
        history = fundamentals_history(tables.fundamentals.join(wanted, "cik", "left_semi"))
    companies = kc.select("cik", "as_of_date").where(F.col("cik").isNotNull()).distinct()
    state = asof_backward(companies, history, ["cik"], "as_of_date", "filed_date", FUNDAMENTAL_FIELDS, "state")
    return kc.join(state, ["cik", "as_of_date"], "left").select("ticker", "as_of_date", "cik", "state.*")


def snapshot_keys(keys: DataFrame, tables: StoreTables) -> DataFrame:
    """The 38-field snapshot, with its ``bar_date``, for each distinct (ticker, as_of_date) key."""
    if tables.dated:
        last = last_trading_dates(tables.prices) if tables.last_dates is None else tables.last_dates
        price = price_as_of(keys, tables.prices).join(last, "ticker", "left")
    else:
        price = price_and_last_date(keys, tables.prices)
    spell = membership_spell(keys, tables.spells)
    fund = key_fundamentals(keys, tables)
    j = (
        keys.join(price, ["ticker", "as_of_date"], "left")
        .join(spell, ["ticker", "as_of_date"], "left")
        .join(fund, ["ticker", "as_of_date"], "left")
    )
    as_of = F.col("as_of_date")
    has = F.col("bar").isNotNull()
    return j.select(
        "ticker",
        "as_of_date",
        "bar.bar_date",
        *price_fields(F.col("bar"), as_of),
        F.when(has, F.col("last_date")).alias("last_trading_date"),
        F.coalesce(has & (F.col("last_date") < as_of), F.lit(False)).alias("is_delisted"),
        F.coalesce("in_sp500", F.lit(False)).alias("in_sp500"),
        "sp500_entry_date",
        "sp500_exit_date",
        F.col("latest_filing_adsh").isNotNull().alias("has_fundamentals"),
        *FUNDAMENTAL_FIELDS,
    ).select(
        "*",
        *valuation(F.col("close"), F.col("shares_outstanding"), F.col("eps_basic_ttm"), F.col("stockholders_equity")),
    )


def _defaults_for(requests: DataFrame, answers: DataFrame, lead: list[str]) -> DataFrame:
    out = requests.join(answers, ["ticker", "as_of_date"], "left")
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        if f.name in ("ticker", "as_of_date"):
            cols.append(F.col(f.name))
        elif f.name in ("has_price", "has_fundamentals", "is_trading_day", "is_delisted", "in_sp500"):
            cols.append(F.coalesce(F.col(f.name), F.lit(False)).alias(f.name))
        elif f.name == "data_warnings":
            cols.append(F.coalesce(F.col(f.name), F.array().cast("array<string>")).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return out.select(*lead, *cols)


def point_in_time_snapshot(requests: DataFrame, tables: StoreTables) -> DataFrame:
    """One snapshot row per request (request_id, ticker, as_of_date); unmatched requests get defaults."""
    ans = snapshot_keys(distinct_keys(requests), tables)
    return _defaults_for(requests.select("request_id", "ticker", "as_of_date"), ans, ["request_id"])


def snapshots_for(keys: DataFrame, tables: StoreTables) -> DataFrame:
    """Snapshots of explicit (ticker, as_of_date) keys, in the stored column order."""
    k = distinct_keys(keys)
    return _defaults_for(k, snapshot_keys(k, tables), []).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- strict mode


def market_last_dates(keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Per distinct request date: the greatest stored session date of any ticker on or before it.

    Both sides are calendars (at most one row per day), so the single
    ordered partition this as-of needs stays small however large the store.
    """
    d = keys.select("as_of_date").distinct().withColumn("_all", F.lit(0))
    sessions = prices.select("date").distinct().withColumn("_all", F.lit(0)).withColumn("market_last", F.col("date"))
    m = asof_backward(d, sessions, ["_all"], "as_of_date", "date", ["market_last"], "m")
    return m.select("as_of_date", F.col("m.market_last").alias("market_last"))


def strict_adjusted_close(snapshots: DataFrame, splits: DataFrame) -> DataFrame:
    """Snapshots with the close adjusted only for splits dated on or before the request date."""
    arr = split_arrays(splits)
    j = snapshots.join(arr, "ticker", "left")
    known = F.filter(F.coalesce(F.col("splits"), F.array()), lambda s: s["date"] <= F.col("as_of_date"))
    return j.withColumn(
        "strict_close_adj",
        F.try_divide(F.col("close"), divisor_after(F.col("bar_date"), known)),
    ).drop("splits")


def strict_snapshot_keys(keys: DataFrame, tables: StoreTables, gap_days: int = 10,
                         base: DataFrame | None = None) -> DataFrame:
    """Snapshots under the no-lookahead rules for distinct (ticker, as_of_date) keys.

    Replaces, from the default snapshot: close_adj (splits known on the
    date only), last_trading_date and is_delisted (last bar up to the date;
    delisted when it trails the market's last session by over ``gap_days``),
    the balance sheet (each tag's newest period as known), the TTM fields
    and what derives from them, and the future index exit (null).  ``base``
    may hold the default snapshots of the keys if they are known already.
    """
    from pitlake.operators.strict import (
        strict_balance_states,
        strict_ttm_fields,
        strict_ttm_for_keys,
    )

    base = snapshot_keys(keys, tables) if base is None else base
    market = market_last_dates(keys, tables.prices if tables.sessions is None else tables.sessions)
    kc = keys.join(resolve_cik(tables.cik_map), "ticker")
    bal_states = strict_balance_states(tables.fundamentals)
    bal_key = asof_backward(
        kc.select("cik", "as_of_date").distinct(), bal_states, ["cik"], "as_of_date", "state_date",
        [c for c in bal_states.columns if c not in ("cik", "state_date")], "b",
    )
    ttm = strict_ttm_fields(strict_ttm_for_keys(kc, tables.fundamentals))
    fund = (
        kc.join(bal_key, ["cik", "as_of_date"], "left")
        .join(ttm, ["cik", "as_of_date"], "left")
        .select(
            "ticker", "as_of_date",
            *[F.col(f"b.{c}").alias(f"s_{c}") for c in ("total_assets", "total_liabilities", "stockholders_equity",
                                                      "cash_and_equivalents", "long_term_debt")],
            *[F.col(c).alias(f"s_{c}") for c in ("revenue_ttm", "net_income_ttm", "eps_basic_ttm", "eps_diluted_ttm",
                                                  "operating_income_ttm", "operating_cash_flow_ttm", "capex_ttm")],
        )
    )
    from pitlake.operators.fundamentals import free_cash_flow

    j = strict_adjusted_close(base, tables.splits).join(market, "as_of_date", "left").join(fund, ["ticker", "as_of_date"], "left")
    replaced = {
        "close_adj": F.col("strict_close_adj"),
        "last_trading_date": F.col("bar_date"),
        "is_delisted": F.coalesce(F.datediff("market_last", "bar_date") > gap_days, F.lit(False)),
        "sp500_exit_date": F.lit(None).cast("date"),
        "free_cash_flow_ttm": free_cash_flow(F.col("s_operating_cash_flow_ttm"), F.col("s_capex_ttm")),
    }
    for c in ("total_assets", "total_liabilities", "stockholders_equity", "cash_and_equivalents", "long_term_debt",
              "revenue_ttm", "net_income_ttm", "eps_basic_ttm", "eps_diluted_ttm", "operating_income_ttm",
              "operating_cash_flow_ttm", "capex_ttm"):
        replaced[c] = F.col(f"s_{c}")
    mcap, pe, pb = valuation(F.col("close"), F.col("shares_outstanding"), F.col("s_eps_basic_ttm"),
                             F.col("s_stockholders_equity"))
    replaced.update({"market_cap": mcap, "pe_ratio": pe, "pb_ratio": pb})
    cols = []
    for name in SNAPSHOT_COLUMNS:
        cols.append(replaced[name].alias(name) if name in replaced else F.col(name))
    return j.select(*cols)


def strict_point_in_time_snapshot(requests: DataFrame, tables: StoreTables, gap_days: int = 10) -> DataFrame:
    """Strict snapshot of every request; unmatched requests get defaults."""
    ans = strict_snapshot_keys(distinct_keys(requests), tables, gap_days)
    return _defaults_for(requests.select("request_id", "ticker", "as_of_date"), ans, ["request_id"])


def strict_snapshots_for(keys: DataFrame, tables: StoreTables, gap_days: int = 10) -> DataFrame:
    k = distinct_keys(keys)
    return _defaults_for(k, strict_snapshot_keys(k, tables, gap_days), []).select(*SNAPSHOT_COLUMNS)


def changed_fields(requests: DataFrame, default: DataFrame, strict: DataFrame) -> DataFrame:
    """Per snapshot field, how many requests get another value under the no-lookahead rules.

    ``default`` and ``strict`` hold both snapshots of each distinct key; a key
    counts once for every request that asks it.  Requests without a ticker or date
    get the same defaults either way.  Doubles differ beyond a relative 1e-9; null
    differs from any value.
    """
    fields = [f for f in SNAPSHOT_SCHEMA.fields if f.name not in ("ticker", "as_of_date")]
    key = ["ticker", "as_of_date"]
    both = default.select(*key, F.struct(*[f.name for f in fields]).alias("a")).join(
        strict.select(*key, F.struct(*[f.name for f in fields]).alias("b")), key)

    def differs(f) -> Column:
        a, b = F.col(f"a.{f.name}"), F.col(f"b.{f.name}")
        if f.dataType.typeName() != "double":
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(near & ~F.isnan(a) & ~F.isnan(b), F.lit(False)))

    counts = (
        requests.groupBy(*key).agg(F.count("*").alias("n"))
        .join(both, key, "left")
        .agg(F.sum("n").alias("requests"),
             *[F.sum(F.when(F.col("a").isNotNull() & differs(f), F.col("n")).otherwise(0)).alias(f.name) for f in fields])
    )
    per_field = F.explode(F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("differing")) for f in fields]))
    return counts.select(F.coalesce("requests", F.lit(0)).alias("requests"), per_field.alias("f")).select(
        "f.field", "requests", F.coalesce("f.differing", F.lit(0)).alias("differing"))


def stale_prices(keys: DataFrame, prices: DataFrame, max_sessions: int = 5) -> DataFrame:
    """Keys whose last bar trails the market by more than ``max_sessions`` sessions.

    Sessions are the distinct stored dates of any ticker.  Each session gets
    its position in that calendar (one ordered pass over at most one row
    per day); the staleness of a key is the position of the market's last
    session on its date minus that of its own last bar.  Keys with no bar
    at all are reported with null bar date and staleness.
    """
    sessions = prices.select("date").distinct()
    w = Window.orderBy("date")
    indexed = sessions.select("date", F.row_number().over(w).alias("pos"))
    bar = price_and_last_date(keys, prices).drop("last_date")
    d = keys.select("as_of_date").distinct().withColumn("_all", F.lit(0))
    cal = indexed.withColumn("_all", F.lit(0))
    market = asof_backward(d, cal, ["_all"], "as_of_date", "date", ["pos"], "m").select(
        "as_of_date", F.col("m.pos").alias("market_pos")
    )
    j = (
        bar.join(market, "as_of_date", "left")
        .join(indexed.withColumnRenamed("date", "bar_date").withColumnRenamed("pos", "bar_pos"),
              F.col("bar.bar_date") == F.col("bar_date"), "left")
    )
    stale = F.col("market_pos") - F.col("bar_pos")
    return j.where(F.col("bar").isNull() | (stale > max_sessions)).select(
        "as_of_date",
        "ticker",
        F.col("bar.bar_date").alias("bar_date"),
        stale.cast("int").alias("sessions_stale"),
    )
