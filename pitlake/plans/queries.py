"""Named queries over a data root of landed tables.

Each function takes ``(spark, root)`` -- ``root`` is the folder holding the
landed Parquet tables -- and returns a DataFrame; parameters have the
defaults described in the docstrings.  They compose the operators of
``pitlake.operators`` over the stored forms of the landed tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import month_ends
from pitlake.operators import fundamentals as fu
from pitlake.operators import membership as mb
from pitlake.operators import prices as pr
from pitlake.operators import snapshot as sn
from pitlake.operators.backtest import index_level, survivor_returns, value_groups
from pitlake.plans.landed import Landed
from pitlake.schemas import TTM_FIELDS
from pitlake.session import materialize
from pitlake.sources.landed import read_numeric_facts as read_facts
from pitlake.sources.pages import change_reasons, extract_change_tables, newest_page, normalize_changes

# Default request date of the single-date reports.
DEFAULT_AS_OF = dt.date(2019, 12, 31)
# Default calendar of the panel reports: every month end of the price history.
PANEL_START, PANEL_END = "2000-01-31", "2025-12-31"


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


# ---------------------------------------------------------------- prices


def process_prices(spark: SparkSession, root: str, adjust_as_of=None) -> DataFrame:
    """Stored prices: cleaned, one bar per ticker and session, adjusted, flagged."""
    return Landed(spark, root).prices(adjust_as_of)


def flag_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose close moved over 50% from the previous bar on a day without a split."""
    return pr.flagged_gaps(Landed(spark, root).raw_bars())


def split_factors(spark: SparkSession, root: str, as_of_date=None) -> DataFrame:
    """Cumulative split divisor before each known split date (all splits when as_of_date is None)."""
    return pr.split_factors(Landed(spark, root).splits(), as_of_date)


def adjust_close(spark: SparkSession, root: str, adjust_as_of=None) -> DataFrame:
    """Closes of the whole stored history adjusted for splits known on ``adjust_as_of``."""
    lt = Landed(spark, root)
    p = lt.prices().select("ticker", "date", "close_unadj")
    return pr.adjust(p, lt.splits(), adjust_as_of).select("ticker", "date", "close_unadj", "close_adj")


def adjusted_price_history(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF) -> DataFrame:
    """The close history up to ``as_of_date`` adjusted only for splits known then."""
    lt = Landed(spark, root)
    return pr.adjusted_history(lt.prices(), lt.splits(), _date(as_of_date))


def total_return_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily growth of one unit of money in each ticker since its first bar, dividends reinvested."""
    lt = Landed(spark, root)
    return pr.total_return(lt.prices(), lt.dividends()).select("ticker", "date", "total_return")


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored bar of every ticker."""
    return pr.latest_bar(Landed(spark, root).prices())


def price_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last stored bar date and bar count per ticker."""
    return pr.price_date_range(Landed(spark, root).prices())


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    """Split events as (date, split_ratio, ticker) by New York session date."""
    return Landed(spark, root).splits()


def read_dividends(spark: SparkSession, root: str) -> DataFrame:
    """Dividend events as (date, dividend_amount, ticker)."""
    return Landed(spark, root).dividends()


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each landing batch processed on its own, all batches together without dedupe."""
    lt = Landed(spark, root)
    return pr.process_batches(lt.raw_bars(), lt.splits())


# ---------------------------------------------------------------- price lookups


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the last stored bar on or before its date, however old; no row without one."""
    lt = Landed(spark, root)
    req = lt.requests()
    m = sn.price_and_last_date(sn.distinct_keys(req), lt.prices())
    return req.join(m.where(F.col("bar").isNotNull()), ["ticker", "as_of_date"]).select(
        "request_id", "ticker", "as_of_date",
        "bar.bar_date", "bar.open", "bar.high", "bar.low", "bar.close_unadj", "bar.close_adj", "bar.volume",
    )


def price_status(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the snapshot's price fields, trading-day flag and stale-price warning."""
    lt = Landed(spark, root)
    req = lt.requests()
    m = sn.price_and_last_date(sn.distinct_keys(req), lt.prices())
    j = req.join(m, ["ticker", "as_of_date"], "left")
    cols = sn.price_fields(F.col("bar"), F.col("as_of_date"))
    return j.select("request_id", *cols).select(
        "request_id", "close", "close_adj", "open", "high", "low", "volume",
        "has_price", "is_trading_day", "data_warnings",
    )


def delisting_status(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the ticker's last bar date over the whole store and whether it precedes the date."""
    lt = Landed(spark, root)
    req = lt.requests()
    m = sn.price_and_last_date(sn.distinct_keys(req), lt.prices())
    j = req.join(m, ["ticker", "as_of_date"], "left")
    has = F.col("bar").isNotNull()
    return j.select(
        "request_id",
        F.when(has, F.col("last_date")).alias("last_trading_date"),
        F.coalesce(has & (F.col("last_date") < F.col("as_of_date")), F.lit(False)).alias("is_delisted"),
    )


def strict_delisting(spark: SparkSession, root: str, gap_days: int = 10) -> DataFrame:
    """Per request, last bar up to its date; delisted when it trails the market by over gap_days."""
    lt = Landed(spark, root)
    req = lt.requests()
    keys = sn.distinct_keys(req)
    m = sn.price_and_last_date(keys, lt.prices())
    mk = sn.market_last_dates(keys, pr.clean_bars(lt.raw_bars()))
    j = req.join(m, ["ticker", "as_of_date"], "left").join(mk, "as_of_date", "left")
    last = F.col("bar.bar_date")
    return j.select(
        "request_id",
        last.alias("last_trading_date"),
        F.coalesce(
            last.isNotNull() & (F.datediff(F.col("market_last"), last) > gap_days), F.lit(False)
        ).alias("is_delisted"),
    )


# ---------------------------------------------------------------- membership


def extract_change_tables_query(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page's change table rows with spans expanded, as text cells."""
    return extract_change_tables(Landed(spark, root).pages())


def normalize_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of every stored page with named columns, parsed dates and clean tickers."""
    return normalize_changes(extract_change_tables(Landed(spark, root).pages()))


def membership_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Half-open membership spells from the newest page's change log."""
    return Landed(spark, root).spells()


def was_member(spark: SparkSession, root: str) -> DataFrame:
    """Per request, whether its ticker was an index member on its date."""
    ms = membership_spell(spark, root)
    return ms.select("request_id", F.col("in_sp500").alias("was_member"))


def membership_spell(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the membership flag and the covering spell's entry and exit dates."""
    lt = Landed(spark, root)
    req = lt.requests()
    sp = mb.membership_spell(sn.distinct_keys(req), lt.spells())
    j = req.join(sp, ["ticker", "as_of_date"], "left")
    return j.select(
        "request_id",
        F.coalesce("in_sp500", F.lit(False)).alias("in_sp500"),
        "sp500_entry_date",
        "sp500_exit_date",
    )


def constituents_on(spark: SparkSession, root: str, dates: Sequence | None = None) -> DataFrame:
    """All index members on each date (default every month end 2000-01-31 to 2025-12-31)."""
    lt = Landed(spark, root)
    d = mb.dates_frame(spark, dates or month_ends(PANEL_START, PANEL_END))
    return mb.constituents_on(d, lt.spells())


def limit_universe(spark: SparkSession, root: str, n: int = 40) -> DataFrame:
    """The first ``n`` ever-member tickers in ticker order."""
    return mb.limit_universe(Landed(spark, root).spells(), n)


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker with a stored price and every ticker ever in the index, by source."""
    lt = Landed(spark, root)
    p = lt.prices().select(F.lit("prices").alias("source"), "ticker")
    m = lt.spells().select(F.lit("membership").alias("source"), "ticker")
    return p.unionByName(m).distinct()


def index_turnover_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year and stated reason, how many tickers entered and left the index."""
    rows = materialize(spark, extract_change_tables(newest_page(Landed(spark, root).pages())), "change-rows")
    return mb.turnover_by_reason(mb.spells_with_rows(normalize_changes(rows)), change_reasons(rows).drop("page_id"))


def membership_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Tickers that only the historical constituent lists or only the timeline has, per list."""
    lt = Landed(spark, root)
    return mb.compare_constituents(lt.table("constituent_lists"), lt.spells())


def index_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year: spells entering and leaving, and members on December 31."""
    return mb.index_turnover(Landed(spark, root).spells())


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every ever-member ticker, how many raw bars landed for it (exact ticker text)."""
    lt = Landed(spark, root)
    tickers = lt.spells().select("ticker").distinct()
    counts = lt.table("price_bars").groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    return tickers.join(counts, "ticker", "left").select(
        "ticker",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        (F.coalesce("bars", F.lit(0)) > 0).alias("has_bars"),
    )


def member_last_close(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF) -> DataFrame:
    """For each index member on a date, the last known unadjusted close and its bar date."""
    lt = Landed(spark, root)
    d = mb.dates_frame(spark, [_date(as_of_date)])
    members = mb.constituents_on(d, lt.spells())
    m = sn.price_and_last_date(members, lt.prices())
    return m.select("ticker", F.col("bar.bar_date").alias("bar_date"), F.col("bar.close_unadj").alias("close"))


# ---------------------------------------------------------------- fundamentals


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The filing index with its declared columns, bound by name."""
    return Landed(spark, root).submissions()


def read_numeric_facts(spark: SparkSession, root: str) -> DataFrame:
    """Numeric facts with the six declared columns plus the data set."""
    return Landed(spark, root).numeric_facts()


def read_cik_map(spark: SparkSession, root: str) -> DataFrame:
    """Registry documents exploded to one row per entry with its position."""
    return Landed(spark, root).cik_map()


def build_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """As-filed fundamentals: kept facts joined to kept filings of the same data set."""
    return Landed(spark, root).fundamentals()


def restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """Every later change of a company-wide fact: what was filed before, what replaced it and when."""
    lt = Landed(spark, root)
    company_wide = lt.table("filing_facts").where(F.col("segments").isNull() & F.col("coreg").isNull())
    return fu.restatements(fu.build_fundamentals(lt.submissions(), read_facts(company_wide)))


def facts_as_known(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF) -> DataFrame:
    """Every company fact as known on a date; a later filing replaces earlier ones."""
    return fu.facts_as_known(Landed(spark, root).fundamentals(), _date(as_of_date))


def fundamentals_history(spark: SparkSession, root: str) -> DataFrame:
    """Per (cik, filing date), the fundamentals state a snapshot shows from that day on."""
    return fu.fundamentals_history(Landed(spark, root).fundamentals()).drop("latest_filing_date")


def _request_cik(lt: Landed) -> DataFrame:
    return lt.requests().join(fu.resolve_cik(lt.cik_map()), "ticker", "left")


def resolve_cik(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the company id of its ticker from today's registry."""
    return _request_cik(Landed(spark, root)).select("request_id", "cik")


def _request_states(lt: Landed, fund: DataFrame, states: DataFrame) -> DataFrame:
    rc = _request_cik(lt)
    st = fu.request_state(rc, states)
    return rc.join(st, ["cik", "as_of_date"]).select("request_id", "cik", "as_of_date", "state_date")


def recent_filings(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the eight newest distinct filings of its company known on its date."""
    lt = Landed(spark, root)
    fund = lt.fundamentals()
    states = fu.filing_states(fund)
    rs = _request_states(lt, fund, states)
    return rs.join(fu.state_recent_filings(states), ["cik", "state_date"]).select(
        "request_id", "rank", "adsh", "filed_date", "period_date", "form"
    )


def recent_flow_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the quarterly and annual flow facts of its recent filings."""
    lt = Landed(spark, root)
    fund = lt.fundamentals()
    states = fu.filing_states(fund)
    rs = _request_states(lt, fund, states)
    return rs.join(fu.state_flow_facts(states, fund), ["cik", "state_date"]).select(
        "request_id", "adsh", "tag", "qtrs", "filed_date", "period_date", "fact_date", "value"
    )


def recent_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Per request and flow tag, one quarterly fact per period, the four newest periods."""
    lt = Landed(spark, root)
    fund = lt.fundamentals()
    states = fu.filing_states(fund)
    rs = _request_states(lt, fund, states)
    return rs.join(fu.state_quarters(states, fund), ["cik", "state_date"]).select(
        "request_id", "tag", "rank", "period_date", "value"
    )


def ttm(spark: SparkSession, root: str) -> DataFrame:
    """Per request and flow tag, the trailing-twelve-month value."""
    lt = Landed(spark, root)
    fund = lt.fundamentals()
    states = fu.filing_states(fund)
    rs = _request_states(lt, fund, states)
    return rs.join(fu.state_ttm(states, fund), ["cik", "state_date"]).select("request_id", "tag", "ttm")


def _request_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    lt = Landed(spark, root)
    req = lt.requests()
    tables = sn.StoreTables(
        prices=None, spells=None, cik_map=lt.cik_map(), fundamentals=lt.fundamentals()
    )
    kf = sn.key_fundamentals(sn.distinct_keys(req), tables)
    return req.join(kf, ["ticker", "as_of_date"], "left")


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    """Per request, provenance of the newest known filing and whether fundamentals exist."""
    j = _request_fundamentals(spark, root)
    return j.select(
        "request_id", "latest_filing_adsh", "latest_filing_date", "latest_period_end", "latest_form",
        F.col("latest_filing_adsh").isNotNull().alias("has_fundamentals"),
    )


def ttm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the seven TTM snapshot fields."""
    return _request_fundamentals(spark, root).select(
        "request_id", "revenue_ttm", "net_income_ttm", "eps_basic_ttm", "eps_diluted_ttm",
        "operating_income_ttm", "operating_cash_flow_ttm", "capex_ttm",
    )


def balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per request, five balance-sheet fields from the newest known filing."""
    return _request_fundamentals(spark, root).select(
        "request_id", "total_assets", "total_liabilities", "stockholders_equity",
        "cash_and_equivalents", "long_term_debt",
    )


def shares_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the newest known share count of the company, truncated."""
    return _request_fundamentals(spark, root).select("request_id", "shares_outstanding")


def free_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per request, TTM operating cash flow minus absolute capital expenditure."""
    return _request_fundamentals(spark, root).select("request_id", "free_cash_flow_ttm")


def valuation_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per request, market capitalization, P/E and P/B from the unadjusted close."""
    lt = Landed(spark, root)
    req = lt.requests()
    keys = sn.distinct_keys(req)
    tables = lt.tables_for(keys)
    found = sn.price_and_last_date(keys, tables.prices).join(sn.key_fundamentals(keys, tables), ["ticker", "as_of_date"])
    inputs = [F.col(c) for c in ("bar.close_unadj", "shares_outstanding", "eps_basic_ttm", "stockholders_equity")]
    return req.join(found.select("ticker", "as_of_date", *sn.valuation(*inputs)), ["ticker", "as_of_date"], "left").select(
        "request_id", "market_cap", "pe_ratio", "pb_ratio")


# ---------------------------------------------------------------- snapshots


def point_in_time_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The 38-field snapshot of every lookup request."""
    lt = Landed(spark, root)
    return sn.point_in_time_snapshot(lt.requests(), lt.tables_for(sn.distinct_keys(lt.requests())))


def universe_snapshot(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF,
                      universe: str = "sp500") -> DataFrame:
    """Snapshots of every index member (``sp500``) or every priced ticker (``all``) on a date."""
    if universe == "all":
        return universe_snapshot_all(spark, root, as_of_date)
    if universe != "sp500":
        raise ValueError(f"unknown universe {universe!r}; use 'sp500' or 'all'")
    return snapshot_panel(spark, root, [_date(as_of_date)])


def universe_snapshot_all(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF) -> DataFrame:
    """Snapshots of every ticker with any stored price, on a date."""
    lt = Landed(spark, root)
    keys = pr.clean_bars(lt.raw_bars()).select("ticker").distinct().withColumn("as_of_date", F.lit(_date(as_of_date)))
    return sn.snapshots_for(keys, lt.tables_for(keys))


def snapshot_panel(spark: SparkSession, root: str, dates: Sequence | None = None) -> DataFrame:
    """Index-member snapshots for every date of a calendar (default month ends 2000-2025)."""
    lt = Landed(spark, root)
    keys = lt.members_on(mb.dates_frame(spark, dates or month_ends(PANEL_START, PANEL_END)))
    return sn.snapshots_for(keys, lt.tables_for(keys))


def top_market_cap(spark: SparkSession, root: str, dates: Sequence | None = None, k: int = 10) -> DataFrame:
    """The k largest index members by market capitalization on each calendar date."""
    panel = snapshot_panel(spark, root, dates or month_ends("2010-01-31", PANEL_END))
    w = Window.partitionBy("as_of_date").orderBy(F.col("market_cap").desc(), F.col("ticker"))
    return (
        panel.where(F.col("market_cap").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("as_of_date", F.col("rank").cast("int"), "ticker", "market_cap")
    )



# ---------------------------------------------------------------- strict mode


def strict_ttm(spark: SparkSession, root: str) -> DataFrame:
    """Per request and flow tag, the no-lookahead TTM that prefers the newest information."""
    from pitlake.operators.strict import strict_ttm_for_keys

    lt = Landed(spark, root)
    rc = _request_cik(lt)
    per = strict_ttm_for_keys(rc, lt.fundamentals())
    return rc.join(per, ["cik", "as_of_date"]).select("request_id", "tag", "ttm")


def strict_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per request, each balance tag's newest period as known on the date."""
    from pitlake.operators.asof import asof_backward
    from pitlake.operators.strict import strict_balance_states

    lt = Landed(spark, root)
    rc = _request_cik(lt)
    st = strict_balance_states(lt.fundamentals())
    fields = [c for c in st.columns if c not in ("cik", "state_date")]
    m = asof_backward(
        rc.select("cik", "as_of_date").where(F.col("cik").isNotNull() & F.col("as_of_date").isNotNull()).distinct(),
        st, ["cik"], "as_of_date", "state_date", fields, "b",
    )
    return rc.join(m, ["cik", "as_of_date"], "left").select("request_id", *[F.col(f"b.{c}").alias(c) for c in fields])


def strict_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every request's snapshot under the no-lookahead rules."""
    lt = Landed(spark, root)
    return sn.strict_point_in_time_snapshot(lt.requests(), lt.tables_for(sn.distinct_keys(lt.requests())))


def strict_universe_all(spark: SparkSession, root: str, as_of_date=DEFAULT_AS_OF) -> DataFrame:
    """Strict snapshots of every ticker that had traded by the date."""
    lt = Landed(spark, root)
    d = _date(as_of_date)
    traded = pr.clean_bars(lt.raw_bars()).where(F.col("date") <= F.lit(d))
    keys = traded.select("ticker").distinct().withColumn("as_of_date", F.lit(d))
    return sn.strict_snapshots_for(keys, lt.tables_for(keys))


def lookahead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot field, how many requests get another value under the no-lookahead rules.

    Tells which stored fields a backtest must not trust.
    """
    lt = Landed(spark, root)
    keys = sn.distinct_keys(lt.requests())
    tables = lt.tables_for(keys)
    default = materialize(spark, sn.snapshot_keys(keys, tables), "snapshots")
    return sn.changed_fields(lt.requests(), default, sn.strict_snapshot_keys(keys, tables, base=default))


def value_backtest(spark: SparkSession, root: str, dates: Sequence | None = None) -> DataFrame:
    """Mean return of index members in five groups by earnings yield, per holding period.

    Members on each rebalance date (default every month end from 2010 on) are
    ranked by earnings per share as known then over their last close, and held
    until the next date.  Group 1 has the highest yields, group 0 the members
    without one.  Removed and delisted members stay in, at their last price.
    """
    lt = Landed(spark, root)
    days = sorted(_date(d) for d in dates or month_ends("2010-01-31", PANEL_END))
    periods = spark.createDataFrame(list(zip(days, days[1:])), "as_of_date date, next_date date")
    members = materialize(spark, mb.constituents_on(periods, lt.spells()).join(periods, "as_of_date"), "members")
    bars = lt.raw_bars().join(members.select("ticker").distinct(), "ticker", "left_semi")
    returns = pr.total_return(pr.process_prices(bars, lt.splits()), lt.dividends())
    eps = lt.fundamentals().where(F.col("tag") == TTM_FIELDS["eps_basic_ttm"])
    return value_groups(members, returns, fu.resolve_cik(lt.cik_map()), eps)


def stale_member_prices(spark: SparkSession, root: str, dates: Sequence | None = None,
                        max_sessions: int = 5) -> DataFrame:
    """Index members whose last price trails the market by more than ``max_sessions`` sessions.

    A data-quality report over a calendar of dates (default every month end
    2000-2025): these are the members whose snapshots carry a stale-price
    warning for more than a few sessions, or have no price at all.
    """
    lt = Landed(spark, root)
    prices = lt.prices()
    d = mb.dates_frame(spark, dates or month_ends(PANEL_START, PANEL_END))
    return sn.stale_prices(mb.constituents_on(d, lt.spells()), prices, max_sessions)


def survivorship_bias(spark: SparkSession, root: str, dates: Sequence | None = None) -> DataFrame:
    """What a backtest gains by taking the index members of the last date for the past.

    Returns per holding period (default every month from 2000 on) of the members as
    they were, and of today's list held throughout.
    """
    lt = Landed(spark, root)
    days = sorted(_date(d) for d in dates or month_ends(PANEL_START, PANEL_END))
    periods = spark.createDataFrame(list(zip(days, days[1:])), "as_of_date date, next_date date")
    members = lt.members_on(mb.dates_frame(spark, days))
    last = members.where(F.col("as_of_date") == F.lit(days[-1])).select("ticker")
    survivors = last.select("ticker", F.explode(F.lit(days[:-1]).cast("array<date>")).alias("as_of_date"), F.lit(True).alias("survivor"))
    both = members.withColumn("member", F.lit(True)).join(survivors, ["ticker", "as_of_date"], "full").join(periods, "as_of_date")
    held = materialize(spark, both.fillna(False, ["member", "survivor"]), "held")
    bars = lt.raw_bars().join(held.select("ticker").distinct(), "ticker", "left_semi")
    returns = pr.total_return(pr.process_prices(bars, lt.splits()), lt.dividends())
    return survivor_returns(held, returns, periods.select("as_of_date"))


def index_level_history(spark: SparkSession, root: str, first_date="2010-01-01") -> DataFrame:
    """Daily level of the capitalization-weighted index of the members of each day, delisted ones included."""
    lt = Landed(spark, root)
    days = pr.clean_bars(lt.raw_bars()).select(F.col("date").alias("as_of_date")).where(F.col("as_of_date") >= F.lit(_date(first_date))).distinct()
    # One row for each session.
    following = F.lead("as_of_date").over(Window.partitionBy(F.lit(0)).orderBy("as_of_date"))
    sessions = materialize(spark, days.withColumn("next_date", following), "sessions")
    members = lt.members_on(sessions)
    tables = lt.tables_for(members)
    shares = sn.key_fundamentals(members, tables).select("ticker", "as_of_date", "shares_outstanding")
    returns = pr.total_return(tables.prices, lt.dividends())
    return index_level(members.join(sessions, "as_of_date"), returns, shares, sessions)


def quarterly_statements(spark: SparkSession, root: str, as_of_date="2025-12-31") -> DataFrame:
    """Income and cash flow of every company for single quarters, derived where filings give longer periods only."""
    lt = Landed(spark, root)
    whole = lt.table("filing_facts").where("segments is null and coreg is null")
    return fu.quarterly_statements(fu.build_fundamentals(lt.submissions(), read_facts(whole)), _date(as_of_date))


def dated_cik_map(spark: SparkSession, root: str) -> DataFrame:
    """Company behind each index membership spell, found by the name under which it was added."""
    lt = Landed(spark, root)
    return mb.spell_companies(lt.changes(), lt.submissions(), fu.resolve_cik(lt.cik_map()))


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every split with both vendor sources' ratios and whether the bars around it are as traded."""
    lt = Landed(spark, root)
    return pr.split_audit(lt.prices(), lt.raw_bars(), lt.splits())
