"""As-filed fundamentals: filing/fact join, filing states, TTM, balance sheet, shares.

Fundamentals visible to a snapshot change only on a company's filing
dates.  So instead of evaluating every request against the filing
history, the heavy work builds one *state* per (cik, filing date):

* the eight newest filings known that day (a bounded 8-row window over the
  company's filings, in filing order),
* their flow facts reduced to at most one annual and one quarterly
  candidate per (filing, tag) *before* the state expansion, so facts are
  aggregated once per filing and only small per-filing rows are fanned out,
* the balance sheet of the newest filing and the newest share count.

Requests then meet states through one backward as-of join on
(cik, date).  The work grows with filings and facts, not with requests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import yyyymmdd_to_date
from pitlake.operators.asof import asof_backward
from pitlake.schemas import (
    BALANCE_FIELDS,
    DEBT_ALT_TAG,
    DEBT_TAG,
    DEFAULT_FORMS,
    DEFAULT_TAGS,
    FLOW_TAGS,
    FUNDAMENTALS_COLUMNS,
    RECENT_FILINGS,
    REVENUE_ALT_TAG,
    REVENUE_TAG,
    SHARES_TAG,
    TTM_FIELDS,
)

# Quarterly periods summed into a trailing-twelve-month value.
TTM_QUARTERS = 4


def build_fundamentals(
    submissions: DataFrame,
    facts: DataFrame,
    forms: Iterable[str] = DEFAULT_FORMS,
    tags: Iterable[str] = DEFAULT_TAGS,
) -> DataFrame:
    """Kept facts joined to kept filings of the same data set, with real dates.

    Both sides are filtered before the join (the filters reach the scans);
    the filing side is small and adaptive execution broadcasts it when its
    measured size allows, else the join is a sort-merge on adsh.
    """
    s = submissions.where(F.col("form").isin(list(forms))).select(
        "adsh", "source_quarter", "cik", "name", "form", "period", "filed"
    )
    f = facts.where(F.col("tag").isin(list(tags))).select(
        "adsh", "source_quarter", "tag", "ddate", "qtrs", "uom", "value"
    )
    j = f.join(s, ["adsh", "source_quarter"])
    return j.select(
        "adsh",
        "cik",
        "name",
        yyyymmdd_to_date("filed").alias("filed_date"),
        yyyymmdd_to_date("period").alias("period_date"),
        "form",
        F.col("form").endswith("/A").alias("is_amendment"),
        "tag",
        F.col("qtrs").cast("tinyint").alias("qtrs"),
        "uom",
        "value",
        yyyymmdd_to_date("ddate").alias("fact_date"),
        F.col("source_quarter").alias("quarter"),
    ).select(*FUNDAMENTALS_COLUMNS)


# ---------------------------------------------------------------- states


def filing_states(fund: DataFrame, recent: int = RECENT_FILINGS) -> DataFrame:
    """One row per (cik, state_date): the ``recent`` newest filings known that day.

    Filings are the distinct (adsh, filed_date, period_date, form) of a
    company; newest means greatest (filed_date, period_date, adsh).  A
    filing with no filed date is never known.  ``recent`` is an array in
    ascending order, so its last element is the newest filing.
    """
    filings = (
        fund.where(F.col("filed_date").isNotNull() & F.col("cik").isNotNull())
        .select("cik", "adsh", "filed_date", "period_date", "form")
        .distinct()
    )
    order = [F.col("filed_date"), F.col("period_date").asc_nulls_first(), F.col("adsh")]
    w = Window.partitionBy("cik").orderBy(*order).rowsBetween(-(recent - 1), Window.currentRow)
    last_of_day = Window.partitionBy("cik", "filed_date").orderBy(
        F.col("period_date").desc_nulls_last(), F.col("adsh").desc()
    )
    return (
        filings.withColumn(
            "recent", F.collect_list(F.struct("filed_date", "period_date", "adsh", "form")).over(w)
        )
        .withColumn("_rn", F.row_number().over(last_of_day))
        .where("_rn = 1")
        .select("cik", F.col("filed_date").alias("state_date"), "recent")
    )


def state_recent_filings(states: DataFrame) -> DataFrame:
    """States exploded to (cik, state_date, rank, adsh, filed_date, period_date, form); rank 1 newest."""
    return states.select(
        "cik", "state_date", F.size("recent").alias("_n"), F.posexplode("recent").alias("_pos", "f")
    ).select(
        "cik",
        "state_date",
        (F.col("_n") - F.col("_pos")).cast("int").alias("rank"),
        "f.adsh",
        "f.filed_date",
        "f.period_date",
        "f.form",
    )


def _state_adshs(states: DataFrame) -> DataFrame:
    return state_recent_filings(states).select("cik", "state_date", "adsh").distinct()


def flow_candidates(fund: DataFrame) -> DataFrame:
    """Per (adsh, filed_date, period_date, tag) of the flow tags: the best annual and quarterly fact.

    Within one filing row set the period and filing dates are fixed, so the
    ordering used later reduces to (fact_date, value); comparative rows of
    the same filing collapse here, before any fan-out.
    """
    f = fund.where(F.col("tag").isin(list(FLOW_TAGS)) & F.col("qtrs").isin(1, 4))
    fv = F.struct("fact_date", "value")
    return f.groupBy("adsh", "filed_date", "period_date", "tag").agg(
        F.max(F.when(F.col("qtrs") == 4, fv)).alias("annual"),
        F.max(F.when(F.col("qtrs") == 1, fv)).alias("quarter"),
    )


def state_ttm(states: DataFrame, fund: DataFrame) -> DataFrame:
    """Per (cik, state_date, tag) with any flow fact in the recent filings: the TTM value.

    The newest annual fact wins if there is any (by period, filing date,
    adsh, fact date, value); else the four newest quarterly periods are
    summed (non-null values; null if all are null); fewer than four give null.
    """
    per_period = (
        _state_adshs(states)
        .join(flow_candidates(fund), "adsh")
        .groupBy("cik", "state_date", "tag", "period_date")
        .agg(*[
            F.max(F.when(F.col(kind).isNotNull(), F.struct("filed_date", "adsh", f"{kind}.fact_date", f"{kind}.value"))).alias(kind)
            for kind in ("annual", "quarter")
        ])
    )
    per_tag = per_period.groupBy("cik", "state_date", "tag").agg(
        F.max(F.when(F.col("annual").isNotNull(), F.struct("period_date", "annual"))).alias("newest"),
        F.slice(
            F.sort_array(
                F.collect_list(F.when(F.col("quarter").isNotNull(), F.struct("period_date", F.col("quarter.value").alias("value")))),
                asc=False,
            ),
            1,
            TTM_QUARTERS,
        ).alias("quarters"),
    )
    vals = F.transform("quarters", lambda q: q["value"])
    nonnull = F.filter(vals, lambda v: v.isNotNull())
    qsum = F.when(
        F.size("quarters") >= TTM_QUARTERS,
        F.when(F.size(nonnull) > 0, F.aggregate(nonnull, F.lit(0.0), lambda acc, v: acc + v)),
    )
    return per_tag.select(
        "cik",
        "state_date",
        "tag",
        F.when(F.col("newest").isNotNull(), F.col("newest.annual.value")).otherwise(qsum).alias("ttm"),
    )


def state_quarters(states: DataFrame, fund: DataFrame) -> DataFrame:
    """Per (cik, state_date, tag): the four newest quarterly periods, rank 1 newest."""
    cand = _state_adshs(states).join(flow_candidates(fund), "adsh").where(F.col("quarter").isNotNull())
    per_period = cand.groupBy("cik", "state_date", "tag", "period_date").agg(
        F.max(
            F.struct(
                "filed_date", "adsh",
                F.col("quarter.fact_date").alias("fact_date"),
                F.col("quarter.value").alias("value"),
            )
        ).alias("q")
    )
    w = Window.partitionBy("cik", "state_date", "tag").orderBy(F.col("period_date").desc_nulls_last())
    return (
        per_period.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TTM_QUARTERS)
        .select("cik", "state_date", "tag", F.col("rank").cast("int"), "period_date", F.col("q.value").alias("value"))
    )


def state_flow_facts(states: DataFrame, fund: DataFrame) -> DataFrame:
    """Raw flow facts (qtrs 1 or 4, eight flow tags) of each state's recent filings; repeats kept."""
    f = fund.where(F.col("tag").isin(list(FLOW_TAGS)) & F.col("qtrs").isin(1, 4)).select(
        "adsh", "tag", "qtrs", "filed_date", "period_date", "fact_date", "value"
    )
    return _state_adshs(states).join(f, "adsh")


def _ttm_fields(ttm: DataFrame) -> DataFrame:
    """Per state, the seven TTM snapshot fields; revenue falls back only when Revenues has no facts."""
    def tag_ttm(tag: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.col("ttm")))

    def tag_present(tag: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.lit(1)))

    agg = ttm.groupBy("cik", "state_date").agg(
        tag_present(REVENUE_TAG).alias("_has_rev"),
        tag_ttm(REVENUE_TAG).alias("_rev"),
        tag_ttm(REVENUE_ALT_TAG).alias("_rev_alt"),
        *[tag_ttm(t).alias(name) for name, t in TTM_FIELDS.items()],
    )
    return agg.select(
        "cik",
        "state_date",
        F.when(F.col("_has_rev").isNotNull(), F.col("_rev")).otherwise(F.col("_rev_alt")).alias("revenue_ttm"),
        *TTM_FIELDS.keys(),
    )


def free_cash_flow(ocf: Column, capex: Column) -> Column:
    """Operating cash flow minus the absolute capital expenditure; null if either is null."""
    return ocf - F.abs(capex)


def balance_by_filing(fund: DataFrame) -> DataFrame:
    """Per adsh: the five balance-sheet fields from its instant facts.

    Per tag the fact with the greatest fact_date (then larger value) wins;
    long-term debt uses the noncurrent tag unless it is null, zero or absent.
    """
    tags = list(BALANCE_FIELDS.values()) + [DEBT_TAG, DEBT_ALT_TAG]
    f = fund.where((F.col("qtrs") == 0) & F.col("tag").isin(tags))

    def pick(tag: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.struct("fact_date", "value")))["value"]

    agg = f.groupBy("adsh").agg(
        *[pick(t).alias(name) for name, t in BALANCE_FIELDS.items()],
        pick(DEBT_TAG).alias("_debt"),
        pick(DEBT_ALT_TAG).alias("_debt_alt"),
    )
    debt = F.when(F.col("_debt").isNull() | (F.col("_debt") == 0), F.col("_debt_alt")).otherwise(F.col("_debt"))
    return agg.select("adsh", *BALANCE_FIELDS.keys(), debt.alias("long_term_debt"))


def _truncate(v: Column) -> Column:
    return F.when(v.isNotNull() & ~F.isnan(v), v.try_cast("bigint"))


def state_shares(states: DataFrame, fund: DataFrame) -> DataFrame:
    """Per state: the newest share count filed on or before it, from any kept filing.

    Newest is the greatest (filed_date, period_date, fact_date, value); the
    running maximum over the company's states carries it forward.
    """
    sh = (
        fund.where((F.col("tag") == SHARES_TAG) & (F.col("qtrs") == 0) & F.col("filed_date").isNotNull())
        .groupBy("cik", F.col("filed_date").alias("state_date"))
        .agg(F.max(F.struct("filed_date", "period_date", "fact_date", "value")).alias("s"))
    )
    w = Window.partitionBy("cik").orderBy("state_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        states.select("cik", "state_date")
        .join(sh, ["cik", "state_date"], "left")
        .withColumn("best", F.max("s").over(w))
        .select("cik", "state_date", _truncate(F.col("best.value")).alias("shares_outstanding"))
    )


def fundamentals_history(fund: DataFrame) -> DataFrame:
    """Per (cik, filed_date): the fundamentals a snapshot shows from that day on."""
    states = filing_states(fund)
    latest = states.select(
        "cik",
        "state_date",
        F.element_at("recent", -1).alias("f"),
    ).select(
        "cik",
        "state_date",
        F.col("f.adsh").alias("latest_filing_adsh"),
        F.col("f.filed_date").alias("latest_filing_date"),
        F.col("f.period_date").alias("latest_period_end"),
        F.col("f.form").alias("latest_form"),
    )
    ttm = _ttm_fields(state_ttm(states, fund))
    bal = balance_by_filing(fund).withColumnRenamed("adsh", "latest_filing_adsh")
    shares = state_shares(states, fund)
    out = (
        latest.join(ttm, ["cik", "state_date"], "left")
        .join(bal, "latest_filing_adsh", "left")
        .join(shares, ["cik", "state_date"], "left")
    )
    return out.select(
        "cik",
        F.col("state_date").alias("filed_date"),
        "latest_filing_adsh",
        "latest_filing_date",
        "latest_period_end",
        "latest_form",
        "revenue_ttm",
        "net_income_ttm",
        "eps_basic_ttm",
        "eps_diluted_ttm",
        "operating_income_ttm",
        "operating_cash_flow_ttm",
        "capex_ttm",
        free_cash_flow(F.col("operating_cash_flow_ttm"), F.col("capex_ttm")).alias("free_cash_flow_ttm"),
        *BALANCE_FIELDS.keys(),
        "long_term_debt",
        "shares_outstanding",
    )


FUNDAMENTAL_FIELDS = [
    "latest_filing_adsh",
    "latest_filing_date",
    "latest_period_end",
    "latest_form",
    "revenue_ttm",
    "net_income_ttm",
    "eps_basic_ttm",
    "eps_diluted_ttm",
    "operating_income_ttm",
    "operating_cash_flow_ttm",
    "capex_ttm",
    "free_cash_flow_ttm",
    *BALANCE_FIELDS.keys(),
    "long_term_debt",
    "shares_outstanding",
]


# ---------------------------------------------------------------- requests


def resolve_cik(cik_map: DataFrame) -> DataFrame:
    """Ticker -> cik from today's registry; the entry with the smallest position wins."""
    return (
        cik_map.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min(F.struct("position", "cik")).alias("m"))
        .select("ticker", F.col("m.cik").alias("cik"))
    )


def request_state(keys: DataFrame, states: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """For distinct (cik, date) keys: the company's newest state dated on or before the date."""
    k = keys.select("cik", date_col).where(F.col("cik").isNotNull() & F.col(date_col).isNotNull()).distinct()
    m = asof_backward(
        k, states.select("cik", "state_date"), ["cik"], date_col, "state_date", ["state_date"], "m"
    )
    return m.where(F.col("m").isNotNull()).select("cik", date_col, F.col("m.state_date").alias("state_date"))


def restatements(fund: DataFrame) -> DataFrame:
    """Every change of a reported fact: the filing that changed it and the one before.

    A fact is (cik, tag, qtrs, uom, fact_date).  Each filing states it once, with
    its largest value; filings follow each other by (filed_date, adsh).  Facts
    without a value or a date are left out, and a filing that repeats the value
    before it gives no row.  ``fund`` should hold company-wide facts only: those
    of a segment look like contradicting values of the same fact.
    """
    fact = ["cik", "tag", "qtrs", "uom", "fact_date"]
    stated = (
        fund.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col("filed_date").isNotNull()
                   & F.col("fact_date").isNotNull())
        .groupBy(*fact, "adsh")
        .agg(F.max("value").alias("value"), F.min("filed_date").alias("filed_date"))
    )
    w = Window.partitionBy(*fact).orderBy("filed_date", "adsh")
    return (
        stated.withColumn("previous_adsh", F.lag("adsh").over(w))
        .withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("value") != F.col("previous_value"))
        .select(*fact, F.row_number().over(w).alias("revision"), "adsh", "filed_date", "value", "previous_adsh",
                "previous_value")
    )


def facts_as_known(fund: DataFrame, as_of) -> DataFrame:
    """Every company fact as known on ``as_of``: the latest filing replaces earlier ones.

    One row per (cik, tag, qtrs, fact_date) from facts filed on or before
    the date; the winner has the greatest (filed_date, adsh, value).
    """
    import datetime as dt

    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    f = fund.where(
        F.col("filed_date").isNotNull() & (F.col("filed_date") <= F.lit(d)) & F.col("fact_date").isNotNull()
    )
    return (
        f.groupBy("cik", "tag", "qtrs", "fact_date")
        .agg(F.max(F.struct("filed_date", "adsh", "value")).alias("b"))
        .select("cik", "tag", "qtrs", "fact_date", F.col("b.value").alias("value"), "b.adsh", "b.filed_date")
    )


FACT = ["cik", "tag", "qtrs", "fact_date"]


def fact_versions(fund: DataFrame) -> DataFrame:
    """Every statement of a fact with the days on which it was the known one.

    One row per fact and day on which it was filed, of several filings that day
    the one with the greatest (adsh, value).  A version is known from its filing
    date up to, but not on, the fact's next one; ``known_to`` is null for the newest.
    """
    stated = fund.where(F.col("filed_date").isNotNull() & F.col("fact_date").isNotNull())
    stated = stated.groupBy(*FACT, F.col("filed_date").alias("known_from")).agg(F.max(F.struct("adsh", "value")).alias("b"))
    following = F.lead("known_from").over(Window.partitionBy(*FACT).orderBy("known_from"))
    return stated.select(*FACT, "known_from", following.alias("known_to"), "b.value", "b.adsh")


def facts_on(versions: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact as known on each ``as_of_date`` of a table of dates, in one pass over its versions.

    The distinct dates, one a day at most, go along with the plan; each version
    picks those it was known on.  Versions replaced before the first date are not
    read if they come from the store.  Adds ``as_of_date``; null dates give no rows.
    """
    days = sorted({r["as_of_date"] for r in dates.select("as_of_date").distinct().collect()} - {None})
    if not days:
        return versions.limit(0).select(F.lit(None).cast("date").alias("as_of_date"), *FACT, "value", "adsh", F.col("known_from").alias("filed_date"))
    if "until_year" in versions.columns:
        versions = versions.where(F.col("until_year") >= days[0].year)
    start, end = F.col("known_from"), F.col("known_to")
    known = F.filter(F.lit(days).cast("array<date>"), lambda day: (day >= start) & (end.isNull() | (day < end)))
    # A version gives up to one row a date, so even few of them are work for every core.
    versions = versions.repartition(8 * versions.sparkSession.sparkContext.defaultParallelism, "adsh")
    return versions.select(F.explode(known).alias("as_of_date"), *FACT, "value", "adsh", start.alias("filed_date"))


def quarterly_statements(fund: DataFrame, as_of) -> DataFrame:
    """Value of every flow tag for each single quarter, as known on ``as_of``.

    A fact over one quarter is ``reported``.  Otherwise the value is ``derived``: a
    year-to-date or annual fact less the one over a quarter less that ends 84 to 98
    days earlier, from as few quarters as possible.  Only the figures of a filing's
    own period count.  ``fund`` should hold consolidated facts alone.
    """
    value = F.col("value")
    own = fund.where((F.col("uom") == "USD") & F.col("qtrs").between(1, 4) & (F.col("fact_date") == F.col("period_date"))
                     & value.isNotNull() & ~F.isnan(value))
    known = facts_as_known(own, as_of)
    # A company's facts of one tag are bounded by its filings.
    facts = known.groupBy("cik", "tag").agg(F.collect_list(F.struct("fact_date", "qtrs", "value", "filed_date")).alias("facts"))
    ends = facts.select("cik", "tag", "facts", F.explode(F.array_distinct(F.col("facts.fact_date"))).alias("quarter_end"))

    def newest(quarters: int, first: int, last: int) -> Column:
        """The newest fact over so many quarters that ends so many days before the quarter's end."""
        return F.array_max(F.filter("facts", lambda f: (f["qtrs"] == quarters)
                                    & F.datediff("quarter_end", f["fact_date"]).between(first, last)))

    one, options = newest(1, 0, 0), []
    for n in range(2, 5):
        whole, rest = newest(n, 0, 0), newest(n - 1, 84, 98)
        options.append(F.when(whole.isNotNull() & rest.isNotNull(), F.struct(
            (whole["value"] - rest["value"]).alias("value"), F.lit("derived").alias("source"),
            F.greatest(whole["filed_date"], rest["filed_date"]).alias("known_from"))))
    reported = F.when(one.isNotNull(), F.struct(one["value"].alias("value"), F.lit("reported").alias("source"), one["filed_date"].alias("known_from")))
    return ends.withColumn("found", F.coalesce(reported, *options)).where("found is not null").select("cik", "tag", "quarter_end", "found.*")
