"""Strict (no-lookahead) fundamentals and snapshots.

Under strict rules nothing dated after a request's date may change its
answer: prices and splits up to the date, facts as known on the date with
restatements replacing earlier values, delisting judged from the market's
own calendar, and no revealed future index exit.

Facts as known change only on filing dates, so both strict fundamentals
are computed once per company filing date and then reached by a backward
as-of join, as in the default snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.operators.asof import asof_backward
from pitlake.operators.fundamentals import fact_versions
from pitlake.schemas import BALANCE_FIELDS, DEBT_ALT_TAG, DEBT_TAG, FLOW_TAGS, REVENUE_ALT_TAG, REVENUE_TAG, TTM_FIELDS

# Day spans that make a quarterly fact the same quarter a year earlier, and
# a quarter the next one after another.
YEAR_AGO_DAYS = (358, 372)
NEXT_QUARTER_DAYS = (84, 98)
TTM_QUARTERS = 4


def strict_balance_states(fund: DataFrame) -> DataFrame:
    """Per (cik, state_date): each balance tag's value at its newest period as known that day.

    Per tag the known value at the greatest fact_date is the greatest
    (fact_date, filed_date, adsh, value) over facts filed so far, so a
    running maximum over the company's filing dates gives it exactly; a
    partial or late amendment cannot blank or roll back another tag.
    """
    tags = list(BALANCE_FIELDS.values()) + [DEBT_TAG, DEBT_ALT_TAG]
    f = fund.where(
        (F.col("qtrs") == 0) & F.col("tag").isin(tags) & F.col("fact_date").isNotNull()
        & F.col("filed_date").isNotNull() & F.col("cik").isNotNull()
    )
    key = F.struct("fact_date", "filed_date", "adsh", "value")
    per_day = f.groupBy("cik", F.col("filed_date").alias("state_date")).agg(
        *[F.max(F.when(F.col("tag") == t, key)).alias(f"_{i}") for i, t in enumerate(tags)]
    )
    w = Window.partitionBy("cik").orderBy("state_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per_day.select(
        "cik", "state_date", *[F.max(f"_{i}").over(w)["value"].alias(t) for i, t in enumerate(tags)]
    )
    debt = F.col(DEBT_TAG)
    return run.select(
        "cik",
        "state_date",
        *[F.col(t).alias(name) for name, t in BALANCE_FIELDS.items()],
        F.when(debt.isNull() | (debt == 0), F.col(DEBT_ALT_TAG)).otherwise(debt).alias("long_term_debt"),
    )


def _strict_value(known: Column) -> Column:
    """TTM from the known facts of one tag, an array of (fact_date, qtrs, value) in any order."""
    def days_between(a: Column, b: Column, bounds: tuple[int, int]) -> Column:
        return F.datediff(b["fact_date"], a["fact_date"]).between(*bounds)

    def total(facts: Column) -> Column:
        return F.aggregate(facts, F.lit(0.0), lambda s, f: s + f["value"])

    annual = F.array_max(F.filter(known, lambda f: f["qtrs"] == 4))
    quarters = F.array_sort(F.filter(known, lambda f: f["qtrs"] == 1))
    later = F.filter(quarters, lambda q: q["fact_date"] > annual["fact_date"])
    year_ago = F.transform(later, lambda q: F.array_max(F.filter(quarters, lambda p: days_between(p, q, YEAR_AGO_DAYS))))
    last = F.slice(quarters, -TTM_QUARTERS, TTM_QUARTERS)
    in_a_row = F.lit(True)
    for k in range(TTM_QUARTERS - 1):
        in_a_row = in_a_row & days_between(last[k], last[k + 1], NEXT_QUARTER_DAYS)
    return (
        F.when(annual.isNotNull() & ~F.exists(year_ago, lambda p: p.isNull()), annual["value"] + total(later) - total(year_ago))
        .when((F.size(quarters) >= TTM_QUARTERS) & in_a_row, total(last))
    )


def strict_ttm_states(fund: DataFrame) -> DataFrame:
    """Per (cik, tag, filing day): the strict ``ttm`` of the facts known after that day.

    The versions of a tag's facts are gathered for each company, which its filings
    bound, and every filing day picks those in force.  ``usable`` is false on days
    after which the tag has no fact with a value.
    """
    f = fund.where(F.col("tag").isin(list(FLOW_TAGS)) & F.col("qtrs").isin(1, 4) & F.col("cik").isNotNull())
    facts = F.collect_list(F.struct("fact_date", "qtrs", "value", "known_from", "known_to")).alias("facts")
    days = fact_versions(f).groupBy("cik", "tag").agg(facts, F.collect_set("known_from").alias("days"))
    days = days.select("cik", "tag", "facts", F.explode("days").alias("state_date"))
    day = F.col("state_date")
    known = F.filter("facts", lambda v: (v["known_from"] <= day) & (v["known_to"].isNull() | (day < v["known_to"]))
                     & v["value"].isNotNull() & ~F.isnan(v["value"]))
    return days.withColumn("known", known).select(
        "cik", "tag", "state_date", _strict_value(F.col("known")).alias("ttm"), (F.size("known") > 0).alias("usable"))


def strict_ttm_for_keys(keys: DataFrame, fund: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Per distinct (cik, as_of_date) key and flow tag with a usable fact: the strict TTM."""
    st = states if states is not None else strict_ttm_states(fund)
    tags = st.select("cik", "tag").distinct()
    k = keys.select("cik", "as_of_date").where(F.col("cik").isNotNull() & F.col("as_of_date").isNotNull()).distinct()
    kt = k.join(tags, "cik")
    m = asof_backward(kt, st, ["cik", "tag"], "as_of_date", "state_date", ["ttm", "usable"], "m")
    return m.where(F.col("m.usable")).select("cik", "tag", "as_of_date", F.col("m.ttm").alias("ttm"))


def strict_ttm_fields(per_tag: DataFrame) -> DataFrame:
    """Pivot strict TTM rows to the seven snapshot fields with the revenue fallback."""
    def v(tag: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.col("ttm")))

    agg = per_tag.groupBy("cik", "as_of_date").agg(
        F.max(F.when(F.col("tag") == REVENUE_TAG, F.lit(1))).alias("_has_rev"),
        v(REVENUE_TAG).alias("_rev"),
        v(REVENUE_ALT_TAG).alias("_rev_alt"),
        *[v(t).alias(name) for name, t in TTM_FIELDS.items()],
    )
    return agg.select(
        "cik", "as_of_date",
        F.when(F.col("_has_rev").isNotNull(), F.col("_rev")).otherwise(F.col("_rev_alt")).alias("revenue_ttm"),
        *TTM_FIELDS.keys(),
    )
