import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitlake.operators import fundamentals as fu
from pitlake.schemas import FUNDAMENTALS_SCHEMA

D = dt.date


def fund(spark, rows):
    """rows: (adsh, cik, filed, period, form, tag, qtrs, value, fact_date)."""
    full = [(a, c, "Co", f, p, fm, fm.endswith("/A"), t, q, "USD", v, fd or p, "2024q1")
            for a, c, f, p, fm, t, q, v, fd in rows]
    return spark.createDataFrame(full, FUNDAMENTALS_SCHEMA)


def ttm_of(spark, rows, as_of):
    f = fund(spark, rows)
    states = fu.filing_states(f)
    st = fu.request_state(spark.createDataFrame([(1, as_of)], "cik bigint, as_of_date date"), states)
    t = st.join(fu.state_ttm(states, f), ["cik", "state_date"])
    return {r.tag: r.ttm for r in t.collect()}


def quarters(vals, start=2023):
    periods = [D(start, 3, 31), D(start, 6, 30), D(start, 9, 30), D(start, 12, 31)]
    return [(f"q{i}", 1, D(start + 1, 2, 1) + dt.timedelta(days=i), p, "10-Q", "NetIncomeLoss", 1, v, None)
            for i, (p, v) in enumerate(zip(periods, vals))]


def test_ttm_rules(spark):
    assert ttm_of(spark, quarters([10.0, 20.0, 30.0, 40.0]), D(2024, 6, 1)) == {"NetIncomeLoss": 100.0}
    assert ttm_of(spark, quarters([10.0, 20.0, 30.0]), D(2024, 6, 1)) == {"NetIncomeLoss": None}
    annual = [("k", 1, D(2024, 1, 10), D(2022, 12, 31), "10-K", "NetIncomeLoss", 4, 400.0, None)]
    assert ttm_of(spark, annual, D(2024, 6, 1)) == {"NetIncomeLoss": 400.0}
    assert ttm_of(spark, annual + quarters([90.0, 95.0, 100.0, 105.0]), D(2024, 6, 1)) == {"NetIncomeLoss": 400.0}


def test_recent_filings_keep_eight_and_gate_on_filing_date(spark):
    rows = [(f"a{i:02d}", 1, D(2020, 1, 1) + dt.timedelta(days=30 * i), D(2019, 12, 31), "10-Q", "Assets", 0, float(i), None)
            for i in range(10)]
    f = fund(spark, rows)
    states = fu.filing_states(f)
    last = states.orderBy(F.col("state_date").desc()).first()
    assert [x.adsh for x in last.recent] == [f"a{i:02d}" for i in range(2, 10)]
    hist = {r.filed_date: r.latest_filing_adsh for r in fu.fundamentals_history(f).collect()}
    assert hist[D(2020, 1, 31)] == "a01"


def test_amendment_replaces_from_its_filing_date(spark):
    rows = [("orig", 12345, D(2024, 2, 1), D(2023, 12, 31), "10-K", "NetIncomeLoss", 4, 1_000_000.0, None),
            ("amend", 12345, D(2024, 3, 15), D(2023, 12, 31), "10-K/A", "NetIncomeLoss", 4, 950_000.0, None)]
    f = fund(spark, rows)
    def known(day):
        return fu.facts_as_known(f, day).first().value
    assert known(D(2024, 3, 1)) == 1_000_000.0
    assert known(D(2024, 3, 14)) == 1_000_000.0
    assert known(D(2024, 4, 1)) == 950_000.0


def test_balance_sheet_debt_fallback_and_revenue_fallback(spark):
    rows = [
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K", "LongTermDebtNoncurrent", 0, 0.0, None),
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K", "LongTermDebt", 0, 5.0, None),
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K", "Assets", 0, 9.0, D(2022, 12, 31)),
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K", "Assets", 0, 10.0, None),
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K", "Revenues", 1, 3.0, None),
        ("f1", 7, D(2024, 2, 1), D(2023, 12, 31), "10-K",
         "RevenueFromContractWithCustomerExcludingAssessedTax", 4, 77.0, None),
    ]
    h = fu.fundamentals_history(fund(spark, rows)).first()
    assert h.long_term_debt == 5.0
    assert h.total_assets == 10.0
    assert h.revenue_ttm is None          # Revenues has facts, so no fallback
    assert h.shares_outstanding is None


@pytest.mark.slow
def test_fundamentals_match_brute_force(spark, sf001):
    """The per-filing-state plan equals a direct per-request evaluation."""
    from pitlake.plans import queries as q

    f = q.build_fundamentals(spark, sf001).toPandas()
    req = pd.read_parquet(f"{sf001}/lookup_requests.parquet")
    cm = q.read_cik_map(spark, sf001).toPandas().sort_values("position").drop_duplicates("ticker")
    r = req.merge(cm[["ticker", "cik"]], on="ticker", how="left")
    by_cik = {c: g for c, g in f.groupby("cik")}

    def key(v):
        return (0,) if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else (1, v)

    want = {}
    for row in r.itertuples():
        if pd.isna(row.cik) or pd.isna(row.as_of_date) or row.cik not in by_cik:
            continue
        g = by_cik[row.cik]
        known = g[g.filed_date.notna() & (g.filed_date <= row.as_of_date)]
        fl = sorted(known[["adsh", "filed_date", "period_date", "form"]].drop_duplicates().itertuples(index=False),
                    key=lambda x: (key(x.filed_date), key(x.period_date), key(x.adsh)), reverse=True)[:8]
        if fl:
            want[row.request_id] = fl[0].adsh
    snap = q.latest_filing(spark, sf001).toPandas()
    got = {r.request_id: r.latest_filing_adsh for r in snap.itertuples() if r.has_fundamentals}
    assert got == want
