"""Reports and refresh jobs against values worked out from the landed files with pandas."""
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitlake.jobs import store_jobs as sj
from pitlake.plans import jobs as j
from pitlake.plans import queries as q
from pitlake.store import open_store
from pitlake.store import writers as wr

FLOWS = {"Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "OperatingIncomeLoss", "NetIncomeLoss", "EarningsPerShareBasic",
         "EarningsPerShareDiluted", "NetCashProvidedByUsedInOperatingActivities", "PaymentsToAcquirePropertyPlantAndEquipment"}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_dividends_keep_repeats_and_take_the_new_york_day(spark, root):
    raw = table(root, "dividend_events")
    days = pd.to_datetime(raw["event_ts"], utc=True).dt.tz_convert("America/New_York").dt.date
    want = Counter((d, None if pd.isna(a) else a, t) for d, a, t in zip(days, raw["dividend_amount"], raw["ticker"]))
    assert rows(q.read_dividends(spark, root)) == want


def test_tickers_coverage_and_summary(spark, root):
    raw = table(root, "price_bars")
    close = raw["close"]
    good = raw[raw["bar_ts"].notna() & close.notna() & (close > 0)]
    sessions = pd.to_datetime(good["bar_ts"], utc=True).dt.tz_convert("America/New_York").dt.date
    spells = q.membership_timeline(spark, root).collect()
    members = {r.ticker for r in spells}
    assert rows(q.distinct_tickers(spark, root)) == Counter([("prices", t) for t in good["ticker"].unique()] + [("membership", t) for t in members])
    landed = Counter(raw["ticker"])
    assert rows(q.price_coverage(spark, root)) == Counter((t, landed[t], landed[t] > 0) for t in members)
    summary = {(r.metric, r.scope): r.value for r in j.load_summary(spark, root).collect()}
    assert summary["price_rows", ""] == len(set(zip(good["ticker"], sessions)))
    assert summary["price_dates", ""] == sessions.nunique() and summary["price_tickers", ""] == good["ticker"].nunique()
    assert summary["spells", ""] == len(spells) and summary["member_tickers", ""] == len(members)
    quarters = Counter(r.quarter for r in q.build_fundamentals(spark, root).select("quarter").collect())
    assert {s: n for (m, s), n in summary.items() if m == "facts"} == quarters


def test_price_gaps_follow_from_the_stored_closes(spark, root):
    history = defaultdict(list)
    for r in q.process_prices(spark, root).select("ticker", "date", "close_unadj", "price_gap_flag").collect():
        history[r.ticker].append(tuple(r)[1:])
    want = {}
    for ticker, days in history.items():
        days.sort()
        for (before, old, _), (day, new, flag) in zip(days, days[1:]):
            if flag:
                want[ticker, day] = (new, before, old, pytest.approx(new / old - 1))
    got = {(r.ticker, r.date): tuple(r)[2:] for r in q.flag_price_gaps(spark, root).collect()}
    assert got == want and all(abs(r[3]) > 0.5 for r in got.values()) and got


def test_recent_facts_and_quarters(spark, root):
    filings = defaultdict(set)
    for r in q.recent_filings(spark, root).collect():
        filings[r.adsh].add(r.request_id)
    want, periods = Counter(), defaultdict(dict)
    for r in q.build_fundamentals(spark, root).collect():
        if r.tag in FLOWS and r.qtrs in (1, 4):
            for request in filings.get(r.adsh, ()):
                want[request, r.adsh, r.tag, r.qtrs, r.filed_date, r.period_date, r.fact_date, r.value] += 1
                if r.qtrs == 1:
                    fact = (r.filed_date, r.adsh, r.fact_date or dt.date.min, r.value is not None, r.value or 0.0)
                    own = periods[request, r.tag]
                    own[r.period_date] = max(own.get(r.period_date, fact), fact)
    assert rows(q.recent_flow_facts(spark, root)) == want
    newest = {(request, tag, k + 1): (day, own[day][4] if own[day][3] else None)
              for (request, tag), own in periods.items() for k, day in enumerate(sorted((d for d in own if d), reverse=True)[:4])}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in q.recent_quarters(spark, root).collect() if r.period_date} == newest


def test_free_cash_flow_and_ratios_follow_from_the_snapshot(spark, root):
    snapshots = {r.request_id: r for r in q.point_in_time_snapshot(spark, root).collect()}
    flows = q.free_cash_flow(spark, root).collect()
    assert len(flows) == len(snapshots)
    for r in flows:
        s = snapshots[r.request_id]
        known = s.operating_cash_flow_ttm is not None and s.capex_ttm is not None
        assert r.free_cash_flow_ttm == (s.operating_cash_flow_ttm - abs(s.capex_ttm) if known else None)
    ratios = {r.request_id: tuple(r)[1:] for r in q.valuation_ratios(spark, root).collect()}
    assert ratios == {i: (s.market_cap, s.pe_ratio, s.pb_ratio) for i, s in snapshots.items()}
    held = [s for s in snapshots.values() if s.close and s.shares_outstanding]
    assert held and all(s.market_cap == pytest.approx(s.close * s.shares_outstanding) for s in held)


def test_constituents_table_of_every_page(spark, root):
    got = j.read_constituent_snapshots(spark, root).collect()
    listed = {r.ticker for r in got}
    cells = set()
    for html in table(root, "index_pages")["html"]:
        start = html.index("<table")
        cells |= {t.strip().upper() for t in re.findall(r">\s*([A-Za-z][A-Za-z.\-]*)\s*<", html[start : html.index("</table>", start)])}
    assert listed and {t.upper() for t in listed if t} <= cells


def test_views_follow_writes(spark, root, tmp_path):
    store = str(tmp_path)
    fund = q.build_fundamentals(spark, root)
    wr.write_fundamentals(spark, fund.where("quarter = '2015q1'"), store)
    views = open_store(spark, store)
    count = lambda: {r.view_name: r.rows for r in views.refresh().summary().collect()}
    first = fund.where("quarter = '2015q1'").count()
    assert count() == {"fundamentals": first} and not views.table_exists("membership") and not views.table_exists("prices")
    wr.write_fundamentals(spark, fund.where("quarter = '2015q2'"), store)
    wr.write_membership(spark, q.membership_timeline(spark, root), store)
    assert count() == {"fundamentals": fund.where("quarter in ('2015q1', '2015q2')").count(), "membership": q.membership_timeline(spark, root).count()}
    found = views.sql("SELECT quarter, count(*) FROM fundamentals WHERE quarter = :q GROUP BY quarter", {"q": "2015q1"}).collect()
    assert [tuple(r) for r in found] == [("2015q1", first)]


def test_refreshes_replace_only_their_part(spark, root, tmp_path, monkeypatch):
    store = str(tmp_path)
    fund = q.build_fundamentals(spark, root).where("quarter in ('2015q1', '2015q2')").withColumn("value", F.lit(-1.0))
    wr.write_fundamentals(spark, fund, store)
    for _ in range(2):
        got = sj.refresh_quarter(spark, root, store, "2015q2")
        assert rows(got) == rows(q.build_fundamentals(spark, root).where("quarter = '2015q2'"))
        assert {r.value for r in wr.read_fundamentals(spark, store).where("quarter = '2015q1'").collect()} == {-1.0}
    with pytest.raises(ValueError):
        sj.refresh_quarter(spark, root, store, "1999q1")
    assert rows(sj.refresh_membership(spark, root, store)) == rows(q.membership_timeline(spark, root))
    monkeypatch.setattr(sj, "newest_page", lambda pages: pages.withColumn("html", F.lit("<p>no table</p>")))
    with pytest.raises(Exception):
        sj.refresh_membership(spark, root, store)
    assert rows(wr.read_membership(spark, store)) == rows(q.membership_timeline(spark, root))
