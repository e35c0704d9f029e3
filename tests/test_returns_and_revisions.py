"""Total returns, restatements, turnover reasons, list comparison and the value backtest on small made-up tables."""

import datetime as dt
import math
import random

from pitlake.operators import fundamentals as fu
from pitlake.operators import membership as mb
from pitlake.operators import prices as pr
from pitlake.operators import snapshot as sn
from pitlake.operators.backtest import value_groups
from pitlake.plans import queries as q

START = dt.date(2021, 3, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_total_return_follows_the_bar_by_bar_rule(spark):
    rng = random.Random(5)
    bars, paid = {}, []
    for t in ("OAK", "ELM", "FIR"):
        for n in sorted(rng.sample(range(60), 25)):
            close = rng.uniform(5, 50)
            bars[t, n] = (close, close / rng.choice([1, 2]))
        if t != "FIR":
            paid += [(day(rng.randrange(-5, 70)), rng.choice([0.5, 1.0, None]), t) for _ in range(12)]
    paid.append(paid[0])  # listed twice
    prices = spark.createDataFrame([(t, day(n), *c) for (t, n), c in bars.items()],
                                   "ticker string, date date, close_unadj double, close_adj double")
    got = {(r.ticker, r.date): r.total_return for r in pr.total_return(
        prices, spark.createDataFrame(paid, "date date, dividend_amount double, ticker string")).collect()}
    assert len(got) == len(bars)
    for t in ("OAK", "ELM", "FIR"):
        value, before = 1.0, None
        for n in sorted(n for x, n in bars if x == t):
            close, adj = bars[t, n]
            if before is not None:
                cash = sum(a for d, a, x in set(paid) if x == t and a and day(before) < d <= day(n))
                value *= adj / bars[t, before][1] * (1 + cash / close)
            assert math.isclose(got[t, day(n)], value, rel_tol=1e-9)
            before = n


def test_restatements_name_each_change_once(spark):
    def fact(adsh, filed, value, uom="USD", date=START):
        return (7, "Assets", 0, uom, date, adsh, filed, value)

    rows = [fact("a", day(1), 100.0), fact("b", day(2), 100.0), fact("c", day(3), 95.0), fact("c", day(9), 90.0),
            fact("d", day(4), 95.0), fact("e", day(5), 100.0), fact("f", day(6), None), fact("g", day(7), float("nan")),
            fact("h", None, 1.0), fact("i", day(8), 2.0, uom="EUR"), fact("k", day(8), 3.0, date=None)]
    fund = spark.createDataFrame(rows, "cik long, tag string, qtrs byte, uom string, fact_date date, adsh string, filed_date date, value double")
    got = sorted((r.revision, r.previous_adsh, r.previous_value, r.adsh, r.value, r.filed_date) for r in fu.restatements(fund).collect())
    assert got == [(1, "b", 100.0, "c", 95.0, day(3)), (2, "d", 95.0, "e", 100.0, day(5))]


def test_turnover_by_reason_adds_up_to_the_turnover(spark, sf001):
    total = {r.year: (r.entries, r.exits) for r in q.index_turnover(spark, sf001).collect() if r.entries or r.exits}
    parts = {}
    for r in q.index_turnover_by_reason(spark, sf001).collect():
        e, x = parts.get(r.year, (0, 0))
        parts[r.year] = (e + r.entries, x + r.exits)
    assert parts == total


def test_lists_and_timeline_are_compared_by_clean_ticker(spark):
    spells = spark.createDataFrame([("OAK", day(0), None), ("ELM", day(0), day(5))], "ticker string, entry_date date, exit_date date")
    lists = spark.createDataFrame([(day(1), " oak,ELM,ELM,"), (day(5), "OAK,ELM"), (day(6), "")], "list_date date, tickers string")
    got = {tuple(r) for r in mb.compare_constituents(lists, spells).collect()}
    assert got == {(day(5), "ELM", "list"), (day(6), "OAK", "timeline")}


def test_value_groups_rank_by_yield_and_keep_the_last_price(spark):
    names = [f"T{i}" for i in range(7)]
    members = spark.createDataFrame([(day(10), day(20), n) for n in names], "as_of_date date, next_date date, ticker string")
    # T0 to T4 have earnings 0 to 4 at a close of 10; T4 stops trading, T5 has no earnings, T6 no price in time.
    bars = [(n, day(9), 10.0, 2.0) for n in names[:6]] + [(n, day(19), 11.0, 3.0) for n in names[:4]] + [("T6", day(15), 1.0, 1.0)]
    returns = spark.createDataFrame(bars, "ticker string, date date, close_unadj double, total_return double")
    companies = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "ticker string, cik long")
    eps = spark.createDataFrame([(i, "EarningsPerShareBasic", 4, day(0), day(3), f"a{i}", float(i)) for i in range(5)],
                                "cik long, tag string, qtrs byte, fact_date date, filed_date date, adsh string, value double")
    got = {r.bucket: (r.members, r.priced, r.mean_return) for r in value_groups(members, returns, companies, eps).collect()}
    assert got == {0: (2, 1, 0.0), 1: (1, 1, 0.0), 2: (1, 1, 0.5), 3: (1, 1, 0.5), 4: (1, 1, 0.5), 5: (1, 1, 0.5)}


def test_changed_fields_count_every_request(spark):
    def snap(ticker, **values):
        return tuple({"ticker": ticker, "as_of_date": START, "data_warnings": [], **values}.get(f.name) for f in sn.SNAPSHOT_SCHEMA)

    nan = float("nan")
    a = spark.createDataFrame([snap("OAK", close=1.0, close_adj=2.0, open=nan), snap("ELM", high=nan)], sn.SNAPSHOT_SCHEMA)
    b = spark.createDataFrame([snap("OAK", close=1.0 + 1e-12, close_adj=2.1, open=nan), snap("ELM", high=1.0, low=0.0)], sn.SNAPSHOT_SCHEMA)
    asked = spark.createDataFrame([("OAK", START)] * 3 + [("ELM", START), (None, START)], "ticker string, as_of_date date")
    got = {r.field: (r.requests, r.differing) for r in sn.changed_fields(asked, a, b).collect()}
    assert len(got) == 36
    assert {k: n for k, (_, n) in got.items() if n} == {"close_adj": 3, "high": 1, "low": 1}
    assert {m for m, _ in got.values()} == {5}
