"""Index level, survivors, single quarters, companies of spells and the split audit, on companies invented here."""
import datetime as dt
from collections import defaultdict

import pytest

from pitlake.operators import membership as mb
from pitlake.operators.backtest import index_level, survivor_returns
from pitlake.operators.fundamentals import quarterly_statements
from pitlake.operators.prices import split_audit
from pitlake.plans import queries as q

D = dt.date


def day(n):
    return D(2020, 3, n)


def bars(spark, *rows):
    return spark.createDataFrame([(t, day(n), c, r) for t, n, c, r in rows], "ticker string, date date, close_unadj double, total_return double")


def test_index_level_follows_the_weights_of_the_day_before(spark):
    sessions = spark.createDataFrame([(day(2), day(3)), (day(3), day(4)), (day(4), day(5)), (day(5), None)], "as_of_date date, next_date date")
    held = [("A", 2), ("B", 2), ("X", 2), ("A", 3), ("B", 3), ("B", 5)]
    members = spark.createDataFrame([(t, day(n)) for t, n in held], "ticker string, as_of_date date").join(sessions, "as_of_date")
    returns = bars(spark, ("A", 2, 10.0, 1.0), ("A", 3, 11.0, 1.1), ("A", 4, 22.0, 2.2), ("B", 2, 5.0, 2.0), ("B", 5, 9.0, 9.0))
    shares = spark.createDataFrame([(t, day(n), {"A": 3, "B": 14, "X": 1}[t]) for t, n in held], "ticker string, as_of_date date, shares_outstanding long")
    got = {r.date.day: tuple(r)[1:] for r in index_level(members, returns, shares, sessions).collect()}
    second = (30 * 1.1 + 70 * 1.0) / 100  # B does not trade on the 3rd and keeps its price
    third = second * (33 * 2.0 + 70 * 1.0) / 103
    assert got[2] == (1.0, 3, 2, 100.0)  # X has no price
    assert got[3] == (pytest.approx(second), 2, 2, 103.0)
    assert got[4] == (pytest.approx(third), 0, 0, 0.0)
    assert got[5] == (pytest.approx(third), 1, 1, 126.0)  # no member the day before: the level stays


def test_index_level_equals_snapshots_and_returns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = sorted(map(tuple, q.index_level_history(spark, root, "2025-10-01").collect()))
    days = [r[0] for r in got]
    caps, history = defaultdict(dict), defaultdict(list)
    for r in q.snapshot_panel(spark, root, days).collect():
        caps[r.as_of_date][r.ticker] = r.market_cap
    for r in q.total_return_history(spark, root).collect():
        history[r.ticker].append((r.date, r.total_return))
    last = lambda ticker, d: max((x for x in history[ticker] if x[0] <= d))[1]
    level = 1.0
    for before, (d, found, members, weighted, total) in zip([None, *days], got):
        if before:
            held = {t: c for t, c in caps[before].items() if c and c > 0}
            if held:
                level *= sum(c * last(t, d) / last(t, before) for t, c in held.items()) / sum(held.values())
        known = [c for c in caps[d].values() if c and c > 0]
        assert found == pytest.approx(level) and (members, weighted) == (len(caps[d]), len(known)) and total == pytest.approx(sum(known))
    assert len(days) > 60


def test_survivors_do_better_than_members(spark):
    dates = spark.createDataFrame([(day(2),), (day(3),), (day(4),)], "as_of_date date")
    flags = [("A", 2, True, False), ("B", 2, True, True), ("A", 3, True, False), ("B", 3, False, True), ("N", 2, False, True)]
    held = spark.createDataFrame([(t, day(n), day(n + 1), m, s) for t, n, m, s in flags], "ticker string, as_of_date date, next_date date, member boolean, survivor boolean")
    returns = bars(spark, ("A", 2, 1.0, 1.0), ("A", 3, 1.0, 0.5), ("B", 2, 1.0, 1.0), ("B", 4, 1.0, 3.0))
    got = sorted(map(tuple, survivor_returns(held, returns, dates).collect()))
    assert got == [(day(2), 2, 2, -0.25, 0.75, 2, 1, 0.0, 1.0), (day(3), 1, 1, 0.0, 0.75, 1, 1, 2.0, 3.0), (day(4), 0, 0, None, 0.75, 0, 0, None, 3.0)]


def test_survivors_of_an_index_that_keeps_its_last_members(spark, data_dir):
    rows = q.survivorship_bias(spark, f"{data_dir}/sf0.001", ["2025-10-31", "2025-11-28", "2025-12-31"]).collect()
    last = {r.ticker for r in q.constituents_on(spark, f"{data_dir}/sf0.001", ["2025-12-31"]).collect()}
    assert len(rows) == 2 and {r.survivors for r in rows} == {len(last)}


def test_single_quarters(spark):
    ends = [D(2020, 3, 31), D(2020, 6, 30), D(2020, 9, 30), D(2020, 12, 31)]
    filed = [D(2020, 5, 1), D(2020, 8, 1), D(2020, 11, 1), D(2021, 2, 20)]
    rows = [(1, "Revenues", n + 1, "USD", v, ends[n], ends[n], filed[n], f"a{n}") for n, v in enumerate([10.0, 25.0, 45.0, 70.0])]
    rows += [
        (1, "Revenues", 1, "USD", 99.0, ends[0], ends[1], filed[1], "a1"),  # a comparative figure
        (1, "Revenues", 1, "USD", 26.0, ends[3], ends[3], filed[3], "a3"),  # stated, so not derived
        (1, "Revenues", 2, "USD", 24.0, ends[1], ends[1], D(2021, 3, 1), "b"),  # restated later
        (1, "Revenues", 3, "USD", None, ends[2], ends[2], D(2021, 3, 1), "b"),
        (2, "NetIncomeLoss", 4, "USD", 5.0, ends[3], ends[3], filed[3], "c"),  # nothing to take away from it
    ]
    fund = spark.createDataFrame(rows, "cik long, tag string, qtrs tinyint, uom string, value double, fact_date date, period_date date, filed_date date, adsh string")
    found = lambda as_of: sorted((r.quarter_end, r.value, r.source, r.known_from) for r in quarterly_statements(fund, as_of).collect())
    first = [(ends[0], 10.0, "reported", filed[0]), (ends[1], 15.0, "derived", filed[1]), (ends[2], 20.0, "derived", filed[2])]
    assert found("2020-12-31") == first
    again = D(2021, 3, 1)
    assert found("2021-12-31") == [first[0], (ends[1], 14.0, "derived", again), (ends[2], 21.0, "derived", again), (ends[3], 26.0, "reported", filed[3])]


def test_companies_are_found_by_name(spark):
    changes = spark.createDataFrame(
        [(1, 3, D(2010, 1, 4), "OLDT", "  Harbor   LIGHT Co", None, None), (1, 2, D(2012, 1, 4), None, None, "OLDT", None),
         (1, 1, D(2015, 1, 5), "OLDT", "New User Inc", None, None), (1, 0, D(2016, 1, 5), "NONE", None, None, None)],
        "page_id long, seq long, date date, ticker_added string, name_added string, ticker_removed string, name_removed string")
    filings = spark.createDataFrame([(7, "Harbor Light Co "), (7, "HARBOR LIGHT CO"), (8, "New User Inc"), (9, "new user inc")], "cik long, name string")
    registry = spark.createDataFrame([("OLDT", 8)], "ticker string, cik long")
    got = sorted(((r.ticker, r.entry_date.year, r.cik, r.registry_cik) for r in mb.spell_companies(changes, filings, registry).collect()))
    assert got == [("NONE", 2016, None, None), ("OLDT", 2010, 7, 8), ("OLDT", 2015, None, 8)]


def test_split_audit(spark):
    splits = spark.createDataFrame([("A", day(5), 2.0), ("A", day(5), 2.0), ("A", day(5), 2.00001), ("B", day(5), 4.0), ("C", day(5), 1.0)], "ticker string, date date, split_ratio double")
    landed = [("A", 5, 4.0, 1), ("B", 5, 3.0, 1), ("B", 5, 4.0, 2), ("B", 4, 0.0, 1), ("D", 9, 3.0, 1), ("D", 8, float("nan"), 1), ("D", 7, None, 1)]
    raw = spark.createDataFrame([(t, day(n), r, dt.datetime(2020, 3, k)) for t, n, r, k in landed], "ticker string, date date, stock_splits double, landed_at timestamp")
    prices = bars(spark, ("A", 3, 1.0, 0.0), ("A", 4, 400.0, 0.0), ("A", 6, 101.0, 0.0), ("A", 7, 5.0, 0.0), ("B", 4, 100.0, 0.0), ("B", 5, 101.0, 0.0), ("D", 4, 9.0, 0.0))
    got = {r.ticker: tuple(r)[1:] for r in split_audit(prices, raw, splits).collect()}
    assert got["A"] == (day(5), pytest.approx(4.00002), 4.0, False, 400.0, 101.0, True)
    assert got["B"] == (day(5), 4.0, 4.0, True, 100.0, 101.0, False)
    assert got["C"] == (day(5), 1.0, None, False, None, None, None)
    assert got["D"] == (day(9), None, 3.0, False, 9.0, None, None)
