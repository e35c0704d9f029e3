import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlake.operators import snapshot as sn
from pitlake.operators.membership import dates_frame
from pitlake.schemas import FUNDAMENTALS_SCHEMA, MEMBERSHIP_SCHEMA, PRICE_SCHEMA, SNAPSHOT_COLUMNS

D = dt.date


@pytest.fixture(scope="module")
def store(spark):
    # Two companies, their bars and filings, all made up for the test.
    prices = spark.createDataFrame([
        (D(2017, 3, 9), "QUIL", 41.2, 42.6, 40.9, 42.1, 42.1, 310_000, False, False),
        (D(2017, 3, 10), "QUIL", 42.3, 43.9, 41.8, 43.5, 43.5, 275_000, False, False),
        (D(2017, 3, 13), "QUIL", 43.6, 44.4, 42.7, 44.0, 44.0, 402_000, False, False),
        (D(2017, 3, 10), "ZORB", 12.5, 12.9, 12.1, 12.8, 12.8, 9, False, False),
    ], PRICE_SCHEMA)
    spells = spark.createDataFrame([("QUIL", D(1994, 5, 2), None), ("ZORB", D(2001, 8, 6), D(2017, 3, 10))],
                                   MEMBERSHIP_SCHEMA)
    cik = spark.createDataFrame([(0, 4100017, "QUIL", "Quill Works"), (1, 4100025, "ZORB", "Zorb Metals")],
                                "position bigint, cik bigint, ticker string, title string")
    fund = spark.createDataFrame([
        ("Q3", 4100017, "Quill Works", D(2017, 1, 27), D(2016, 11, 30), "10-Q", False, "Revenues", 1, "USD", 55.0, D(2016, 11, 30), "q"),
        ("Q3", 4100017, "Quill Works", D(2017, 1, 27), D(2016, 11, 30), "10-Q", False, "Assets", 0, "USD", 780.0, D(2016, 11, 30), "q"),
        ("Q3", 4100017, "Quill Works", D(2017, 1, 27), D(2016, 11, 30), "10-Q", False, "StockholdersEquity", 0, "USD", 310.0, D(2016, 11, 30), "q"),
        ("Q3", 4100017, "Quill Works", D(2017, 1, 27), D(2016, 11, 30), "10-Q", False, "CommonStockSharesOutstanding", 0, "shares", 2.4e8, D(2017, 1, 13), "q"),
        ("Q4", 4100017, "Quill Works", D(2017, 4, 21), D(2017, 2, 28), "10-Q", False, "Revenues", 1, "USD", 61.0, D(2017, 2, 28), "q"),
        ("Q4", 4100017, "Quill Works", D(2017, 4, 21), D(2017, 2, 28), "10-Q", False, "Assets", 0, "USD", 795.0, D(2017, 2, 28), "q"),
    ], FUNDAMENTALS_SCHEMA)
    return sn.StoreTables(prices=prices, spells=spells, cik_map=cik, fundamentals=fund)


def snap(spark, store, rows):
    req = spark.createDataFrame(rows, "request_id bigint, ticker string, as_of_date date")
    return {r.request_id: r for r in sn.point_in_time_snapshot(req, store).collect()}


def test_snapshot_cases(spark, store):
    s = snap(spark, store, [
        (1, "QUIL", D(2017, 3, 10)), (2, "QUIL", D(2017, 3, 11)), (3, "QUIL", D(2017, 3, 8)),
        (4, "ZZZZ", D(2017, 3, 10)), (5, None, D(2017, 3, 10)), (6, "QUIL", None), (7, "QUIL", D(2017, 3, 10)),
        (8, "QUIL", D(2017, 4, 21)), (9, "ZORB", D(2017, 3, 10)), (10, "quil", D(2017, 3, 10)),
        (11, "QUIL", D(2017, 4, 20)),
    ])
    a = s[1]
    assert (a.close, a.open, a.is_trading_day, a.in_sp500, a.has_price) == (43.5, 42.3, True, True, True)
    assert a.data_warnings == [] and a.last_trading_date == D(2017, 3, 13) and not a.is_delisted
    assert a.latest_filing_adsh == "Q3" and a.total_assets == 780.0 and a.has_fundamentals
    assert a.shares_outstanding == 240_000_000 and a.market_cap == pytest.approx(43.5 * 2.4e8)
    assert a.pb_ratio == pytest.approx(43.5 * 2.4e8 / 310.0) and a.pe_ratio is None
    sat = s[2]
    assert sat.close == 43.5 and not sat.is_trading_day
    assert sat.data_warnings == ["No trading data on 2017-03-11; using last available: 2017-03-10"]
    for rid in (3, 4, 5, 6, 10):
        assert not s[rid].has_price and s[rid].close is None and s[rid].data_warnings == []
    assert not s[4].has_fundamentals and not s[4].in_sp500
    assert {k: v for k, v in s[7].asDict().items() if k != "request_id"} == \
        {k: v for k, v in a.asDict().items() if k != "request_id"}
    assert s[8].latest_filing_adsh == "Q4" and s[8].stockholders_equity is None and s[8].is_delisted
    assert s[11].latest_filing_adsh == "Q3"
    assert not s[9].in_sp500 and s[9].sp500_exit_date is None


def test_universe_equals_single_lookups_and_panel(spark, store):
    keys = spark.createDataFrame([("QUIL", D(2017, 3, 10)), ("ZORB", D(2017, 3, 10)), ("QUIL", D(2017, 3, 13))],
                                 "ticker string, as_of_date date")
    panel = {(r.ticker, r.as_of_date): r for r in sn.snapshots_for(keys, store).collect()}
    single = snap(spark, store, [(1, "QUIL", D(2017, 3, 10)), (2, "ZORB", D(2017, 3, 10)), (3, "QUIL", D(2017, 3, 13))])
    for rid, key in ((1, ("QUIL", D(2017, 3, 10))), (2, ("ZORB", D(2017, 3, 10))), (3, ("QUIL", D(2017, 3, 13)))):
        assert panel[key].asDict() == {k: v for k, v in single[rid].asDict().items() if k != "request_id"}
    assert list(sn.snapshots_for(keys, store).columns) == SNAPSHOT_COLUMNS


@pytest.mark.slow
def test_panel_is_union_of_universes(spark, sf001):
    from pitlake.plans import queries as q

    dates = [D(2005, 6, 30), D(2019, 12, 31)]
    panel = {tuple(r) for r in q.snapshot_panel(spark, sf001, dates).drop("data_warnings").collect()}
    singles = set()
    for d in dates:
        singles |= {tuple(r) for r in q.universe_snapshot(spark, sf001, d).drop("data_warnings").collect()}
    assert panel == singles and panel


@pytest.mark.slow
def test_strict_snapshot_ignores_later_data(spark, sf001, tmp_path):
    """Deleting everything dated after the request date leaves a strict snapshot unchanged."""
    from pitlake.plans.landed import Landed

    as_of = D(2016, 6, 30)
    lt = Landed(spark, sf001)
    full = lt.store()
    keys = full.prices.select("ticker").distinct().withColumn("as_of_date", F.lit(as_of))
    cut = sn.StoreTables(
        prices=full.prices.where(F.col("date") <= as_of),
        spells=full.spells.where(F.col("entry_date") <= as_of).withColumn(
            "exit_date", F.when(F.col("exit_date") <= as_of, F.col("exit_date"))),
        cik_map=full.cik_map,
        fundamentals=full.fundamentals.where(F.col("filed_date") <= as_of),
        splits=full.splits.where(F.col("date") <= as_of),
    )
    a = {tuple(r) for r in sn.strict_snapshots_for(keys, full).drop("data_warnings").collect()}
    b = {tuple(r) for r in sn.strict_snapshots_for(keys, cut).drop("data_warnings").collect()}
    assert a == b and len(a) > 0
