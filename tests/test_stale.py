import datetime as dt

from pitlake.operators.snapshot import stale_prices
from pitlake.schemas import PRICE_SCHEMA

D = dt.date


def test_stale_prices_counts_market_sessions(spark):
    rows = [(d, t, 1.0, 1.0, 1.0, 1.0, 1.0, 1, False, False) for t, d in [
        ("M", D(2024, 1, 2)), ("M", D(2024, 1, 3)), ("M", D(2024, 1, 4)), ("M", D(2024, 1, 5)), ("M", D(2024, 1, 8)),
        ("S", D(2024, 1, 2)), ("F", D(2024, 1, 5)),
    ]]
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    keys = spark.createDataFrame([("M", D(2024, 1, 9)), ("S", D(2024, 1, 9)), ("F", D(2024, 1, 9)), ("N", D(2024, 1, 9))],
                                 "ticker string, as_of_date date")
    got = {(r.ticker, r.bar_date, r.sessions_stale) for r in stale_prices(keys, prices, 1).collect()}
    assert got == {("S", D(2024, 1, 2), 4), ("N", None, None)}
    got3 = {r.ticker for r in stale_prices(keys, prices, 3).collect()}
    assert got3 == {"S", "N"}
    got0 = {r.ticker for r in stale_prices(keys, prices, 0).collect()}
    assert got0 == {"S", "F", "N"}
