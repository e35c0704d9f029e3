import pandas as pd
import pytest

from pitlake.plans import queries as q


@pytest.mark.slow
def test_price_as_of_matches_brute_force(spark, odd):
    prices = q.process_prices(spark, odd).select("ticker", "date", "close_unadj").toPandas()
    req = pd.read_parquet(f"{odd}/lookup_requests.parquet")
    by_ticker = {t: g.sort_values("date") for t, g in prices.groupby("ticker")}
    want = {}
    for r in req.itertuples():
        if r.ticker is None or pd.isna(r.as_of_date) or r.ticker not in by_ticker:
            continue
        g = by_ticker[r.ticker]
        older = g[g.date <= r.as_of_date]
        if len(older):
            last = older.iloc[-1]
            want[r.request_id] = (last.date, last.close_unadj)
    got = {r.request_id: (r.bar_date, r.close_unadj) for r in q.price_as_of(spark, odd).collect()}
    assert got == want and got
    status = {r.request_id: r for r in q.price_status(spark, odd).collect()}
    assert len(status) == len(req)
    for rid, (bar_date, close) in want.items():
        s = status[rid]
        assert s.has_price and s.close == close
        as_of = req.set_index("request_id").as_of_date[rid]
        assert s.is_trading_day == (bar_date == as_of)
        assert (s.data_warnings == []) == (bar_date == as_of)
