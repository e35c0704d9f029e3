import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitlake.operators import prices as pr
from pitlake.plans import queries as q
from pitlake.plans.landed import Landed

D = dt.date
BAR = "ticker string, date date, open double, high double, low double, close double, volume bigint, " \
      "stock_splits double, landed_at timestamp"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def splits_df(spark, rows):
    return spark.createDataFrame(rows, "date date, split_ratio double, ticker string")


def test_split_factors_multiply_newest_first(spark):
    s = splits_df(spark, [(D(2014, 6, 9), 7.0, "AAPL"), (D(2020, 8, 31), 4.0, "AAPL"), (D(2020, 8, 31), 4.0, "AAPL")])
    got = {r.split_date: r.factor for r in pr.split_factors(s).collect()}
    assert got == {D(2014, 6, 9): 28.0, D(2020, 8, 31): 4.0}
    early = {r.split_date: r.factor for r in pr.split_factors(s, "2020-01-15").collect()}
    assert early == {D(2014, 6, 9): 7.0}


def test_adjust_close_only_known_splits(spark):
    s = splits_df(spark, [(D(2020, 8, 31), 4.0, "AAPL")])
    p = spark.createDataFrame([("AAPL", D(2019, 1, 1), 400.0), ("AAPL", D(2020, 9, 1), 125.0),
                               ("AAPL", D(2020, 8, 31), 500.0)], "ticker string, date date, close_unadj double")
    got = {r.date: r.close_adj for r in pr.adjust(p, s, "2021-01-01").collect()}
    assert got == {D(2019, 1, 1): 100.0, D(2020, 9, 1): 125.0, D(2020, 8, 31): 500.0}
    both = splits_df(spark, [(D(2014, 6, 9), 7.0, "AAPL"), (D(2020, 8, 31), 4.0, "AAPL")])
    p2 = spark.createDataFrame([("AAPL", D(2013, 1, 2), 28.0), ("AAPL", D(2015, 1, 2), 4.0),
                                ("AAPL", D(2020, 8, 31), 1.0)], "ticker string, date date, close_unadj double")
    assert {r.close_adj for r in pr.adjust(p2, both).collect()} == {1.0}


def test_process_prices_clean_dedupe_flags(spark):
    rows = [
        ("X", D(2024, 1, 2), 1.0, 1.0, 1.0, 100.0, 10, 0.0, T0),
        ("X", D(2024, 1, 3), 1.0, 1.0, 1.0, 150.0, 0, 0.0, T0),       # +50% exactly: not a gap
        ("X", D(2024, 1, 4), 1.0, 1.0, 1.0, 226.0, None, 0.0, T0),    # > +50%: a gap
        ("X", D(2024, 1, 5), 1.0, 1.0, 1.0, 56.0, 5, 4.0, T0),        # split day: never a gap
        ("X", D(2024, 1, 8), 1.0, 1.0, 1.0, -1.0, 5, 0.0, T0),        # dropped
        ("X", D(2024, 1, 9), 1.0, 1.0, 1.0, float("nan"), 5, 0.0, T0),  # dropped
        ("X", D(2024, 1, 10), 1.0, 1.0, 1.0, 20.0, 5, None, T0),      # null split field: no flag
        ("X", D(2024, 1, 10), 1.0, 1.0, 1.0, 21.0, 5, None, T0 - dt.timedelta(days=1)),  # older delivery
        ("X", None, 1.0, 1.0, 1.0, 20.0, 5, 0.0, T0),                 # no session date
    ]
    bars = spark.createDataFrame(rows, BAR)
    out = {r.date: r for r in pr.process_prices(bars, splits_df(spark, [])).collect()}
    assert sorted(out) == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 10)]
    assert [out[k].price_gap_flag for k in sorted(out)] == [False, False, True, False, False]
    assert out[D(2024, 1, 3)].volume_zero and not out[D(2024, 1, 4)].volume_zero
    assert out[D(2024, 1, 10)].close_unadj == 20.0


@pytest.mark.slow
def test_process_prices_matches_brute_force(spark, sf001):
    got = q.process_prices(spark, sf001).toPandas()
    b = pd.read_parquet(f"{sf001}/price_bars.parquet")
    b["date"] = b.bar_ts.dt.tz_convert("America/New_York").dt.date
    b = b[b.date.notna() & b.close.notna() & (b.close > 0)]
    b = b.sort_values(["ticker", "date", "landed_at", "close", "volume"], na_position="first")
    b = b.groupby(["ticker", "date"]).tail(1).sort_values(["ticker", "date"])
    s = pd.read_parquet(f"{sf001}/split_events.parquet")
    s["date"] = s.event_ts.dt.tz_convert("America/New_York").dt.date
    s = s.drop_duplicates(["ticker", "date", "split_ratio"])
    b["factor"] = [s[(s.ticker == t) & (s.date > d)].split_ratio.prod() for t, d in zip(b.ticker, b.date)]
    b["prev"] = b.groupby("ticker").close.shift()
    b["gap"] = ((b.close / b.prev - 1).abs() > 0.5) & (b.stock_splits == 0)
    m = got.merge(b, on=["ticker", "date"], how="outer", indicator=True)
    assert (m._merge == "both").all()
    assert ((m.close_adj - m.close / m.factor).abs() <= 1e-9 * m.close.abs()).all()
    assert (m.price_gap_flag == m.gap).all()
    assert (m.close_unadj == m.close).all()


def test_latest_bar_and_range(spark):
    p = spark.createDataFrame([("A", D(2024, 1, 2)), ("A", D(2024, 1, 5)), ("B", D(2023, 1, 2))], "ticker string, date date")
    assert {(r.ticker, r.date) for r in pr.latest_bar(p).collect()} == {("A", D(2024, 1, 5)), ("B", D(2023, 1, 2))}
    rng = {r.ticker: (r.first_date, r.last_date, r.bars) for r in pr.price_date_range(p).collect()}
    assert rng["A"] == (D(2024, 1, 2), D(2024, 1, 5), 2)


def test_batches_are_processed_on_their_own(spark, odd):
    lt = Landed(spark, odd)
    bars = lt.raw_bars()
    got = pr.process_batches(bars, lt.splits())
    assert got.select("batch").distinct().count() > 2
    for batch in [r.batch for r in bars.groupBy("batch").count().orderBy(F.desc("count")).limit(2).collect()]:
        want = pr.process_prices(bars.where(F.col("batch") == batch), lt.splits())
        mine = got.where(F.col("batch") == batch).drop("batch")
        assert sorted(map(str, mine.collect())) == sorted(map(str, want.collect()))
