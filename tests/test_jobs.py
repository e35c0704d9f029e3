import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlake.jobs import store_jobs as sj
from pitlake.operators.prices import process_prices
from pitlake.plans.landed import Landed
from pitlake.store import writers as wr


@pytest.mark.slow
def test_build_store_rerun_is_idempotent(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = str(tmp_path / "store")
    first = sorted(tuple(r) for r in sj.build_store(spark, root, store).collect())
    again = sorted(tuple(r) for r in sj.build_store(spark, root, store).collect())
    assert first == again
    prices = {r.table_name: r.rows for r in sj.build_store(spark, root, store, skip=("prices",)).collect()}
    assert prices["prices"] == dict((t, n) for t, n, _ in first)["prices"]
    lt = Landed(spark, root)
    assert prices["prices"] == lt.prices().count()


@pytest.mark.slow
def test_update_prices_equals_a_full_build_when_rerun_after_more_bars_landed(spark, data_dir, tmp_path):
    root, landed, store = f"{data_dir}/sf0.001", str(tmp_path / "landed"), str(tmp_path / "store")
    lt = Landed(spark, root)
    bars, cutoff = lt.table("price_bars"), dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)
    lt.table("split_events").write.parquet(f"{landed}/split_events.parquet")
    middle = dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc)
    base = lt.raw_bars().where(F.col("landed_at") <= F.lit(cutoff))
    wr.write_prices(spark, process_prices(base, lt.splits()), store, "zz-first")  # a late name must not win
    for part in (bars.where(F.col("landed_at") <= F.lit(middle)), bars.where(F.col("landed_at") > F.lit(middle))):
        part.write.mode("append").parquet(f"{landed}/price_bars.parquet")
        got = sj.update_prices(spark, landed, store, cutoff, batch="daily").collect()
    known = base.select("ticker").distinct()
    want = process_prices(lt.raw_bars().join(known, "ticker", "left_semi"), lt.splits())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_a_bad_quarter_does_not_stop_the_others(spark, tmp_path, monkeypatch):
    built, store = spark.createDataFrame([(f"20{y}q1",) for y in range(10, 17)], "quarter string"), str(tmp_path)

    def write(spark, df, root):
        # Fails as a job would that meets an unreadable file of 2013q1.
        df.select(F.when(F.col("quarter") == "2013q1", F.raise_error(F.lit("unreadable"))).otherwise(1).alias("x")).collect()

    monkeypatch.setattr(sj, "write_fundamentals", write)
    quarters = [f"20{y}q1" for y in range(10, 17)]
    assert sj._write_quarters(spark, built, quarters, store) == [q for q in quarters if q != "2013q1"]
