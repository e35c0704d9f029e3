import datetime as dt
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitlake.schemas import PRICE_COLUMNS, PRICE_SCHEMA
from pitlake.store import writers as wr

D = dt.date


def rows(spark, data):
    return spark.createDataFrame(
        [(d, t, 1.0, 1.0, 1.0, c, c, 10, False, False) for d, t, c in data], PRICE_SCHEMA
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / f"store-{uuid.uuid4().hex[:8]}")


def test_write_prices_batches_replace_and_coexist(spark, root):
    wr.write_prices(spark, rows(spark, [(D(2024, 1, 2), "A", 1.0), (D(2024, 1, 3), "A", 2.0)]), root, "b1")
    wr.write_prices(spark, rows(spark, [(D(2024, 1, 3), "A", 9.0)]), root, "b2")
    wr.write_prices(spark, rows(spark, [(D(2024, 1, 4), "A", 3.0)]), root, "b1")
    wr.write_prices(spark, rows(spark, [(D(2024, 1, 4), "A", 3.0)]), root, "b1")
    got = sorted((r.batch, r.date, r.close_unadj) for r in wr.read_prices(spark, root).collect())
    assert got == [("b1", D(2024, 1, 4), 3.0), ("b2", D(2024, 1, 3), 9.0)]


def test_a_failed_write_leaves_the_batch_as_it_was(spark, root):
    old = rows(spark, [(D(2024, 1, 2), "A", 1.0), (D(2024, 1, 3), "A", 2.0)])
    wr.write_prices(spark, old, root, "b1")
    new = rows(spark, [(D(2024, 1, 2), "A", 7.0), (D(2024, 1, 4), "B", 8.0)])
    stops = F.when(F.col("ticker") == "B", F.raise_error(F.lit("stop")).cast("double")).otherwise(F.col("open"))
    with pytest.raises(Exception, match="stop"):
        wr.write_prices(spark, new.withColumn("open", stops), root, "b1")
    assert sorted(r.close_unadj for r in wr.read_prices(spark, root).collect()) == [1.0, 2.0]
    assert wr.write_prices(spark, new.limit(0), root, "b1").count() == 0
    assert wr.price_ranges(spark, root).count() == 0


def test_the_last_write_wins_whatever_the_file_times(spark, root):
    for batch, close in (("z", 1.0), ("007", 2.0)):
        wr.write_prices(spark, rows(spark, [(D(2024, 1, 2), "A", close)]), root, batch)
    for file in Path(root, "prices", "batch=z").rglob("*.parquet"):
        os.utime(file, (4e9, 4e9))
    assert [r.close_unadj for r in wr.current_prices(spark, root).collect()] == [2.0]
    assert {r.batch for r in wr.read_prices(spark, root).collect()} == {"z", "007"}


def test_conform_rejects_and_casts(spark):
    good = rows(spark, [(D(2024, 1, 2), "A", 1.0)])
    with pytest.raises(wr.SchemaError):
        wr.conform_prices(good.drop("volume"))
    with pytest.raises(wr.SchemaError):
        wr.conform_prices(good.withColumn("extra", F.lit(1)))
    with pytest.raises(wr.SchemaError):
        wr.conform_prices(good.withColumn("open", F.lit("abc")))
    odd = good.select(*reversed(PRICE_COLUMNS)).withColumn("volume", F.col("volume").cast("int")) \
        .withColumn("open", F.lit("2.5"))
    out = wr.conform_prices(odd)
    assert out.columns == PRICE_COLUMNS and out.schema == PRICE_SCHEMA
    assert out.first().open == 2.5


def test_fundamentals_quarters_replace_only_themselves(spark, root, sf001):
    from pitlake.plans.landed import Landed

    fund = Landed(spark, sf001).fundamentals()
    wr.write_fundamentals(spark, fund.where(F.col("quarter").isin("2015q1", "2015q2")), root)
    wr.write_fundamentals(spark, fund.where(F.col("quarter") == "2015q2").limit(3), root)
    wr.write_fundamentals(spark, fund.where(F.col("quarter") == "2015q2").limit(3), root)
    got = {r.quarter: r.n for r in wr.read_fundamentals(spark, root).groupBy("quarter").agg(F.count("*").alias("n")).collect()}
    assert got == {"2015q1": fund.where(F.col("quarter") == "2015q1").count(), "2015q2": 3}


def test_ingest_second_run_skips(spark, root, sf001):
    from pitlake.jobs.store_jobs import ingest_new_quarters

    first = {r.quarter: (r.status, r.facts) for r in ingest_new_quarters(spark, sf001, root).collect()}
    assert first["2026q1"] == ("incomplete", 0)
    written = {q for q, (s, _) in first.items() if s == "written"}
    assert written
    second = {r.quarter: r.status for r in ingest_new_quarters(spark, sf001, root).collect()}
    assert {q for q, s in second.items() if s == "skipped"} == written
    assert "written" not in second.values()


def test_membership_roundtrip_casts_dates(spark, root):
    tl = spark.createDataFrame([("A", dt.datetime(2005, 1, 1), None)], "ticker string, entry_date timestamp, exit_date timestamp")
    back = wr.write_membership(spark, tl, root)
    assert back.first().entry_date == D(2005, 1, 1) and back.first().exit_date is None
    assert dict(back.dtypes)["entry_date"] == "date"
