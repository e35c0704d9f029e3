import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pitlake.operators.prices import process_prices
from pitlake.operators.snapshot import StoreTables, point_in_time_snapshot
from pitlake.plans.landed import Landed
from pitlake.schemas import CIK_MAP_SCHEMA, FUNDAMENTALS_SCHEMA, MEMBERSHIP_SCHEMA, PRICE_SCHEMA
from pitlake.sources.landed import read_raw_bars
from pitlake.streaming.jobs import stream_new_filings, stream_price_updates, stream_snapshot_requests

BARS = ("ticker string, bar_ts timestamp, open double, high double, low double, close double, volume bigint, "
        "dividends double, stock_splits double, batch string, landed_at timestamp")
FILINGS = ("adsh string, cik bigint, name string, form string, period string, filed string, prevrpt int, fy int, fp string, "
           "source_quarter string")
FACTS = "adsh string, tag string, version string, ddate string, qtrs int, uom string, value double, source_quarter string"


@pytest.fixture
def written(monkeypatch):
    """Counts the Parquet writes by the last part of their path."""
    paths, write = Counter(), DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        paths[path.rsplit("/", 1)[-1]] += 1
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    return paths


def _bar(ticker, day, close, landed):
    return (ticker, dt.datetime(2024, 1, day, 15), close, close, close, close, 100, 0.0, 0.0, "b", dt.datetime(2024, 2, landed))


def _rows(df):
    return Counter(map(repr, df.collect()))


def test_stored_prices_are_written_once_however_many_files_landed(spark, tmp_path, written):
    splits = spark.createDataFrame([(dt.date(2024, 1, 9), 2.0, "A")], "date date, split_ratio double, ticker string")
    landing, store, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "ck"))

    def land(*bars):
        for bar in bars:
            spark.createDataFrame([bar], BARS).coalesce(1).write.mode("append").parquet(landing)

    def want():
        return _rows(process_prices(read_raw_bars(spark.read.parquet(landing)), splits))

    land(_bar("A", 8, 10.0, 1), _bar("A", 10, 30.0, 2), _bar("B", 8, 5.0, 3))
    assert _rows(stream_price_updates(spark, landing, splits, store, checkpoint)) == want()
    assert written["prices_current"] == 1
    # A late session mends the flag of the one after it, and a bar comes again; each file is a micro-batch.
    land(_bar("A", 9, 25.0, 4), _bar("B", 8, 6.0, 5))
    got = stream_price_updates(spark, landing, splits, store, checkpoint, batch_bytes=1)
    assert _rows(got) == want() and got.where("ticker = 'A' and date = '2024-01-10' and not price_gap_flag").count() == 1
    assert written["prices_current"] == 2
    assert _rows(stream_price_updates(spark, landing, splits, store, checkpoint)) == want()
    assert written["prices_current"] == 2


def test_prices_missed_by_a_stopped_run_are_written_by_the_next(spark, tmp_path, monkeypatch):
    splits = spark.createDataFrame([], "date date, split_ratio double, ticker string")
    args = (str(tmp_path / "landing"), splits, str(tmp_path / "store"), str(tmp_path / "ck"))
    spark.createDataFrame([_bar("A", 8, 10.0, 1)], BARS).write.parquet(args[0])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("pitlake.streaming.jobs.process_prices", stop)
        with pytest.raises(Exception, match="stopped"):
            stream_price_updates(spark, *args)
    assert [r.close_unadj for r in stream_price_updates(spark, *args).collect()] == [10.0]


def test_quarters_are_rebuilt_once_however_many_files_landed(spark, tmp_path, written):
    filings, facts, store, checkpoint = (str(tmp_path / x) for x in ("filings", "facts", "store", "ck"))

    def file(i):
        return (f"f{i}", 1, "N", "10-K", "20231231", f"2024020{i}", 0, 2023, "FY", "2024q1")

    spark.createDataFrame([file(1)], FILINGS).coalesce(1).write.parquet(filings)
    for i in (1, 2, 2):  # f2 is not filed yet, and states its fact twice
        spark.createDataFrame([(f"f{i}", "Assets", "v", "20231231", 0, "USD", 5.0, "2024q1")], FACTS).coalesce(1).write.mode(
            "append").parquet(facts)
    run = (spark, filings, facts, store, checkpoint)
    assert Counter(r.adsh for r in stream_new_filings(*run, batch_bytes=1).collect()) == {"f1": 1}
    assert written["fundamentals"] == 1
    spark.createDataFrame([file(2)], FILINGS).coalesce(1).write.mode("append").parquet(filings)
    assert Counter(r.adsh for r in stream_new_filings(*run).collect()) == {"f1": 1, "f2": 2}
    assert Counter(r.adsh for r in stream_new_filings(*run).collect()) == {"f1": 1, "f2": 2}
    assert written["fundamentals"] == 2


def test_small_request_files_are_answered_together(spark, tmp_path, written):
    day = dt.date(2024, 1, 8)
    tables = StoreTables(
        prices=spark.createDataFrame([(day, t, 1.0, 1.0, 1.0, 1.0, 1.0, 10, False, False) for t in "ABC"], PRICE_SCHEMA),
        spells=spark.createDataFrame([], MEMBERSHIP_SCHEMA), cik_map=spark.createDataFrame([], CIK_MAP_SCHEMA),
        fundamentals=spark.createDataFrame([], FUNDAMENTALS_SCHEMA))
    requests = str(tmp_path / "requests")
    for row in ((1, "A", day), (2, "B", dt.date(2024, 1, 9)), (3, "none", day), (4, None, day)):
        spark.createDataFrame([row], "request_id bigint, ticker string, as_of_date date").coalesce(1).write.mode("append").parquet(requests)
    want = _rows(point_in_time_snapshot(spark.read.parquet(requests), tables))
    assert _rows(stream_snapshot_requests(spark, requests, tables, str(tmp_path / "together"), str(tmp_path / "ck1"))) == want
    assert _rows(stream_snapshot_requests(spark, requests, tables, str(tmp_path / "single"), str(tmp_path / "ck2"), batch_bytes=1)) == want
    assert (written["together"], written["single"]) == (1, 4)


@pytest.mark.slow
def test_price_stream_over_batches_equals_batch_build(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    lt = Landed(spark, root)
    landing = str(tmp_path / "landing")
    # Land the bars as several files, newest batch first, so late bars arrive after later sessions.
    bars = lt.table("price_bars")
    for i, b in enumerate(sorted({r.batch for r in bars.select("batch").distinct().collect()}, reverse=True)[:4]):
        bars.where(F.col("batch") == b).write.parquet(f"{landing}/part{i}")
    # Then every bar delivered once more, as a re-delivery.
    bars.write.parquet(f"{landing}/all")
    got = stream_price_updates(spark, landing + "/*/*.parquet", lt.splits(), str(tmp_path / "store"),
                               str(tmp_path / f"ck-{uuid.uuid4().hex[:6]}"), batch_bytes=1)
    want = lt.prices()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


@pytest.mark.slow
@pytest.mark.parametrize("files", [1, 3])
def test_filing_stream_equals_batch_build(spark, data_dir, tmp_path, files):
    root, lt = f"{data_dir}/sf0.001", Landed(spark, f"{data_dir}/sf0.001")
    if files > 1:  # the tables as folders of part files, read in several micro-batches
        for name in ("filings", "filing_facts"):
            lt.table(name).repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
        root = str(tmp_path)
    got = stream_new_filings(spark, f"{root}/filings.parquet", f"{root}/filing_facts.parquet", str(tmp_path / "store"),
                             str(tmp_path / "ck"), batch_bytes=1)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, lt.fundamentals().collect()))
