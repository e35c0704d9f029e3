import datetime as dt

from pyspark.sql import functions as F

from pitlake.functions import clean_ticker, month_ends, parse_event_date, session_date, yyyymmdd_to_date


def test_clean_ticker(spark):
    rows = [("ALLE |",), ("brk.b",), ("n/a",), ("—",), (" WFGF ",), ("KVJR[3]",), ("",), (None,), ("123",), ("nan",)]
    df = spark.createDataFrame(rows, "t string").select(clean_ticker("t").alias("c"))
    assert [r.c for r in df.collect()] == ["ALLE", "BRK.B", None, None, "WFGF", "KVJR", None, None, None, None]


def test_parse_event_date(spark):
    rows = [("June 20, 2024",), ("Jun 5, 2024",), ("2024-06-05",), ("January 22, 2020[10]",), ("",), ("soon",),
            (" October 1, 2023 ",)]
    df = spark.createDataFrame(rows, "t string").select(parse_event_date("t").alias("d"))
    assert [r.d for r in df.collect()] == [
        dt.date(2024, 6, 20), dt.date(2024, 6, 5), dt.date(2024, 6, 5), None, None, None, dt.date(2023, 10, 1)
    ]


def test_yyyymmdd_to_date(spark):
    df = spark.createDataFrame([(20231230,), (20240202,), (0,), (20230231,), (None,)], "v bigint")
    out = [r.d for r in df.select(yyyymmdd_to_date("v").alias("d")).collect()]
    assert out == [dt.date(2023, 12, 30), dt.date(2024, 2, 2), None, None, None]


def test_session_date_keeps_new_york_date(spark):
    # 04:00 UTC in summer and 05:00 UTC in winter are both New York midnight.
    rows = [(dt.datetime(2024, 7, 1, 4, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 1, 5, 5, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 5, 3, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(session_date(F.col("ts")).alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2024, 7, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 4)]


def test_month_ends():
    m = month_ends("2000-01-31", "2000-04-30")
    assert m == [dt.date(2000, 1, 31), dt.date(2000, 2, 29), dt.date(2000, 3, 31), dt.date(2000, 4, 30)]
    assert len(month_ends("2000-01-31", "2025-12-31")) == 312
