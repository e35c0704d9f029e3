"""Fact versions, strict trailing-twelve-month values and kept ticker ranges against plain recomputation."""
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitlake.operators.fundamentals import fact_versions, facts_as_known, facts_on
from pitlake.operators.snapshot import open_tables
from pitlake.operators.strict import strict_ttm_states
from pitlake.plans.landed import Landed
from pitlake.schemas import FLOW_TAGS, PRICE_SCHEMA
from pitlake.session import materialize
from pitlake.store import writers as wr

D = dt.date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fund(request, spark, data_dir):
    return materialize(spark, Landed(spark, f"{data_dir}/{request.param}").fundamentals(), "facts")


def test_one_run_over_many_dates_equals_single_lookups(spark, fund, tmp_path):
    stored = wr.write_fact_versions(spark, fact_versions(fund), str(tmp_path))
    dates = [D(2009, 1, 1), D(2012, 6, 30), D(2016, 3, 31), D(2020, 2, 29), D(2030, 1, 1)]
    table = spark.createDataFrame([(d,) for d in [*dates, dates[1], None]], "as_of_date date")
    got = defaultdict(list)
    for r in facts_on(stored, table).collect():
        got[r.as_of_date].append(tuple(r)[1:])
    for day in dates:
        assert sorted(got[day], key=str) == sorted(map(tuple, facts_as_known(fund, day).collect()), key=str)
    assert facts_on(stored, table.where("as_of_date is null")).count() == 0


def test_few_large_files_of_versions_are_work_for_many_tasks(spark):
    rows = [(1, "Assets", 0, D(2019, 12, 31), D(2020, 1, 1), None, float(i), f"a{i}") for i in range(50)]
    versions = spark.createDataFrame(rows, "cik long, tag string, qtrs tinyint, fact_date date, known_from date, known_to date, value double, adsh string").coalesce(1)
    found = facts_on(versions, spark.createDataFrame([(D(2021, 1, m),) for m in (1, 2)], "as_of_date date"))
    assert found.count() == 100
    assert found.select(F.spark_partition_id()).distinct().count() > 4


def test_later_repeats_and_ties_make_versions(spark):
    rows = [("a1", D(2020, 2, 1), 5.0), ("a3", D(2020, 2, 1), None), ("a2", D(2020, 2, 1), 7.0), ("b", D(2021, 2, 1), 5.0), ("c", None, 1.0)]
    fund = spark.createDataFrame([(1, "Assets", 0, D(2019, 12, 31), *r) for r in rows],
                                 "cik long, tag string, qtrs tinyint, fact_date date, adsh string, filed_date date, value double")
    got = sorted((r.known_from, r.known_to, r.value, r.adsh) for r in fact_versions(fund).collect())
    assert got == [(D(2020, 2, 1), D(2021, 2, 1), None, "a3"), (D(2021, 2, 1), None, 5.0, "b")]


def plain_ttm(known):
    """The value from {(qtrs, fact_date): value}, by the rule's own words."""
    years = sorted(d for q, d in known if q == 4)
    quarters = sorted(d for q, d in known if q == 1)
    if years:
        later = [d for d in quarters if d > years[-1]]
        before = [max((p for p in quarters if 358 <= (d - p).days <= 372), default=None) for d in later]
        if None not in before:
            return known[4, years[-1]] + sum(known[1, d] for d in later) - sum(known[1, d] for d in before)
    last = quarters[-4:]
    if len(last) == 4 and all(84 <= (b - a).days <= 98 for a, b in zip(last, last[1:])):
        return sum(known[1, d] for d in last)
    return None


def test_strict_ttm_equals_replaying_all_filings(fund):
    groups = defaultdict(list)
    flows = fund.where(F.col("tag").isin(list(FLOW_TAGS)) & F.col("qtrs").isin(1, 4) & F.col("fact_date").isNotNull()
                       & F.col("filed_date").isNotNull() & F.col("cik").isNotNull())
    for r in flows.collect():
        groups[r.cik, r.tag].append((r.filed_date, r.adsh, r.value is not None, r.value or 0.0, r.qtrs, r.fact_date))
    states = strict_ttm_states(fund)
    assert "Python" not in states._jdf.queryExecution().toString() and "InPandas" not in states._jdf.queryExecution().toString()
    got = {(r.cik, r.tag, r.state_date): (r.usable, r.ttm) for r in states.collect()}
    checked = 0
    for (cik, tag), rows in groups.items():
        known, rows = {}, sorted(rows)
        for k, (filed, _, has, value, qtrs, date) in enumerate(rows):
            known[qtrs, date] = value if has else None
            if k + 1 == len(rows) or rows[k + 1][0] != filed:
                usable = {f: v for f, v in known.items() if v is not None}
                want = plain_ttm(usable)
                is_usable, ttm = got.pop((cik, tag, filed))
                assert is_usable == bool(usable) and ttm == (want if want is None else pytest.approx(want))
                checked += ttm is not None
    assert not got and checked > 100


def test_ranges_follow_every_write(spark, tmp_path):
    store = str(tmp_path)

    def write(batch, *data):
        rows = [(d, t, 1.0, 1.0, 1.0, 2.0, 2.0, 10, False, False) for t, d in data]
        wr.write_prices(spark, spark.createDataFrame(rows, PRICE_SCHEMA), store, batch)
        stored = wr.read_prices(spark, store).groupBy("ticker").agg(F.min("date"), F.max("date"))
        assert sorted(map(tuple, wr.price_ranges(spark, store).collect())) == sorted(map(tuple, stored.collect()))

    write("backfill", ("A", D(2020, 1, 2)), ("A", D(2020, 1, 6)), ("B", D(2020, 1, 3)))
    write("day", ("A", D(2020, 1, 7)), ("C", D(2020, 1, 7)))
    write("day", ("C", D(2020, 1, 8)))  # the same batch again, without A
    write("backfill", ("A", D(2020, 1, 3)))


def test_lookups_read_no_prices_for_last_dates(spark, data_dir, tmp_path):
    lt = Landed(spark, f"{data_dir}/sf0.001")
    recent = lt.prices().where(F.col("date") >= "2025-11-03")
    store = str(tmp_path)
    wr.write_prices(spark, recent, store, "backfill")
    ranges = wr.price_ranges(spark, store)
    assert all("/price_ranges/" in file for file in ranges.inputFiles())
    wr.write_membership(spark, lt.spells(), store)
    wr.write_fundamentals(spark, lt.fundamentals(), store)
    wr.write_table(spark, lt.cik_map(), store, "cik_map")
    wr.write_table(spark, lt.splits(), store, "splits")
    assert open_tables(spark, store).last_dates.count() == recent.select("ticker").distinct().count()
