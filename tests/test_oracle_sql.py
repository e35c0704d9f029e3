"""Each query equals its reference SQL run by DuckDB over the same landed tables."""

import glob
import math
import os

import duckdb
import pytest

from pitlake.plans import jobs as j
from pitlake.plans import queries as q
from pitlake.plans.sql import NAMES, load

QUERIES = {
    "process_prices": q.process_prices,
    "build_fundamentals": q.build_fundamentals,
    "resolve_cik": q.resolve_cik,
    "quarter_completeness": j.quarter_completeness,
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        view = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    want = rows(con.execute(load(name)).fetchall())
    got = rows(QUERIES[name](spark, root).collect())
    assert got == want
