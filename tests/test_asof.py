import datetime as dt

from pitlake.operators.asof import asof_backward, asof_backward_bounded

D = dt.date


def test_bounded_asof_equals_plain_and_brute_force(spark):
    data = spark.createDataFrame(
        [("A", D(2001, 1, 2), 1.0), ("A", D(2019, 12, 30), 2.0), ("B", D(2005, 6, 1), 3.0),
         ("B", D(2020, 1, 10), None), ("C", D(2020, 2, 1), 4.0)],
        "k string, t date, v double",
    )
    keys = spark.createDataFrame(
        [("A", D(2019, 12, 31)), ("A", D(2001, 1, 1)), ("B", D(2019, 12, 31)), ("B", D(2020, 1, 10)),
         ("C", D(2019, 12, 31)), ("Z", D(2019, 12, 31)), ("A", D(2010, 1, 1))],
        "k string, at date",
    )
    plain = {(r.k, r.at): r.m for r in asof_backward(keys, data, ["k"], "at", "t", ["t", "v"], "m").collect()}
    bounded = {(r.k, r.at): r.m for r in asof_backward_bounded(keys, data, ["k"], "at", "t", ["t", "v"], "m").collect()}
    assert plain == bounded
    rows = data.collect()
    for (k, at), m in plain.items():
        older = [r for r in rows if r.k == k and r.t <= at]
        want = max(older, key=lambda r: r.t) if older else None
        assert (m is None) == (want is None)
        if want is not None:
            assert (m.t, m.v) == (want.t, want.v)
    assert bounded[("B", D(2020, 1, 10))].v is None      # a null payload field is not borrowed
    assert bounded[("B", D(2019, 12, 31))].t == D(2005, 6, 1)   # years old still matches
