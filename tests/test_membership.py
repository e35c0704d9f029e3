import datetime as dt

import pytest

from pitlake.operators import membership as mb
from pitlake.sources.pages import change_table_rows, extract_change_tables, normalize_changes

D = dt.date
CHANGES = "page_id bigint, seq int, date date, ticker_added string, name_added string, ticker_removed string, name_removed string"


def changes(spark, rows):
    return spark.createDataFrame(
        [(1, i + 1, d, a, None, r, None) for i, (d, a, r) in enumerate(rows)], CHANGES
    )


def spells(spark, rows):
    return {(r.ticker, r.entry_date, r.exit_date) for r in mb.membership_timeline(changes(spark, rows)).collect()}


def test_timeline_reentry_swap_and_ignored_events(spark):
    got = spells(spark, [
        (D(2003, 4, 7), "KELP", None), (D(2008, 9, 15), None, "KELP"), (D(2012, 2, 20), "KELP", None),
        (D(2014, 11, 3), "MOSS", "FERN"),               # remove of a non-member: ignored
        (D(2018, 5, 14), "KELP", None),                 # add of a member: ignored
        (D(2019, 8, 1), "REED", "REED"),                # add and remove in one row
    ])
    assert got == {
        ("KELP", D(2003, 4, 7), D(2008, 9, 15)), ("KELP", D(2012, 2, 20), None),
        ("MOSS", D(2014, 11, 3), None), ("REED", D(2019, 8, 1), D(2019, 8, 1)),
    }


def test_membership_boundaries_and_constituents(spark):
    sp = mb.membership_timeline(changes(spark, [
        (D(2002, 7, 8), "KELP", None), (D(2002, 7, 8), "FERN", None), (D(2009, 3, 23), None, "FERN"),
        (D(2009, 3, 23), "MOSS", None),
    ]))
    keys = spark.createDataFrame(
        [("FERN", D(2002, 7, 8)), ("FERN", D(2009, 3, 23)), ("FERN", D(2009, 3, 22)), ("NONE", D(2005, 5, 5))],
        "ticker string, as_of_date date",
    )
    hit = {(r.ticker, r.as_of_date): (r.sp500_entry_date, r.sp500_exit_date) for r in mb.membership_spell(keys, sp).collect()}
    spell = (D(2002, 7, 8), D(2009, 3, 23))
    assert hit == {("FERN", D(2002, 7, 8)): spell, ("FERN", D(2009, 3, 22)): spell}
    cons = mb.constituents_on(mb.dates_frame(spark, [D(2008, 12, 31), D(2010, 12, 31), D(2009, 3, 23)]), sp)
    got = {(r.as_of_date, r.ticker) for r in cons.collect()}
    assert got == {(D(2008, 12, 31), "KELP"), (D(2008, 12, 31), "FERN"), (D(2010, 12, 31), "KELP"),
                   (D(2010, 12, 31), "MOSS"), (D(2009, 3, 23), "KELP"), (D(2009, 3, 23), "MOSS")}


# A page with invented companies, made up for the test: another table first, then the change table.
PAGE = """<html><body><table class="wikitable"><tr><th>Rank</th><th>City</th></tr><tr><td>1</td><td>Oldport</td></tr></table>
<table class="wikitable">
<tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th><th colspan="2">Removed</th><th rowspan="2">Reason</th></tr>
<tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr>
<tr><td>2021-05-17</td><td>—</td><td></td><td>n/a</td><td></td><td>void</td></tr>
<tr><td rowspan="3">March 8, 2016</td><td>moss.a</td><td> Moss &amp; Sons </td><td>-</td><td></td><td>spin-off</td></tr>
<tr><td></td><td></td><td>fern |</td><td>Fern Foods</td><td>merger</td></tr>
<tr><td>REED</td><td>Reed Rail</td><td>KELP</td><td>Kelp Kitchens</td><td>size</td></tr>
<tr><td>May 2, 2011[4]</td><td>FERN</td><td>Fern Foods</td><td></td><td></td><td>growth</td></tr>
</table></body></html>"""


def test_change_table_extraction_spans_and_cells():
    rows = change_table_rows(7, PAGE)
    assert [r[1] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0][2] == ["Effective Date Effective Date", "Added Ticker", "Added Security", "Removed Ticker",
                          "Removed Security", "Reason Reason"]
    assert rows[1][3] == ["March 8, 2016", "moss.a", "Moss & Sons", "-", "", "spin-off"]
    assert rows[3][3] == ["March 8, 2016", "REED", "Reed Rail", "KELP", "Kelp Kitchens", "size"]
    with pytest.raises(ValueError):
        change_table_rows(8, "<table class='wikitable'><tr><th>Rank</th></tr></table>")


def test_normalize_changes(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id bigint, html string")
    got = sorted(tuple(r)[:4] + (r.ticker_removed,) for r in normalize_changes(extract_change_tables(pages)).collect())
    day = D(2016, 3, 8)
    assert [g for g in got if g[1] < 5] == [
        (7, 1, D(2021, 5, 17), None, None), (7, 2, day, "MOSS.A", None), (7, 3, day, None, "FERN"), (7, 4, day, "REED", "KELP")]


def test_turnover_and_limit(spark):
    sp = mb.membership_timeline(changes(spark, [
        (D(2000, 1, 1), "B", None), (D(2000, 6, 1), "A", "B"), (D(2001, 3, 1), "C", None),
    ]))
    t = {r.year: (r.entries, r.exits, r.members_at_end) for r in mb.index_turnover(sp).collect()}
    assert t == {2000: (2, 1, 1), 2001: (1, 0, 2)}
    assert [r.ticker for r in mb.limit_universe(sp, 2).collect()] == ["A", "B"]


@pytest.mark.slow
def test_timeline_matches_state_machine(spark, sf001):
    from pitlake.plans.landed import Landed

    ch = Landed(spark, sf001).changes().toPandas().sort_values("seq")
    ev = []
    for r in ch.itertuples():
        if r.ticker_added is not None:
            ev.append((r.ticker_added, r.date, r.seq, 0))
        if r.ticker_removed is not None:
            ev.append((r.ticker_removed, r.date, r.seq, 1))
    state, want = {}, set()
    for t, d, s, k in sorted(ev):
        if k == 0 and t not in state:
            state[t] = d
        elif k == 1 and t in state:
            want.add((t, state.pop(t), d))
    want |= {(t, d, None) for t, d in state.items()}
    got = {tuple(r) for r in Landed(spark, sf001).spells().collect()}
    assert got == want
