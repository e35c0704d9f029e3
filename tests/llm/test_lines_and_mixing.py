"""Line removal and source mixing on small tables invented here."""
import random

from pitlake.llm.line_dedup import remove_repeated_lines
from pitlake.llm.mixing import mix_sources


def test_later_passages_of_lines_go(spark, docs):
    rows = [(1, "a\nb\nc\nd\nown 1"), (2, "x\na\n b\n\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "b\nc\nz"),
            (7, "q\nq\nq\nq\nq"), (8, "a\nb\nc"), (None, "a\nb\nc")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark, docs(rows)).collect()}
    assert got == {1: "a\nb\nc\nd\nown 1", 2: "x\ny", 3: "a\nb", 4: None, 5: "", 6: "b\nc\nz", 7: "q", 8: "", None: "a\nb\nc"}
    assert remove_repeated_lines(spark, docs(rows)).columns == ["doc_id", "text", "anchor"]
    assert remove_repeated_lines(spark, docs([])).count() == 0


def test_lines_of_texts_with_one_id(spark, docs):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "own\nlines\nonly\nhere"), (2, None)]
    got = {r.text for r in remove_repeated_lines(spark, docs(rows)).collect()}
    assert got == {"a\nb\nc", "d", "own\nlines\nonly\nhere", None}


def slow_targets(sizes: dict, weights=(5, 2, 1), share=1.5, repeats=2.0) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        free -= full
    return target


def test_mix_meets_every_budget(spark):
    rnd = random.Random(3)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice(["big"] * 6 + ["a", "B", "é", None, "tiny"])) for i in range(3000)]
    rows += [(3001, None, "only null"), (3002, "a b\x0bc", "a"), (3003, "x " * 5000, "tiny")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(table).collect()
    size = {i: len((t or "").encode().split()) for i, t, _ in rows}
    assert {r.doc_id: r["size"] for r in got} == size and len(got) == len(rows)
    by = {}
    for i, _, s in rows:
        by[s] = by.get(s, 0) + size[i]
    want = slow_targets(by)
    taken = {}
    for r in got:
        assert r.source_size == by[r.source] and abs(r.target - want[r.source]) < 1e-6
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again = mix_sources(table.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    got = mix_sources(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).collect()
    assert got[0].taken == 0 and got[0].target == 0


def test_mix_keeps_the_rows(spark):
    """Every column stays; repeated rows, and rows without an id, count one by one."""
    rows = [(None, f"no id {i}", "a", 1, "x") for i in range(200)] + [(7, "same row", "b", 2, None)] * 50 + [(8, "w " * 90, None, 3, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, range int, size string")
    got = mix_sources(table)
    assert got.columns == ["doc_id", "text", "source", "range", "size", "source_size", "target", "taken"]
    got = got.collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.source, r.range) for r in got))) == sorted(str(r[:4]) for r in rows)
    for source, in {(r.source,) for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        # All but one row are taken equally often, or once more.
        assert sum(r.taken % r["size"] > 0 for r in own) <= 1
