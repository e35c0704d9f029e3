"""Languages, benchmark leaks and nearest vectors, on rows built here and on the test tables."""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlake.llm.decontaminate import benchmark_passages, without_benchmark
from pitlake.llm.language import languages_of
from pitlake.llm.neighbours import nearest


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = languages_of(spark, docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_without_letters_or_labels(spark):
    schema = "doc_id long, text string, lang string, score int"
    rows = [(i, t, None, 1) for i, t in enumerate([None, "", "12 !?", "\U0001F600", "abc", "\U00020000"])]
    assert {r.lang_pred for r in languages_of(spark, spark.createDataFrame(rows, schema)).collect()} == {"und"}
    rows += [(100 + i, "hello there", "aa", 1) for i in range(8)] + [(200 + i, "günstig für", "bb", 1) for i in range(8)]
    got = {r.doc_id: r.lang_pred for r in languages_of(spark, spark.createDataFrame(rows, schema)).collect()}
    assert [got[i] for i in range(4)] == ["und"] * 4 and got[4] != "und" != got[5] and got[100] == "aa" and got[200] == "bb"
    assert languages_of(spark, spark.createDataFrame([], schema)).count() == 0


def test_benchmark_passages(spark):
    rnd = random.Random(1)
    text = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    items = [text(n) for n in (12, 30, 45)]
    changed = items[2].split()
    changed[3] = "other"
    edge = items[1].split()
    docs = [(0, text(80)), (1, f"{text(40)} {items[0].upper()}! {text(3)}"), (2, items[1]), (3, text(9) + " " + " ".join(changed)),
            (4, " ".join(items[2].split()[:20]) + " " + text(30)), (5, None), (6, ""), (7, " ".join(edge[1:])), (1, None), (None, items[0])]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, start int")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_words, round(r.similarity, 3)) for r in benchmark_passages(spark, table, bench).collect()}
    assert got == {(1, 0): (40, 12, 1.0), (2, 1): (0, 30, 1.0), (3, 2): (9, 45, round(37 / 45, 3)),
                   (7, 1): (0, 30, round(25 / 26, 3))}  # a document that lacks only the item's first word
    assert without_benchmark(spark, table, bench).count() == len(docs) - 5
    assert benchmark_passages(spark, table.limit(0), bench).count() == benchmark_passages(spark, table, bench.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    items = [(1, "Name the capital!"), (2, "水の沸点は何度ですか。"), (3, "..."), (4, "why"), (5, "你好")]
    docs = [(1, "Now name the Capital of it, name the capital"), (2, "問題:水の沸点は何度ですか?答え"), (3, "name a capital"), (4, "他说你好吗"), (5, "Why")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = benchmark_passages(spark, table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 3, 1.0), (2, 2, 2, 10, 1.0), (4, 5, 2, 2, 1.0), (5, 4, 0, 1, 1.0)]


def test_nearest_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    ids = np.array(sorted(rows))
    points = np.stack([rows[i] for i in ids])
    found = {}
    for r in nearest(spark, table, F.col("vec_id") % 20 == 0).collect():
        assert abs(r.score - rows[r.query_id] @ rows[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert set(found) == {i for i in rows if i % 20 == 0} and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = [len({i for i in ids[np.argsort(-(points @ rows[q]))] if i != q}.intersection(f.values()) & set(
        [i for i in ids[np.argsort(-(points @ rows[q]))] if i != q][:20])) for q, f in found.items()]
    assert np.mean(hits) / 20 >= 0.9


@pytest.mark.parametrize("spread", [0.25, 0.5, 1.0])
def test_nearest_vectors_of_unequal_length(spark, spread):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 64))
    points *= np.exp(spread * rng.normal(size=2000))[:, None] / np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(spark, table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {q: [i for i in np.argsort(-(points @ points[q])) if i != q][:20] for q in range(0, 2000, 20)}
    assert np.mean([len(found[q].intersection(b)) for q, b in best.items()]) / 20 >= 0.9


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (9, [0.5, -2.0]), (20, [0.0, 0.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = sorted(map(tuple, nearest(spark, table, F.col("vec_id") % 20 == 0).collect()))
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 9, 0.5)]
    assert nearest(spark, table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_odd_dimension(spark):
    rows = [(i, [1.0, float(i)]) for i in range(1, 5)]
    for stray in (100, 104):
        table = spark.createDataFrame([*rows, (stray, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>")
        assert [r.vec_id for r in nearest(spark, table, F.col("vec_id") == 1).orderBy("rank").collect()] == [4, 3, 2]
