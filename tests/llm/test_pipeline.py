"""Stages of the corpus pipeline on rows invented here."""
import random

import corpus_pipeline


def test_one_document_of_each_group_stays(spark, docs):
    text = "one two three four five six"
    rows = [(1, text), (2, text), (3, "quite another text about other things"), (3, "quite another text about other things"),
            (None, text), (5, None), (6, "")]
    got = corpus_pipeline.without_near_duplicates(spark, docs(rows), "")
    assert got.columns == ["doc_id", "text", "anchor"]
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [
        (0, text), (1, text), (3, "quite another text about other things"), (5, None)]


def test_documents_through_all_stages(spark, tmp_path):
    """Words are made up: one set of letters for each of two languages."""
    rnd = random.Random(5)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randint(3, 8))) for _ in range(400)]
             for lang, letters in (("aa", "abcdefghi"), ("zz", "qrstuvwxyz"))}
    say = lambda lang, n=12: " ".join(rnd.choices(words[lang], k=n))
    rows = [(i, f"{say(lang)}\n{say(lang)}\n{say(lang)}", lang) for i in range(60) for lang in [("aa", "zz")[i % 2]]]
    passage, item = "\n".join(say("aa") for _ in range(3)), say("zz", 40)
    rows += [(100, f"{passage}\n{say('aa', 30)}", "aa"), (101, f"own start {say('aa', 30)}\n{passage}", "aa"), (102, rows[4][1] + " end", "aa"),
             (103, f"{say('zz')}\n{item}\n{say('zz')}", "zz"), (104, "12 34 !", "aa"), (105, None, None)]
    docs = spark.createDataFrame([(i, "ab"[i % 2], lang, text and len(text), text, f"row {i}", i) for i, text, lang in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, language string, taken int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    schema = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(result.columns) == {*schema, "size", "source_size", "target"}
    got = {r.doc_id: r for r in result.collect()}
    assert not {103, 104, 105} & got.keys() and len(got) >= 60
    assert got[100].text == rows[60][1]
    assert got[101].text == rows[61][1].split("\n")[0] and got[101].n_chars == len(got[101].text)
    assert all(r.language == f"row {i}" and 0 <= r.taken <= 2 * r["size"] for i, r in got.items())
    assert abs(sum(r.taken for r in got.values()) - 1.5 * sum(r["size"] for r in got.values())) <= 1
