"""Trees and proofs against a plain in-memory tree over texts invented here."""
import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitlake.llm.manifest import dataset_proofs, digest_of, fold
from pitlake.llm.queries import manifest_proofs

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the siblings by level."""
    found, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, place in enumerate(at):
            run = range(place - place % 16, min(len(level), place - place % 16 + 16))
            found[k].append(([level[i] for i in run if i < place], [level[i] for i in run if i > place]))
        level, at = [H(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], found


def expected(rows):
    """(leaf, subroot, root, siblings) by doc_id for (doc_id, source, text) rows."""
    line = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups[row[1]].append((row[0], H(*map(line, row))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf for _, leaf in groups[s]]) for s in names}
    root, upper = plain_tree([built[s][0] for s in names])
    return {i: (leaf, built[s][0], root, own + above)
            for s, above in zip(names, upper) for (i, leaf), own in zip(groups[s], built[s][1])}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 17, "": 1, "é": 256, "z": 257}, {f"s{k}": 1 + k % 3 for k in range(40)}, {"big": 4200, "b": 2}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 10007, source, None if i % 50 == 3 else f"text {i % 5}"))
            i += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", digest_of(*map(F.col, ("doc_id", "source", "text"))).alias("digest"))
    got = dataset_proofs(spark, leaves, ["doc_id"]).withColumn("folded", fold(F.col("digest"), F.col("steps")))
    want, found = expected(rows), got.collect()
    assert len(found) == len(rows)
    for row in found:
        leaf, subroot, root, steps = want[row.doc_id]
        assert (row.digest, row.top, row.root, row.folded) == (leaf, subroot, root, root)
        assert [(s.before, s.after) for s in row.steps] == [("".join(b), "".join(a)) for b, a in steps]


def test_altered_documents_fail(spark, tmp_path):
    rows = [(i, "web", None, 3, "No" if i % 2 else "no") for i in range(300)] + [(None, None, None, None, None)] * 20
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest_proofs(spark, str(tmp_path)).collect()
    altered = {i for i in range(1, 300, 2) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert len(found) == 320 and altered == {r.doc_id for r in found if not r.verified}


def test_empty_table(spark):
    assert dataset_proofs(spark, spark.createDataFrame([], "tree string, doc_id long, digest string"), ["doc_id"]).count() == 0
