"""Token alignment against a plain comparison of all token pairs, on texts invented here."""
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitlake.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rnd = random.Random(9)
    words = ["weather", "Straße", "don't", "the", "The", "1234", "…", "取据", "🏳️‍🌈", "naïveté", "x" * 40, "\n\n", "  ", "e.g.", "<|endoftext|>", "</s>"]
    made = [rnd.choice(["", " ", "\n"]).join(rnd.choice(words) for _ in range(rnd.randint(1, 40))) for _ in range(80)]
    return [None, "", " ", "a", "kept▁not", " " * 5000 + "x", *made, *made[:5]]


def plain(text, ours, theirs):
    """(tokens of A and B with their byte ranges, groups as text), by comparing every pair of tokens."""
    a = ours.encode(" " + text, add_special_tokens=False)
    b = theirs.encode(text)
    ranges, at = [], 0
    for token in a.tokens:
        ranges.append((at, at + len(token)))  # one character a byte
        at += len(token)
    others, end = [], 0
    for i in b:
        name = theirs.id_to_piece(i)
        size = 1 if theirs.is_byte(i) else len(name.replace("▁", " ").encode())
        others.append((end, end + size))
        end += size
    assert at == end == len(text.encode()) + 1
    links = [(x, y) for x, r in enumerate(ranges) for y, s in enumerate(others) if r[0] < s[1] and s[0] < r[1]]
    groups, i, j = [], 0, 0
    for cut in sorted({r[1] for r in ranges} & {s[1] for s in others}):
        p, q = (next(k for k, r in enumerate(c) if r[1] == cut) + 1 for c in (ranges, others))
        groups.append(",".join(map(str, a.ids[i:p])) + "|" + ",".join(map(str, b[j:q])))
        i, j = p, q
    return a.ids, b, groups, Counter((a.ids[x], b[y]) for x, y in links)


@pytest.mark.parametrize("slice_size", [1 << 19, 20])
def test_equals_plain_comparison(spark, monkeypatch, slice_size):
    ours, theirs = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    ours.encode_special_tokens = True
    rows = [(i, t, 0) for i, t in enumerate(texts())]
    want = {i: plain(t, ours, theirs) if t and "▁" not in t else ([], [], [], Counter()) for i, t, _ in rows}
    if slice_size < 1000:  # the same, without Spark's workers in between
        monkeypatch.setattr(alignment, "SLICE", slice_size)
        with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
            loaded = alignment.load(a.read(), b.read())
        for i, text, _ in rows:
            found = alignment.align(text or "", *loaded) or alignment.NONE
            assert found[3] == ";".join(want[i][2])
            assert {(int(p) >> 32, int(p) & 0xFFFFFFFF): n for p, n in zip(*found[4:])} == want[i][3]
        return
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int").repartition(3)
    aligned = alignment.align_texts(spark, docs, *FILES)
    total = sum((w[3] for w in want.values()), Counter())
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    got = alignment.count_links(spark, aligned).collect()
    assert len(got) == len(rows)
    for row in got:
        a, b, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), ";".join(groups))
        assert row.n_links == links.total()
        assert row.n_best == sum(n for p, n in links.items() if total[p] == most[p[1]])
        assert row.count_sum == sum(n * total[p] for p, n in links.items())


def test_stretches():
    a, b = [1, 2, 3, 5, 8, 9, 10, 11, 12, 14], [1, 2, 3, 4, 6, 8, 9, 10, 11, 12, 13, 14]
    assert list(alignment.irregular(a, b)) == [(3, 5, 3, 6), (9, 10, 10, 12)]
    assert list(alignment.irregular(a, a)) == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(spark, alignment.align_texts(spark, docs, *FILES)).count() == 0
