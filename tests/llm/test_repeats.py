"""Both repeat removers against brute force, on texts invented here."""
import hashlib
import random

import pytest

from pitlake.llm import repeats
from pitlake.llm.substring_dedup import remove_earlier_passages
from pitlake.llm.suffix_dedup import remove_repeated_strings


def corpus(seed: int) -> list[tuple[int, str | None]]:
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(1, 7))) or "x"
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (12, 25, 40, 70)]
    rows = [(i, " ".join(rnd.choice(passages) if rnd.random() < 0.4 else text(rnd.randint(1, 30)) for _ in range(rnd.randint(0, 8))))
            for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(10)]
    rows += [(200, None), (201, ""), (202, "a" * 700), (203, "ab " * 300), (204, "\t\n"), (205, "x " * 90), (206, text(20000))]  # longer than one stretch of anchors
    rows.append((207, rows[-1][1][500:75000]))
    # Other texts with ids that are taken, one longer and one shorter than the first.
    rows += [(203, rows[3][1] + passages[3] * 3), (206, passages[3] + passages[2]), (200, passages[3]), (203, "ab " * 300)]
    rnd.shuffle(rows)
    return rows


def brute_bytes(rows, length):
    where = {}
    for r, (_, t) in enumerate(rows):
        b = (t or "").encode()
        for i in range(len(b) - length + 1):
            where[b[i : i + length]] = where.get(b[i : i + length], 0) + 1
    out = []
    for d, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if where[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def brute_words(rows, length):
    first = {}
    for d, t in rows:
        w = (t or "").encode().split()
        for i in range(len(w) - length + 1):
            k = tuple(w[i : i + length])
            first[k] = min(first.get(k, d), d)
    out = []
    for d, t in rows:
        w = (t or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < d:
                gone[i : i + length] = [True] * length
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        out.append((d, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("seed,limit", [(1, 4000), (2, 2)])
def test_removers_equal_brute_force(spark, docs, monkeypatch, seed, limit):
    # A limit of two sends most groups through the split into single windows.
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    rows = corpus(seed)
    got = remove_repeated_strings(spark, docs(rows), 80, 16).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_bytes(rows, 80)
    got = remove_earlier_passages(spark, docs(rows), 20, 4).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_words(rows, 20)


def test_empty_table(spark, docs):
    empty = docs([])
    assert remove_repeated_strings(spark, empty).count() == 0
    assert remove_earlier_passages(spark, empty).count() == 0
