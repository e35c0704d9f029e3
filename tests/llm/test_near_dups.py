"""SimHash components against brute force over all pairs, on texts and fingerprints invented here."""
import random

import numpy as np
import pytest
import xxhash

from pitlake.llm import near_dups
from pitlake.llm.components import components


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    ids, root = sorted(prints), {}
    for i in ids:
        if i not in root:
            root[i], todo = i, [i]
            while todo:
                a = todo.pop()
                for b in ids:
                    if b not in root and (prints[a] ^ prints[b]).bit_count() <= distance:
                        root[b] = i
                        todo.append(b)
    return root


@pytest.mark.parametrize("limit", [5000, 3])
def test_components_equal_brute_force(spark, docs, monkeypatch, limit):
    monkeypatch.setattr(near_dups, "CELL_LIMIT", limit)
    rnd = random.Random(limit)
    base = [" ".join(rnd.choice(("One", "two", "thrée", "four", "five", "six", "Seven")) for _ in range(rnd.randint(1, 400)))
            for _ in range(40)]
    rows = list(enumerate(base))
    for t in base:
        for _ in range(4):
            words = t.split()
            words[rnd.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "word"), (1004, "WORD"), (1005, "a b"), (1006, "word x")]
    got = near_dups.near_duplicates(spark, docs(rows)).collect()
    prints = {i: slow_simhash(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints)


def test_any_pair_within_three_bits_shares_a_cell():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    for shifts, bits in (([0, 32], 31),):
        cells = []
        for x in (a, b):
            who, cell = near_dups.anchor_cells(x, shifts, bits)
            cells.append(set(zip(who.tolist(), cell.tolist())))
        assert {i for i, _ in cells[0] & cells[1]} == set(range(len(a)))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, i) for i in range(501, 600)] + [(7, 7), (9, 8), (9, 8), (None, 3)]
    got = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in range(500, 600)}


def test_empty_table_and_missing_ids(spark, docs):
    assert near_dups.near_duplicates(spark, docs([])).count() == 0
    got = near_dups.near_duplicates(spark, docs([(None, "a b c"), (4, "a b c"), (4, "a b c")])).collect()
    assert sorted((r.component_id or 0) for r in got) == [0, 4, 4]
