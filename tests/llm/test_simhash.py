"""SimHash fingerprints, bit-sliced comparison and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from stocklens.llm import simhash
from stocklens.llm.simhash import close_pairs, drop_near_duplicates, masks, near_duplicate_groups, text_fingerprint


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, size, radius):
    prints = [plain_fingerprint(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    smallest = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            smallest[g] = min(doc, smallest.get(g, doc))
    return prints, [smallest.get(g) for g in group], group


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(300)], np.uint64)
    values = np.concatenate([base[rng.integers(0, 20, 300)] ^ flips, np.array([0, 2**64 - 1], np.uint64)])
    expected = {(i, j) for i in range(len(values)) for j in range(len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}
    assert set(zip(*map(np.ndarray.tolist, close_pairs(values, values, radius)))) == expected
    assert set(zip(*map(np.ndarray.tolist, close_pairs(values, values, radius, above=True)))) == {(i, j) for i, j in expected if j > i}


@pytest.mark.parametrize("n", [10, 10**7, 10**10])
def test_close_fingerprints_agree_on_a_mask(n):
    rng = random.Random(n)
    for _ in range(300):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks(n, 4))


#: Made-up texts: near copies, repeats, short, empty and null ones.
WORDS = [f"w{i}" for i in range(400)]


def made_up_rows():
    rng = random.Random(5)
    long = [" ".join(rng.choices(WORDS, k=900)) for _ in range(4)]
    rows = [(i * 3, text) for i, text in enumerate(long)]
    for i, text in enumerate(long * 6):
        words = text.split()
        words[rng.randrange(len(words))] = f"Changed{i}"
        rows.append((100 + i, "\t ".join(words).upper() if i % 5 == 0 else " ".join(words)))
    return [*rows, (7, ""), (8, None), (9, " \n"), (2, "one two"), (1, "One  two"), (1, "One  two"), (None, "one two"), (None, "alone here"), (50, "é É ß"), (0, "other text of id zero")]


def test_fingerprint_of_each_text():
    for _, text in made_up_rows():
        assert text_fingerprint(None if text is None else text.encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("cell_limit", [4096, 5])
def test_groups_equal_brute_force(spark, monkeypatch, cell_limit):
    monkeypatch.setattr(simhash, "CELL_LIMIT", cell_limit)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    prints, groups, _ = plain_groups(rows, 4, 4)
    found = near_duplicate_groups(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    expected = sorted(((d, f"{p:016x}", g) for (d, _), p, g in zip(rows, prints, groups)), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_one_row_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    _, smallest, group = plain_groups(rows, 4, 4)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(dict(zip(group, smallest)).values(), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
