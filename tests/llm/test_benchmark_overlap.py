"""Benchmark passages against a plain edit-distance search over whole texts."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from stocklens.llm import benchmark_overlap
from stocklens.llm.benchmark_overlap import ItemIndex, allowed_edits, benchmark_passages, plain_text


def least_edits(item: bytes, text: bytes) -> int:
    """Edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


#: Made-up benchmark items and documents that hold them with edits.
def made_up(seed: int):
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdkl" for b in "aeé" for c in ("n", "st", "rm", "")]
    line = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, line(n)) for i, n in enumerate([9, 20, 45, 60, 4, 30, 70])]
    texts = []
    for k in range(24):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randrange(0, 14)):
            at = rng.randrange(len(text))
            rng.choice([lambda: text.pop(at), lambda: text.insert(at, "x"), lambda: text.__setitem__(at, "y")])()
        texts.append(f"{line(k * 5)} {''.join(text)}\n {line(40 - k)}")
    return items, texts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_what_a_full_alignment_finds(seed):
    items, texts = made_up(seed)
    index = ItemIndex(items)
    plain = [plain_text(text) for text in texts]
    found = {(at, index.ids[item]): edits for at, item, edits, *_ in index.search(plain)}
    expected = {}
    for at, text in enumerate(plain):
        for item, wanted in items:
            wanted = plain_text(wanted)
            if (edits := least_edits(wanted, text)) <= allowed_edits(len(wanted)):
                expected[at, item] = edits
    assert found == expected and len({e for e in found.values()}) > 3


@pytest.mark.parametrize("at_once", [None, 50])
def test_repetitive_texts(monkeypatch, at_once):
    if at_once:
        monkeypatch.setattr(benchmark_overlap, "PLACES_AT_ONCE", at_once)
        monkeypatch.setattr(benchmark_overlap, "DIAGONALS_AT_ONCE", at_once)
        monkeypatch.setattr(benchmark_overlap, "SEARCH_BYTES", at_once)
    items = [(1, "-" * 80), (2, "-" * 79 + "x"), (3, "-" * 40 + "=" * 40), (4, "ab " * 30), (5, "-" * 60 + "end of a list")]
    texts = [b"-" * 700, b"-" * 50, b"ab " * 99 + b"-" * 300 + b"=" * 90, b"-" * 200 + b"end of a long list"]
    index = ItemIndex(items)
    found = {(at, index.ids[item]): edits for at, item, edits, *_ in index.search(texts)}
    expected = {(at, item): least_edits(plain_text(wanted), text) for at, text in enumerate(texts) for item, wanted in items}
    assert found == {(at, item): edits for (at, item), edits in expected.items() if edits <= allowed_edits(len(plain_text(dict(items)[item])))}


def test_long_text_of_one_character_takes_bounded_memory():
    index = ItemIndex([(1, "-" * 79 + "x")])
    tracemalloc.start()
    assert [edits for _, _, edits, *_ in index.search([b"-" * 300_000])] == [1]
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_whole_table_with_odd_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_BYTES", broadcast_bytes)
    items, _ = made_up(4)
    passage = items[3][1]
    docs = [(1, f"x {passage.upper()} y"), (2, passage.replace(" ", "\n\t")), (2, passage), (None, passage), (3, None), (4, ""), (5, "a " * 50000 + passage + " b" * 50000), (6, "say yes now"), (7, "yesterday")]
    bench = [*items, (90, None), (91, " "), (92, "Yes"), items[3]]
    found = benchmark_passages(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, edits int"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    assert sorted((str(r.id), r.item_id, r.edits) for r in found) == [("1", 3, 0), ("2", 3, 0), ("2", 3, 0), ("5", 3, 0), ("6", 92, 0), ("None", 3, 0)]
    assert {r.passage for r in found} == {plain_text(passage).decode(), "yes"}


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, bench).count() == 0
    assert benchmark_passages(spark.createDataFrame([(1, "text")], docs.schema), bench).count() == 0
