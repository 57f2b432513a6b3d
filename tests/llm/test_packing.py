"""Packed sequences hold every id once, gapless, with little padding."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stocklens.llm.encoding import text_encoder, tokenizer_path
from stocklens.llm.packing import pack_documents, packed
from tests.llm.corpus import SCHEMA, odd_documents


def check(pieces, documents, capacity):
    """``documents``: packed ids of each, with repeats."""
    places, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, len(p.ids) // 4))
        parts[p.id].append(p)
    lengths = []
    for runs in places.values():
        end = 0
        for offset, length in sorted(runs):
            assert offset == end and length
            end += length
        assert end <= capacity
        lengths.append(end)
    found = []
    for own in parts.values():
        total = b"".join(p.ids for p in sorted(own, key=lambda p: p.start))
        found.append((len(total), sorted(p.doc_tokens for p in own)[0]))
    assert sum(size for size, _ in found) == sum(map(len, documents))
    return lengths


def test_every_id_is_packed_once(spark):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", ids string").repartition(3)
    pieces = pack_documents(docs, tokenizer_path(), end_id=0).collect()
    encoded = [(r[0], ids + b"\0\0\0\0") for r, ids in zip(rows, text_encoder(tokenizer_path()).encode([r[1] for r in rows]))]
    check(pieces, [ids for _, ids in encoded], 1024)
    ids_of = defaultdict(list)
    for doc, ids in encoded:
        ids_of[doc].append(ids)
    for doc, texts in ids_of.items():
        own = [p for p in pieces if p.id == doc]
        if len(texts) == 1:
            assert b"".join(p.ids for p in sorted(own, key=lambda p: p.start)) == texts[0]
            assert {p.doc_tokens for p in own} == {len(texts[0]) // 4}
        else:
            assert all(any(ids[4 * p.start :].startswith(p.ids) for ids in texts) for p in own)


@pytest.mark.parametrize("capacity", [1024, 100, 1])
def test_little_padding(capacity):
    documents = [(i, bytes(4 * (i * 37 % 2500 + 1))) for i in range(2000)]
    lengths = [sum(len(p.ids) // 4 for p in sequence) for sequence in packed(iter(documents), capacity)]
    tokens = sum(len(ids) // 4 for _, ids in documents)
    assert sum(lengths) == tokens and max(lengths) <= capacity
    padding = sum(capacity - n for n in lengths if n & (n - 1))
    assert padding < 0.02 * tokens


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0
