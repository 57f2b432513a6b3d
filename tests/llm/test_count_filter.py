"""Exact base scores by brute force; the filter's counts; held-out texts get likelier."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from stocklens.llm import count_filter
from stocklens.llm.count_filter import CountFilter, level_counts, score_texts, text_tokens, train, train_and_score
from stocklens.operators.staging import stage
from tests.llm.corpus import SCHEMA, odd_documents


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_filter_returns_the_level_of_every_count():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40000, dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, 40000), 10**6)
    thresholds = level_counts(int(counts.max()))
    segment, rest = count_filter._address(keys, 2)
    cells = [(n, count_filter._segment(rest[segment == n], counts[segment == n], thresholds)) for n in range(4)]
    found = CountFilter(cells, 0, 4, 2).levels(keys)
    true = np.searchsorted(thresholds, counts, "right")
    assert (found >= true).all() and (found == true).mean() > 0.99
    assert (CountFilter(cells, 0, 4, 2).levels(rng.integers(0, 2**64, 40000, dtype=np.uint64)) > 0).mean() < 0.02


@pytest.mark.parametrize("frequent, at_once, segment_tokens", [(1 / (1 << 17), 1 << 28, 1 << 18), (0.01, 1 << 18, 2000)])
def test_base_scores_are_exact(spark, monkeypatch, frequent, at_once, segment_tokens):
    monkeypatch.setattr(count_filter, "FREQUENT", frequent)
    monkeypatch.setattr(count_filter, "BROADCAST_BYTES", at_once)
    monkeypatch.setattr(count_filter, "SEGMENT_TOKENS", segment_tokens)
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", levels int").repartition(3)
    model = train(docs.filter("coalesce(doc_id % 5, 0) != 2"))
    counts = Counter(t for r in rows if (r[0] or 0) % 5 != 2 for t in plain_tokens(r[1]))
    assert (model.total, model.distinct) == (sum(counts.values()), len(counts))
    expected = []
    for row in rows:
        tokens = plain_tokens(row[1])
        base = sum(math.log10((counts[t] + 1) / (model.total + model.distinct + 1)) for t in tokens)
        expected.append((str(row[0]), len(tokens), sum(counts[t] > 0 for t in tokens), pytest.approx(base)))
    found = score_texts(docs, model).collect()
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.base_score) for r in found) == sorted(expected, key=lambda r: (*r[:3], r[3].expected))
    assert all(r.score < 0 for r in found)


def test_pairs_help_on_held_out_texts(spark):
    rng = random.Random(2)
    follows = {i: rng.choices(range(200), k=3) for i in range(200)}

    def text():
        words = [rng.randrange(200)]
        for _ in range(80):
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(f"w{i}" for i in words)

    docs = spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string")
    found = score_texts(docs.filter("doc_id >= 500"), train(docs.filter("doc_id < 500"))).selectExpr("avg(score / n_tokens) s", "avg(base_score / n_tokens) b").first()
    assert found.s > found.b + 1 and found.s < -math.log10(3)


@pytest.mark.parametrize("text", ["w x " * 50, "y z " * 50, "one two three " * 30])
def test_every_training_text_shapes_the_pair_weights(spark, text):
    model = train(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert model.weights.max() > 0.5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = train(docs)
    assert score_texts(docs, model).count() == 0
    assert score_texts(spark.createDataFrame([(1, "a b")], docs.schema), model).first().n_known == 0


def test_tokens_split_at_ascii_white_space():
    text = "A b\tC\x0b\x0cÉ d e\x1cf"
    assert len(text_tokens([text.encode(), b""]).words) == 7


def test_one_look_up_gives_the_same_scores(spark):
    docs = spark.createDataFrame([row for row in odd_documents() if row[0] is not None], SCHEMA).repartition(3)
    held_out = count_filter.in_fold("doc_id", 7, 2)
    _, found = train_and_score(docs, held_out)
    apart = score_texts(docs, train(docs.filter(~held_out)))
    exact = lambda rows: sorted((r.id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows.collect())
    assert exact(found) == exact(apart)


def test_a_large_filter_gives_the_same_scores_and_stores_texts_once(spark, monkeypatch):
    docs = spark.createDataFrame([row for row in odd_documents() if row[0] is not None], SCHEMA).repartition(3)
    stored = []
    monkeypatch.setattr(count_filter, "SEGMENT_TOKENS", 200)
    monkeypatch.setattr(count_filter, "stage", lambda df, name, **options: stored.append(name) or stage(df, name, **options))
    results = []
    for limit in (1 << 28, 1 << 18):
        monkeypatch.setattr(count_filter, "BROADCAST_BYTES", limit)
        model, found = train_and_score(docs, count_filter.in_fold("doc_id", 7, 2))
        results.append(sorted((r.id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found.collect()))
    assert model.bits >= 3 and results[0] == results[1]
    assert len(stored) <= 8
