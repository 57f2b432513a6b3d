"""The network's slopes, its accuracy on held-out texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stocklens.llm import toxicity
from stocklens.llm.toxicity import loss_slopes, new_parameters, pool_windows, score_toxicity, text_scores, text_windows, text_words, train, train_on, training_windows, window_results


def made_up_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Random words; made-up insults, in one of three spellings each, mark the toxic ones."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ta", "no", "ré") for b in ("mi", "lu", "so", "ke") for c in ("n", "r", "st", "")]
    toxic = np.array([rng.random() < 0.3 for _ in range(count)])
    texts = []
    for bad in toxic:
        text = rng.choices(words, k=rng.choice([5, 30, 200]))
        for _ in range(max(1, len(text) // 40) if bad else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["grumbolt", "Grumbolts!", "pofflewick", "pofflewicked"]))
        texts.append(" ".join(text))
    return texts, toxic


def test_slopes_equal_differences(monkeypatch):
    for name, value in {"WORD_ROWS": 50, "GRAM_ROWS": 50, "WINDOW": 5, "STEP": 3}.items():
        monkeypatch.setattr(toxicity, name, value)
    p = {name: value.astype(float) for name, value in new_parameters(1).items()}
    sequences = [text_words(t) for t in ("one two three four five six seven eight", "a bad, word", "", "seven idiots")]
    vocabulary, windows, firsts = text_windows(sequences)
    assert {w for i in windows.ravel() if i < len(vocabulary.rows) for w in [i]} == set(range(len(vocabulary.rows)))
    weights = pool_windows(window_results(p, vocabulary.vectors(p), windows), firsts)[1]
    monkeypatch.setattr(toxicity, "pool_windows", lambda results, first: (np.add.reduceat(weights * results, first), weights))
    case = vocabulary, windows, firsts, np.array([True, False, False, True]), np.array([1.0, 2, 2, 1])
    slopes = loss_slopes(p, *case)[1]
    rng = np.random.default_rng(0)
    for name, values in p.items():
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in values.shape)
            true, values[at] = values[at], values[at] + 1e-5
            above = loss_slopes(p, *case)[0]
            values[at] = true - 1e-5
            assert slopes[name][at] == pytest.approx((above - loss_slopes(p, *case)[0]) / 2e-5, abs=1e-7)
            values[at] = true


def test_held_out_accuracy_and_whole_texts(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 60)
    known, marks = made_up_texts(500, 1)
    network = train([training_windows(text) for text in known], marks)
    texts, toxic = made_up_texts(300, 2)
    assert ((text_scores(network, texts) >= 0.5) == toxic).mean() > 0.95
    clean = " ".join(t for t, bad in zip(texts, toxic) if not bad)
    assert text_scores(network, [clean])[0] < 0.5 < text_scores(network, [f"{clean} {'grumbolt ' * 5}"])[0]


def test_training_sees_a_bounded_part_of_each_text():
    words = [f"w{i}" for i in range(100_000)]
    drawn = training_windows(" ".join(words))
    assert len(drawn) == toxicity.TRAINING_WINDOWS and len(set(drawn)) == len(drawn)
    assert all(window.split()[0] in {b"w%d" % i for i in range(0, 100_000, toxicity.STEP)} for window in drawn)
    assert training_windows(" ".join(words[:100])) == [" ".join(words[i : min(i + 40, 100)]).encode() for i in (0, 30, 60)]
    assert training_windows("") == [b""] and training_windows("x" * 5_000_000) == []


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 40)
    texts, toxic = made_up_texts(300, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (900, None, "x"), (901, "", None), (0, texts[0], "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (5, None), (900, 1), (7777, 0), (0, int(toxic[0]))], "doc_id long, toxic int")
    rows = score_toxicity(docs, train_on(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].document.asDict().keys() == {"doc_id", "text", "score"}
    assert len({r.score for r in rows if not r.document.text}) == 1
    assert np.mean([(r.score >= 0.5) == toxic[r.document.doc_id] for r in rows if r.document.doc_id is not None and r.document.doc_id < 300]) > 0.9


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    network = train_on(docs, labels)
    assert score_toxicity(docs, network).count() == 0
    assert text_scores(network, ["any text"])[0] < 0.5


def test_training_windows_are_drawn_once(spark, capsys):
    texts = spark.createDataFrame([(1, 1, "a b"), (2, 0, ""), (3, 0, "x" * 5000)], "id long, toxic int, text string")
    drawn = toxicity._drawn_windows(texts)
    drawn.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {row.id: row.windows for row in drawn.collect()} == {1: [b"a b"], 2: [b""]}
