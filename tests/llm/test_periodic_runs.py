"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from stocklens.llm import periodic_runs
from stocklens.llm.periodic_runs import COVER, MODULUS, CommonExtension, find_runs, run_report
from tests.llm.corpus import SCHEMA, odd_documents


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by walking along every period."""
    shortest: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                shortest.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in shortest.items())


def repetitive_words(rng: random.Random) -> list[int]:
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < rng.choice([5, 30, 200, 700]):
        unit = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 9, 40, 70]))]
        times = rng.choice([0.3, 1, 3.5, 7])
        words += (unit * 7)[: int(len(unit) * times) + 1]
    return words


def test_cover_holds_every_difference():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_common_extension_equals_comparison_of_words():
    rng = random.Random(5)
    words = np.array((repetitive_words(rng) * 2 + repetitive_words(rng) * 3)[:900])
    extension = CommonExtension(words)
    a, b = np.array([(i, j) for i in range(0, len(words), 7) for j in range(i + 1, len(words) + 1, 11)]).T
    expected = [next((k for k in range(len(words) - j) if words[i + k] != words[j + k]), len(words) - j) for i, j in zip(a, b)]
    assert extension(a, b).tolist() == expected


@pytest.mark.parametrize("pairs_at_once", [50, 1 << 21])
def test_runs_of_several_documents(monkeypatch, pairs_at_once):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(1)
    for _ in range(60):
        documents = [repetitive_words(rng) if rng.random() < 0.8 else [] for _ in range(rng.randrange(1, 5))]
        words = [number for i, document in enumerate(documents) for number in (*document, 1000 + i)]
        begin, expected = 0, []
        for document in documents:
            expected += [(start + begin, start + begin + length, q) for start, length, q in all_runs(document)]
            begin += len(document) + 1
        found = find_runs(np.array(words), np.array([len(document) for document in documents]))
        assert list(zip(*(column.tolist() for column in found))) == expected


def expected_report(doc_id, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = all_runs(words)
    repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
    best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
    lines = "".join(f"{start},{length},{q}\n" for start, length, q in runs)
    collapsed = b" ".join(word for i, word in enumerate(words) if i not in repeated)
    exponent = 1000 * best[1] // best[2] if runs else None
    return (doc_id, len(runs), *best, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())


def test_report_on_odd_and_repetitive_documents(spark):
    rng = random.Random(9)
    blanks = [" ", "\t", "\n\n", "\r\n", "\x0b", "\x0c"]
    rows = odd_documents()
    for i in range(40):
        text = "".join(f"w {number}{rng.choice(blanks)}" for number in repetitive_words(rng))
        rows.append((100 + i, text, "en", "s1", 3))
    rows += [(200, "the " * 23, "en", "s", 1), (201, "the " * 24, "en", "s", 1), (202, "a\x1cb c d " * 30, "en", "s", 1), (203, " \n ", "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS runs", "2 AS id", "3 AS period").repartition(3)
    found = [tuple(row) for row in run_report(docs).collect()]
    assert sorted(found, key=str) == sorted((expected_report(row[0], row[1]) for row in rows), key=str)


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0
