"""The subspace join against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from stocklens.llm import subspace_join
from stocklens.llm.subspace_join import near_duplicate_vectors


def plain(rows, least):
    def usable(vector, label):
        return label is not None and bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)

    links, group = [0] * len(rows), list(range(len(rows)))
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if usable(a, la) and usable(b, lb) and la == lb and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[i] += 1
                    links[j] += 1
                    group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], n, smallest[g]) for r, n, g in zip(rows, links, group)), key=str)


@pytest.mark.parametrize("limit, least", [(2048, 0.93), (40, 0.93), (40, 0.6)])
def test_links_equal_all_cosines(spark, monkeypatch, limit, least):
    monkeypatch.setattr(subspace_join, "SLAB_LIMIT", limit)
    rng = np.random.default_rng(limit)
    centres = rng.standard_normal((12, 40))
    vectors = centres[rng.integers(0, 12, 260)] + rng.standard_normal((260, 40)) * rng.choice([0.05, 0.27, 1], (260, 1))
    rows = [(1000 - i, [float(np.float32(x)) for x in v], int(i % 10 < 3)) for i, v in enumerate(vectors)]
    first = rows[0][1]
    rows += [(2000 + i, first, rows[0][2]) for i in range(5)] + [(3000, [2 * x for x in first], rows[0][2]), (3001, [-x for x in first], rows[0][2])]
    rows += [(1, first, None), (2, None, 1), (3, [], 1), (4, [0.0] * 40, 1), (5, [None] * 40, 1), (6, [float("nan")] * 40, 1), (7, [float("inf")] * 40, 1)]
    rows += [(8, [1.0, 2.0], 1), (9, [1.0, 2.1], 1), (9, [-5.0, 2.1], 1), (None, [-5.0, 2.0], 1), (None, [1.0, -9.0], 0), (10, [1e-30, 2e-30], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    assert sorted(map(tuple, near_duplicate_vectors(frame, least).collect()), key=str) == plain(rows, least)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
