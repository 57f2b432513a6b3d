"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from stocklens.operators import components
from stocklens.operators.components import connected_components


def brute_force(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent) if root(x) != x}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_chain_with_its_smallest_names_at_both_ends_settles_in_few_rounds(spark, monkeypatch):
    order = [0, *range(2, 200), 1]
    edges = list(zip(order, order[1:]))
    rounds = []
    step = components._towards_smallest
    monkeypatch.setattr(components, "_towards_smallest", lambda e: rounds.append(1) or step(e))
    assert found(spark, edges) == brute_force(edges)
    assert len(rounds) < 20


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [(None, 3), (5, None), (7, 7), edges[0], edges[0][::-1]]
    assert found(spark, edges) == brute_force(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}
