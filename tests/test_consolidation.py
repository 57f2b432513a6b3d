"""Company identities and closest peers on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from stocklens.plans import patterns
from stocklens.plans.consolidation import company_identities


def test_identities_follow_tickers_and_name_variants(spark):
    # Made-up companies: a renaming, a spelling variant with a no-break space, share classes and blank names.
    rows = [
        ("AAA", "Old Name Inc."), ("AAA", "New Name Inc."), ("BBB", " new  NAME  inc. "), ("CCC", "Café"), ("DDD", "CAFÉ"),
        ("EEE", ""), ("FFF", None), ("FFF", None), ("aaa", "Other"), ("GGG", " "),
    ]
    found = company_identities(spark.createDataFrame(rows, "ticker string, name string").repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("AAA", "AAA", 2, 2), ("BBB", "AAA", 2, 2), ("CCC", "CCC", 2, 1), ("DDD", "CCC", 2, 1),
        ("EEE", "EEE", 1, 0), ("FFF", "FFF", 1, 0), ("GGG", "GGG", 1, 0), ("aaa", "aaa", 1, 1),
    ]


def test_peers_over_several_blocks_match_direct_correlations(spark, monkeypatch):
    monkeypatch.setattr(patterns, "PEER_BLOCK", 4)
    rng = random.Random(3)
    months = [dt.date(2008 + i // 12, i % 12 + 1, 15) for i in range(40)]
    closes = {f"T{i:02}": [10 + rng.random() for _ in months] for i in range(11)} | {"FLAT": [5.0] * 40}
    prices = [(t, d, c, 1) for t, series in closes.items() for d, c in zip(months, series) if not (t == "T03" and d.year == 2009)]
    listings = [(t, "S") for t in closes]
    found = patterns.closest_sector_peers(
        spark.createDataFrame(prices, "ticker string, date date, close double, volume long"), spark.createDataFrame(listings, "ticker string, sector string")
    )
    changes = {t: {i: s[i] / s[i - 1] - 1 for i in range(1, 40) if t != "T03" or not 12 <= i <= 24} for t, s in closes.items()}
    expected = []
    for t, own in changes.items():
        near = []
        for peer, other in changes.items():
            both = sorted(own.keys() & other.keys())
            if peer != t and "FLAT" not in (t, peer) and len(both) >= 24:
                near.append((-round(float(np.corrcoef([own[i] for i in both], [other[i] for i in both])[0, 1]), 6), peer, len(both)))
        expected += [("S", t, rank, peer, -c, n) for rank, (c, peer, n) in enumerate(sorted(near)[:5], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
