"""Randomized inputs against a plain-Python statement of the same rules.

Every row here is made up by a seeded generator: few tickers and dates, so
that dates repeat, closes tie, first closes are zero or negative, and
tickers are listed twice or under two names.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from stocklens.plans.performance import ticker_performance
from stocklens.plans.shared_trend import same_trend_companies
from tests.fixtures import PRICE_SCHEMA

LISTING_SCHEMA = "ticker string, exchange string, name string, sector string, industry string"


def _random_rows(seed: int):
    rng = random.Random(seed)
    tickers = ["A", "B", "C", "D", "E", "F"]
    days = [dt.date(y, m, d) for y in (2016, 2017, 2018) for m, d in ((1, 4), (6, 15), (12, 28))]
    rows = []
    for _ in range(rng.randint(10, 60)):
        close = rng.choice([0.0, -1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 10.0, None, float("nan")])
        volume = rng.choice([1, 5, None])
        rows.append((rng.choice(tickers), 1.0, close, 1.0, 1.0, 1.0, volume, rng.choice(days)))
    names = ["N1", "N2", "N3", None]
    listings = [(t, "NYSE", rng.choice(names), "S", "I") for t in tickers for _ in range(rng.randint(0, 2))]
    return rows, listings


def _usable(rows):
    return [r for r in rows if r[2] is not None and math.isfinite(r[2]) and r[6] is not None]


def _change(rows):
    first_day = min(r[7] for r in rows)
    last_day = max(r[7] for r in rows)
    first = min(r[2] for r in rows if r[7] == first_day)
    last = max(r[2] for r in rows if r[7] == last_day)
    return None if first == 0 else (last - first) / first * 100


def _expected_ranking(rows):
    by_ticker = defaultdict(list)
    for r in _usable(rows):
        by_ticker[r[0]].append(r)
    out = []
    for t, rs in by_ticker.items():
        c = _change(rs)
        out.append((t, None if c is None else int(c), min(r[2] for r in rs), max(r[2] for r in rs), sum(r[6] for r in rs) / len(rs)))
    return sorted(out, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))


def _expected_groups(rows, listings):
    pairs = {(t, n if n is not None else "") for t, _, n, _, _ in listings}
    changes = {}
    by_key = defaultdict(list)
    for r in _usable(rows):
        by_key[(r[0], r[7].year)].append(r)
    for key, rs in by_key.items():
        changes[key] = _change(rs)
    per_name = defaultdict(list)
    for t, n in pairs:
        for y in (2016, 2017, 2018):
            c = changes.get((t, y))
            if c is not None:
                per_name[(n, y)].append(c)
    trends = {}
    for n in {n for _, n in pairs}:
        vals = []
        for y in (2016, 2017, 2018):
            cs = per_name.get((n, y))
            vals.append(int(sum(cs) / len(cs)) if cs else None)
        if None not in vals:
            trends[n] = tuple(vals)
    groups = defaultdict(list)
    for n, v in trends.items():
        groups[v].append(n)
    return {(tuple(sorted(ns)), len(ns), *v) for v, ns in groups.items() if len(ns) >= 2}


def _close(a, b):
    return all(
        (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12))
        for x, y in zip(a, b)
    )


@pytest.mark.parametrize("seed", range(8))
def test_ranking_matches_brute_force(spark, seed):
    rows, _ = _random_rows(seed)
    got = [tuple(r) for r in ticker_performance(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()]
    expected = _expected_ranking(rows)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert all(_close(a[2:], b[2:]) for a, b in zip(got, expected))


@pytest.mark.parametrize("seed", range(8))
def test_shared_trends_match_brute_force(spark, seed):
    rows, listings = _random_rows(100 + seed)
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    lst = spark.createDataFrame(listings, LISTING_SCHEMA) if listings else spark.createDataFrame([], LISTING_SCHEMA)
    got = {(tuple(r.companies), r.n_companies, r.change_2016, r.change_2017, r.change_2018) for r in same_trend_companies(prices, lst).collect()}
    assert got == _expected_groups(rows, listings)
