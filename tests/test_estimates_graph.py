"""Approximate answers stay within their bounds; trend components match a brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from stocklens.plans import estimates, queries, trend_graph
from stocklens.plans.shared_trend import company_trends
from stocklens.sources.tables import read_stock_listings, read_stock_prices
from tests.conftest import data_dir, duck_rows

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ticker_estimates_within_ten_percent(spark, scale):
    folder = data_dir(scale)
    exact = {
        (s, y): n
        for s, y, n in duck_rows(
            """
            WITH q AS (SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year FROM stock_prices
                       WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
                         AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'),
                 g AS (SELECT DISTINCT ticker, coalesce(sector, '') AS sector FROM stock_listings)
            SELECT sector, year, count(DISTINCT q.ticker) FROM q JOIN g ON q.ticker = g.ticker GROUP BY sector, year
            """,
            folder,
        )
    }
    got = {(r.sector, r.year): r.n_tickers_approx for r in queries.approx_distinct_tickers_by_sector_year(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def _rank_ok(values, returned, q):
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, v in enumerate(values) if (i + 1) >= q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i for i, v in enumerate(values) if v == returned]
    return any(abs(r - exact_rank) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_median_volume_estimates_are_close_in_rank(spark, scale):
    folder = data_dir(scale)
    volumes = defaultdict(list)
    for t, v in duck_rows(
        """SELECT ticker, volume FROM stock_prices WHERE close IS NOT NULL AND isfinite(close)
           AND volume IS NOT NULL AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'""",
        folder,
    ):
        volumes[t].append(v)
    got = queries.approx_ticker_median_volume(spark, folder).collect()
    assert {r.ticker for r in got} == set(volumes)
    for r in got:
        assert r.n == len(volumes[r.ticker])
        assert _rank_ok(volumes[r.ticker], r.median_volume, 0.5)


@pytest.mark.parametrize("scale", SCALES)
def test_change_quartiles_are_close_in_rank(spark, scale):
    folder = data_dir(scale)
    from stocklens.plans.sector_trend import ticker_year_totals
    from stocklens.operators.listings import attach_attribute
    from stocklens.operators.validity import in_years, usable_quotes

    prices, listings = read_stock_prices(spark, folder), read_stock_listings(spark, folder)
    changes = defaultdict(list)
    per = attach_attribute(ticker_year_totals(in_years(usable_quotes(prices), 2008, 2018)), listings, "sector")
    for r in per.filter("change_pct IS NOT NULL").collect():
        changes[(r.sector, r.year)].append(r.change_pct)
    got = estimates.approx_change_quartiles(prices, listings).collect()
    assert {(r.sector, r.year) for r in got} == set(changes)
    for r in got:
        vals = changes[(r.sector, r.year)]
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q)


def _brute_components(trends):
    names = list(trends)
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if all(abs(x - y) <= 1 for x, y in zip(trends[a], trends[b])):
                parent[find(a)] = find(b)
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_neighbour_components_match_brute_force(spark, scale):
    folder = data_dir(scale)
    prices, listings = read_stock_prices(spark, folder), read_stock_listings(spark, folder)
    trends = {r.name: (r.change_2016, r.change_2017, r.change_2018) for r in company_trends(prices, listings).collect()}
    expected = _brute_components(trends)
    got = {r.name: (r.component, r.component_size) for r in trend_graph.trend_neighbour_components(prices, listings).collect()}
    assert got == expected


def test_neighbour_components_chain_through_intermediate_companies(spark):
    # Made-up companies whose trends form one chain 0-1-2-3 and a separate pair.
    rows = [("c0", 0, 0, 0), ("c1", 1, 1, 0), ("c2", 2, 1, 1), ("c3", 3, 2, 2), ("p", 9, 9, 9), ("q", 10, 9, 8), ("lone", 50, 0, 0)]
    trends = spark.createDataFrame(rows, "name string, change_2016 bigint, change_2017 bigint, change_2018 bigint")
    cols = ["change_2016", "change_2017", "change_2018"]
    nodes = trend_graph.trend_nodes(trends, cols)
    labels = {r.node: r.label for r in trend_graph.node_components(nodes, trend_graph.neighbour_edges(nodes, cols)).collect()}
    assert {labels[n] for n in ("c0", "c1", "c2", "c3")} == {"c0"}
    assert labels["p"] == labels["q"] == "p" and labels["lone"] == "lone"


def test_clusters_cover_every_company_once(spark):
    folder = data_dir("sf0.1")
    prices, listings = read_stock_prices(spark, folder), read_stock_listings(spark, folder)
    names = {r.name for r in company_trends(prices, listings).collect()}
    rows = trend_graph.trend_clusters(prices, listings, k=4).collect()
    assert sorted(r.name for r in rows) == sorted(names)
    assert all(0 <= r.cluster < 4 and r.distance >= 0 for r in rows)


def test_clusters_recover_planted_trend_groups(spark):
    # Made-up companies: three groups of trends around well-separated centres.
    import datetime as dt
    import random

    rng = random.Random(5)
    centres = {"up": (40, 35, 30), "flat": (0, 1, -1), "down": (-30, -25, -35)}
    prices, listings = [], []
    for group, centre in centres.items():
        for i in range(12):
            ticker, name = f"{group[:2].upper()}{i}", f"{group} co {i}"
            listings.append((ticker, "NYSE", name, "TECH", "SOFTWARE"))
            for year, c in zip((2016, 2017, 2018), centre):
                change = c + rng.uniform(-2, 2)
                prices.append((ticker, 100.0, dt.date(year, 1, 4)))
                prices.append((ticker, 100.0 * (1 + change / 100), dt.date(year, 12, 28)))
    p = spark.createDataFrame(
        [(t, c, c, c, c, c, 10, d) for t, c, d in prices],
        "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date date",
    )
    lst = spark.createDataFrame(listings, "ticker string, exchange string, name string, sector string, industry string")
    rows = trend_graph.trend_clusters(p, lst, k=3).collect()
    by_group = defaultdict(set)
    for r in rows:
        by_group[r.name.split(" ")[0]].add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len({next(iter(c)) for c in by_group.values()}) == 3
