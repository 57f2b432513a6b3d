"""The three analyses on the hand-made fixture, under every rounding and completeness."""

from __future__ import annotations

import pytest

from stocklens.plans.performance import ticker_performance
from stocklens.plans.sector_trend import sector_yearly_trend
from stocklens.plans.shared_trend import same_trend_companies
from tests.fixtures import golden_listings, golden_prices


def test_ticker_ranking_truncated(spark):
    rows = [tuple(r) for r in ticker_performance(golden_prices(spark)).collect()]
    assert rows == [
        ("AAA", 250, 8.0, 32.0, 400.0),
        ("CCA", 125, 4.0, 9.0, 1500.0),
        ("BBB", 60, 40.0, 64.0, 50.0),
        ("BBA", 50, 8.0, 18.0, 10.0),
        ("DDD", 0, 255.0, 256.0, 1.0),
        ("EEE", 0, 256.0, 257.0, 2.0),
        ("CCB", -12, 7.0, 8.0, 30.5),
        ("ORF", -50, 5.0, 10.0, 5.0),
    ]


def test_ticker_ranking_floored_reorders_ties(spark):
    rows = [(r.ticker, r.change_pct) for r in ticker_performance(golden_prices(spark), rounding="floor").collect()]
    assert rows == [
        ("AAA", 250),
        ("CCA", 125),
        ("BBB", 60),
        ("BBA", 50),
        ("EEE", 0),
        ("DDD", -1),
        ("CCB", -13),
        ("ORF", -50),
    ]


def test_sector_trend(spark):
    rows = {tuple(r) for r in sector_yearly_trend(golden_prices(spark), golden_listings(spark)).collect()}
    assert rows == {
        ("FINANCE", 2016, 2000, 25.0, 4.5),
        ("FINANCE", 2017, 4000, 50.0, 7.5),
        ("FINANCE", 2018, 61, -12.5, 7.5),
        ("N/A", 2016, 3, 0.0, 256.0),
        ("N/A", 2017, 2, 0.0, 256.0),
        ("N/A", 2018, 2, 0.0, 256.0),
        ("TECH", 2008, 100, 0.0, 8.0),
        ("TECH", 2016, 190, 25.0, 19.2),
        ("TECH", 2017, 340, 50.0, 30.0),
        ("TECH", 2018, 457, -12.5, 30.4),
    }


@pytest.mark.parametrize(
    "rounding, completeness, expected",
    [
        (
            "trunc",
            "company",
            {("Alpha Inc--Beta, Ltd--Gamma Co", 25, 50, -12), ("Delta Fund--Epsilon Fund", 0, 0, 0)},
        ),
        ("trunc", "ticker", {("Alpha Inc--Beta, Ltd", 25, 50, -12), ("Delta Fund--Epsilon Fund", 0, 0, 0)}),
        ("floor", "company", {("Alpha Inc--Beta, Ltd--Gamma Co", 25, 50, -13)}),
        ("floor", "ticker", {("Alpha Inc--Beta, Ltd", 25, 50, -13)}),
    ],
)
def test_shared_trends(spark, rounding, completeness, expected):
    groups = same_trend_companies(
        golden_prices(spark), golden_listings(spark), rounding=rounding, completeness=completeness
    ).collect()
    got = {("--".join(g.companies), g.change_2016, g.change_2017, g.change_2018) for g in groups}
    assert got == expected
    assert all(g.n_companies == len(g.companies) for g in groups)
