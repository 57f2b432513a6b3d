"""Physical plans: one scan of the price feed, pushed filters, pruned columns,
no Python evaluation and no cartesian products in the core analyses."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stocklens.plans import quality, queries
from stocklens.plans.performance import ticker_performance
from stocklens.sources.price_lines import read_prices
from stocklens.sources.tables import read_price_lines, read_stock_prices
from tests.conftest import data_dir

CORE = [
    "ticker_performance",
    "sector_yearly_trend",
    "same_trend_companies",
    "same_trend_companies_by_ticker",
    "company_performance",
    "top_tickers_per_sector_year",
    "same_trend_companies_rolling",
    "current_versions",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_core_plans(spark, name):
    folder = data_dir("sf0.001")
    if name == "current_versions":
        df = quality.current_daily_quotes(read_stock_prices(spark, folder))
    else:
        df = getattr(queries, name)(spark, folder)
    text = plan_text(df)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*?(stock_prices|stock_listings)\.parquet\]", text)
    assert scans.count("stock_prices") == 1, text
    for op in FORBIDDEN:
        assert op not in text
    if name != "current_versions":
        schema = re.search(r"stock_prices\.parquet\].*?ReadSchema: struct<([^>]*)>", text, re.S).group(1)
        assert "open" not in schema and "adj_close" not in schema and "recorded_at" not in schema


@pytest.mark.parametrize("name", ["ticker_performance", "sector_yearly_trend", "same_trend_companies"])
def test_date_bounds_reach_the_scan(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    pushed = re.search(r"stock_prices\.parquet\].*?PushedFilters: \[([^\]]*)\]", text, re.S).group(1)
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed


def test_prices_are_aggregated_before_the_listing_join(spark):
    text = plan_text(queries.sector_yearly_trend(spark, data_dir("sf0.001")))
    tree = text.split("\n\n")[0]
    join_at = min(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = "\n".join(tree.splitlines()[join_at:])
    assert "Aggregate" in below


def test_line_parsing_runs_once_per_line(spark):
    lines = read_price_lines(spark, data_dir("sf0.001"))
    ranking = ticker_performance(read_prices(lines, "strict"))
    text = plan_text(ranking)
    filters = re.findall(r"\(\d+\) Filter\nInput .*?\nCondition : (.*)", text)
    assert filters and all("regexp_replace" not in f and "split(" not in f for f in filters)
    assert "Generate" in text
