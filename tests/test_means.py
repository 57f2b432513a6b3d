"""Sector means are exact: halves are told from values next to them, and large volumes don't stop an analysis.

All tickers, companies and prices are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocklens.functions.numeric import mean_in_units
from stocklens.plans import queries
from stocklens.plans.performance import ticker_year_table

GROUP_TRENDS = {
    "sector_yearly_trend": "TECH",
    "industry_yearly_trend": "CHIPS",
    "exchange_yearly_trend": "NYSE",
    "company_yearly_trend": "Half Inc",
    "sector_yearly_trend_current": "TECH",
    "sector_yearly_trend_job": "TECH",
    "sector_yearly_trend_strict": "TECH",
}


@pytest.mark.parametrize(
    ("total", "n", "places", "units"),
    [
        ("0.3", 12, 2, 3),
        ("-0.3", 12, 2, -3),
        ("0.299999999999999999", 12, 2, 2),
        ("-0.299999999999999999", 12, 2, -2),
        ("0.06", 12, 2, 1),
        ("7", 2, 0, 4),
        ("0", 3, 2, 0),
        ("5", 0, 2, None),
        (None, 3, 2, None),
        ("99999999999999999999", 3, 2, None),
    ],
)
def test_rounding_of_exact_totals(spark, total, n, places, units):
    rows = spark.createDataFrame([(total and Decimal(total), n)], "total decimal(38,18), n long")
    assert rows.select(mean_in_units(F.col("total"), F.col("n"), places)).first()[0] == units


@pytest.fixture(scope="module")
def half_folder(spark, tmp_path_factory):
    """Twelve tickers of one company: three gained 0.1 % in 2017, nine nothing, so the mean is exactly 0.025 %."""
    folder = str(tmp_path_factory.mktemp("halves"))
    quotes = [(f"T{i}", close, day) for i in range(12) for close, day in ((1000.0, "2017-01-03"), (1001.0 if i < 3 else 1000.0, "2017-12-29"))]
    prices = [(t, c, c, c, c, c, 2**62, dt.date.fromisoformat(day), dt.datetime(2018, 1, 1)) for t, c, day in quotes]
    columns = "ticker string, open double, close double, adj_close double, low double, high double, volume long, date date, recorded_at timestamp"
    spark.createDataFrame(prices, columns).write.parquet(f"{folder}/stock_prices.parquet")
    listings = [(f"T{i}", "NYSE", "Half Inc", "TECH", "CHIPS") for i in range(12)]
    spark.createDataFrame(listings, "ticker string, exchange string, name string, sector string, industry string").write.parquet(f"{folder}/stock_listings.parquet")
    for name, lines in (
        ("price_lines", [f"{t},{c},{c},{c},{c},{c},{2**62},{day}" for t, c, day in quotes]),
        ("listing_lines", [",".join(listing) for listing in listings]),
    ):
        rows = [("f.csv", i + 1, line, dt.datetime(2018, 1, 1)) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", GROUP_TRENDS)
def test_half_a_hundredth_of_a_percent_is_rounded_up(spark, half_folder, name):
    # 12 tickers of 2^63 shares a year each; the mean does not fit a bigint either.
    assert [tuple(row) for row in getattr(queries, name)(spark, half_folder).collect()] == [(GROUP_TRENDS[name], 2017, None, 0.03, 1000.13)]


def test_keyed_report_shows_the_rounded_half(spark, half_folder):
    (line,) = queries.sector_trend_report_keyed(spark, half_folder).collect()
    assert line["line"].startswith("TECH,2017\t") and line["line"].endswith(",0.03,1000.13")


def test_volumes_above_a_bigint(spark, half_folder):
    prices = spark.read.parquet(f"{half_folder}/stock_prices.parquet")
    assert {row["volume_sum"] for row in ticker_year_table(prices).collect()} == {None}
    smaller = prices.withColumn("volume", F.col("volume") - 1)
    assert {row["volume_sum"] for row in ticker_year_table(smaller).collect()} == {2**63 - 2}
