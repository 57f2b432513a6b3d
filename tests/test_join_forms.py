"""The join-based endpoint and year-alignment forms equal the aggregate forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from stocklens.functions.numeric import whole_pct
from stocklens.operators.endpoints import quote_summary, ticker_year_summary, yearly_changes_wide
from stocklens.operators.joins import align_years, endpoint_closes_by_join
from stocklens.operators.validity import in_years, usable_quotes
from stocklens.operators.versions import current_versions
from stocklens.plans.performance import ticker_performance
from stocklens.sources.sinks import stage_view
from stocklens.sources.tables import read_stock_prices
from tests.conftest import data_dir, normalized


def _quotes(spark, scale="odd"):
    return usable_quotes(read_stock_prices(spark, data_dir(scale)))


def test_endpoints_by_join_equal_the_aggregate(spark):
    quotes = _quotes(spark)
    by_join = endpoint_closes_by_join(quotes).select("ticker", "first_date", "first_close", "last_date", "last_close")
    by_agg = quote_summary(quotes, ["ticker"]).select("ticker", "first_date", "first_close", "last_date", "last_close")
    assert normalized(by_join.collect()) == normalized(by_agg.collect())


def test_endpoints_by_join_per_ticker_and_year(spark):
    quotes = _quotes(spark).withColumn("year", F.year("date").cast("int"))
    by_join = endpoint_closes_by_join(quotes, ["ticker", "year"]).select("ticker", "year", "first_close", "last_close")
    by_agg = ticker_year_summary(_quotes(spark)).select("ticker", "year", "first_close", "last_close")
    assert normalized(by_join.collect()) == normalized(by_agg.collect())


def test_aligned_years_equal_the_pivot(spark):
    years = (2016, 2017, 2018)
    quotes = in_years(_quotes(spark, "sf0.01"), 2016, 2018)
    long = ticker_year_summary(quotes).select(
        F.col("ticker").alias("name"), "year", whole_pct(F.col("change_pct")).alias("value")
    ).filter("value IS NOT NULL")
    aligned = align_years(long, years)
    wide = yearly_changes_wide(quotes, years).select(
        F.col("ticker").alias("name"), *[whole_pct(F.col(f"change_{y}")).alias(f"change_{y}") for y in years]
    ).dropna()
    assert normalized(aligned.collect()) == normalized(wide.collect())


def test_unique_dates_allow_the_hash_form(spark):
    current = current_versions(read_stock_prices(spark, data_dir("odd")))
    fast = ticker_performance(current, assume_unique=True).collect()
    general = ticker_performance(current).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in general]


def test_staged_view_is_queryable(spark):
    stage_view(_quotes(spark).select("ticker", "close"), "staged_quotes")
    assert spark.sql("SELECT count(*) AS n FROM staged_quotes").first().n > 0
