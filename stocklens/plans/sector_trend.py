"""Yearly trend of a listing group (sector, industry or exchange).

For each group and calendar year three means are reported, each with its own
weighting: the mean over tickers of their yearly volume sums, the mean over
tickers of their yearly changes, and the mean close over daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import exact_sum, mean_in_units, rounded_mean
from stocklens.operators.endpoints import ticker_year_summary
from stocklens.operators.listings import attach_attribute
from stocklens.operators.validity import in_years, usable_quotes
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR


def ticker_year_totals(quotes: DataFrame) -> DataFrame:
    """Per ticker and year: volume total, exact close total, rows and change.

    This is the only step that reads daily rows; everything after it works
    on one row per ticker and year. It is a plain aggregation, so it can run
    as a streaming aggregation whose state is these rows.
    """
    return ticker_year_summary(quotes).select(
        "ticker", "year", "volume_sum", "close_sum", "close_sum_exact", "n_rows", "change_pct"
    )


def trend_from_ticker_years(
    per_ticker: DataFrame, listings: DataFrame, group: str = "sector"
) -> DataFrame:
    """The three yearly means per ``group`` from ``ticker_year_totals`` rows."""
    joined = attach_attribute(per_ticker, listings, group)
    agg = joined.groupBy(group, "year").agg(
        F.sum("volume_sum").alias("_volume"),
        F.count(F.lit(1)).alias("_tickers"),
        exact_sum(F.col("change_pct")).alias("_change"),
        F.avg("change_pct").alias("_change_mean"),
        F.count("change_pct").alias("_changes"),
        F.when(F.count("close_sum_exact") == F.count(F.lit(1)), F.try_sum("close_sum_exact")).alias("_exact"),
        F.sum("close_sum").alias("_close_sum"),
        F.sum("n_rows").alias("_rows"),
    )
    volume, tickers, rows = F.col("_volume"), F.col("_tickers"), F.col("_rows")
    return agg.select(
        group,
        "year",
        F.coalesce(mean_in_units(volume, tickers, 0), F.round(F.try_divide(volume, tickers)).try_cast("bigint")).alias("avg_annual_volume"),
        rounded_mean(F.col("_change"), F.col("_changes"), 2, F.col("_change_mean")).alias("avg_change_pct"),
        rounded_mean(F.col("_exact"), rows, 2, F.col("_close_sum") / rows).alias("avg_close"),
    )


def group_yearly_trend(
    prices: DataFrame,
    listings: DataFrame,
    group: str = "sector",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Three yearly means per value of the listing column ``group``.

    Prices are reduced to one row per ticker and year before the listing
    join, so the join and the final aggregation handle per-ticker rows, not
    daily rows. ``avg_annual_volume`` is rounded to a whole number;
    ``avg_change_pct`` (the mean of non-null changes) and ``avg_close``
    (total close over total rows) to two places. Means are taken from exact
    decimal totals, and halves are rounded away from zero.
    """
    quotes = in_years(usable_quotes(prices), first_year, last_year)
    return trend_from_ticker_years(ticker_year_totals(quotes), listings, group)


def sector_yearly_trend(prices: DataFrame, listings: DataFrame, **kw) -> DataFrame:
    """``group_yearly_trend`` by sector."""
    return group_yearly_trend(prices, listings, "sector", **kw)


def industry_yearly_trend(prices: DataFrame, listings: DataFrame, **kw) -> DataFrame:
    """``group_yearly_trend`` by industry."""
    return group_yearly_trend(prices, listings, "industry", **kw)


def exchange_yearly_trend(prices: DataFrame, listings: DataFrame, **kw) -> DataFrame:
    """``group_yearly_trend`` by exchange."""
    return group_yearly_trend(prices, listings, "exchange", **kw)


def company_yearly_trend(prices: DataFrame, listings: DataFrame, **kw) -> DataFrame:
    """``group_yearly_trend`` by company name, pooling a company's share classes."""
    return group_yearly_trend(prices, listings, "name", **kw)
