"""Approximate answers with bounded memory per group.

Each estimate is a mergeable sketch aggregated partially before the shuffle
(HyperLogLog++ for distinct counts, a quantile summary for percentiles), so a
group holding a large share of all rows is summarised map-side and never
gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.endpoints import with_year
from stocklens.operators.listings import attach_attribute
from stocklens.operators.validity import DateLike, in_date_range, in_years, usable_quotes
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR, PERIOD_END, PERIOD_START
from stocklens.plans.sector_trend import ticker_year_totals

# Relative standard deviation of the distinct-count sketch (2% -> a 10% miss is 5 sigma).
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most n / accuracy, here 0.5% of a
# group's values, half the 1% allowed. The summary's size grows with the
# accuracy, and there is one per ticker, so it is kept no finer than needed.
QUANTILE_ACCURACY = 200


def approx_distinct_tickers(
    prices: DataFrame,
    listings: DataFrame,
    group: str = "sector",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    rsd: float = DISTINCT_RSD,
) -> DataFrame:
    """Estimated number of distinct tickers with usable rows per group and year.

    Daily rows are first reduced to one row per ticker and year (a partial
    aggregate, so a ticker with a large share of the rows is collapsed
    map-side and never meets the listing join as a hot key); the per-group
    count is then a HyperLogLog++ sketch with bounded memory per group.
    """
    quotes = with_year(in_years(usable_quotes(prices), first_year, last_year))
    ticker_years = quotes.select("ticker", "year").distinct()
    joined = attach_attribute(ticker_years, listings, group)
    return joined.groupBy(group, "year").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("n_tickers_approx")
    )


def approx_change_quartiles(
    prices: DataFrame,
    listings: DataFrame,
    group: str = "sector",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated quartiles of tickers' unrounded yearly changes per group and year.

    Each returned value is one of the group's changes. Only groups with at
    least one non-null change appear; ``n`` counts those changes.
    """
    quotes = in_years(usable_quotes(prices), first_year, last_year)
    per_ticker = ticker_year_totals(quotes).select("ticker", "year", "change_pct")
    joined = attach_attribute(per_ticker, listings, group).filter(F.col("change_pct").isNotNull())
    q = F.percentile_approx("change_pct", [0.25, 0.5, 0.75], accuracy)
    agg = joined.groupBy(group, "year").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        group,
        "year",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "n",
    )


def approx_median_volume(
    prices: DataFrame,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated median daily volume per ticker over the period, with row count."""
    quotes = in_date_range(usable_quotes(prices), start, end)
    return quotes.groupBy("ticker").agg(
        F.percentile_approx("volume", 0.5, accuracy).cast("bigint").alias("median_volume"),
        F.count(F.lit(1)).alias("n"),
    )
