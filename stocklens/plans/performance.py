"""Ticker and company performance over a period.

These answer "how did each ticker do over 2008-2018, best first?" and its
variants: per calendar year, per company, only the period endpoints, and the
top movers of each sector and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean, whole_pct
from stocklens.operators.endpoints import endpoint_counts, quote_summary, ticker_year_summary
from stocklens.operators.listings import listing_pairs
from stocklens.operators.validity import DateLike, in_date_range, in_years, usable_quotes

PERIOD_START = "2008-01-01"
PERIOD_END = "2018-12-31"
FIRST_YEAR = 2008
LAST_YEAR = 2018


def ticker_performance(
    prices: DataFrame,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    rounding: str = "trunc",
    assume_unique: bool = False,
) -> DataFrame:
    """Rank tickers by whole-percent change over ``start``..``end``.

    Uses rows with a finite close and a volume; every delivered row counts.
    ``change_pct`` goes from the smallest close on the first date to the
    largest close on the last date, cut toward zero (``trunc``) or rounded
    down (``floor``), NULL when the first close is 0. Also returns the close
    range and mean daily volume. Sorted by change descending with NULLs
    last, then ticker; Spark range-partitions the sort, so no single task
    holds the whole ranking. ``assume_unique`` promises one row per ticker
    and date and selects the hash-aggregated endpoint form.
    """
    quotes = in_date_range(usable_quotes(prices), start, end)
    summary = quote_summary(quotes, ["ticker"], assume_unique)
    return summary.select(
        "ticker",
        whole_pct(F.col("change_pct"), rounding).alias("change_pct"),
        "min_close",
        "max_close",
        "avg_volume",
    ).orderBy(F.col("change_pct").desc_nulls_last(), F.col("ticker").asc())


def ticker_year_table(prices: DataFrame) -> DataFrame:
    """Per ticker and calendar year: date range, endpoint closes, unrounded
    change, volume and close totals and row count, over usable rows.

    A volume total that does not fit a bigint is NULL."""
    return ticker_year_summary(usable_quotes(prices)).select(
        "ticker",
        "year",
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        "change_pct",
        F.col("volume_sum").try_cast("bigint").alias("volume_sum"),
        "close_sum",
        "n_rows",
    )


def ticker_yearly_performance(prices: DataFrame, rounding: str = "trunc") -> DataFrame:
    """Whole-percent change, close range and mean volume per ticker and year."""
    summary = ticker_year_summary(usable_quotes(prices))
    return summary.select(
        "ticker",
        "year",
        whole_pct(F.col("change_pct"), rounding).alias("change_pct"),
        "min_close",
        "max_close",
        "avg_volume",
    )


def ticker_period_endpoints(
    prices: DataFrame, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """First and last trading date per ticker in the period, with the close
    on each and how many rows share each endpoint date."""
    quotes = in_date_range(usable_quotes(prices), start, end)
    return endpoint_counts(quotes, ["ticker"])


def company_performance(
    prices: DataFrame,
    listings: DataFrame,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    rounding: str = "trunc",
) -> DataFrame:
    """Rank companies by the mean of their tickers' changes over the period.

    A ticker's change is computed over the whole period first; the company
    value is the mean of its tickers' non-null changes, made whole.
    ``n_tickers`` counts its tickers that have rows. Sorted by change
    descending with NULLs last, then name.
    """
    quotes = in_date_range(usable_quotes(prices), start, end)
    per_ticker = quote_summary(quotes, ["ticker"]).select("ticker", "change_pct")
    joined = per_ticker.join(listing_pairs(listings, "name"), "ticker", "inner")
    return (
        joined.groupBy("name")
        .agg(
            whole_pct(stable_mean(F.col("change_pct")), rounding).alias("change_pct"),
            F.count(F.lit(1)).alias("n_tickers"),
        )
        .orderBy(F.col("change_pct").desc_nulls_last(), F.col("name").asc())
    )


def top_tickers_per_group_year(
    prices: DataFrame,
    listings: DataFrame,
    group: str = "sector",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    k: int = 5,
) -> DataFrame:
    """The ``k`` tickers with the largest yearly change per group and year.

    Tickers with a NULL change are left out; ties go to the smaller ticker.
    The ranking window is partitioned by group and year, and Spark plans a
    per-partition top-k limit before the window, so each task only keeps
    ``k`` candidates per group and year instead of every ticker.
    """
    quotes = in_years(usable_quotes(prices), first_year, last_year)
    per_year = ticker_year_summary(quotes).select("ticker", "year", "change_pct")
    ranked = per_year.filter(F.col("change_pct").isNotNull()).join(
        listing_pairs(listings, group), "ticker", "inner"
    )
    w = Window.partitionBy(group, "year").orderBy(F.col("change_pct").desc(), F.col("ticker"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(group, "year", F.col("rank").cast("int").alias("rank"), "ticker", "change_pct")
    )
