"""Groups of companies (or tickers) that followed the same multi-year trend.

A company's value for a year is the mean of its tickers' yearly changes,
made whole only after averaging. Companies whose whole-percent values agree
in every year of the window form a group; groups of two or more are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean, whole_pct
from stocklens.operators.endpoints import ticker_year_summary, yearly_changes_wide
from stocklens.operators.joins import align_years
from stocklens.operators.listings import listing_pairs, unambiguous_name_pairs
from stocklens.operators.trends import company_means, equal_value_groups
from stocklens.operators.validity import in_years, usable_quotes

TREND_YEARS = (2016, 2017, 2018)
COMPLETENESS = ("company", "ticker")


def _window_quotes(prices: DataFrame, years: Sequence[int]) -> DataFrame:
    return in_years(usable_quotes(prices), min(years), max(years))


def ticker_trends(prices: DataFrame, years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """One row per ticker with ``change_<y>`` and ``usable_<y>`` for each year.

    The only step over daily rows: a single aggregation by ticker, which a
    stream can keep as its state.
    """
    return yearly_changes_wide(_window_quotes(prices, years), years)


def company_trends_from_tickers(
    wide: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    rounding: str = "trunc",
    completeness: str = "company",
    unambiguous: bool = False,
) -> DataFrame:
    """Company values per year from ``ticker_trends`` rows (see ``company_trends``)."""
    if completeness not in COMPLETENESS:
        raise ValueError(f"completeness must be one of {COMPLETENESS}")
    if completeness == "ticker":
        wide = wide.filter(F.expr(" AND ".join(f"usable_{y}" for y in years)))
    names = unambiguous_name_pairs(listings) if unambiguous else listing_pairs(listings, "name")
    value_cols = [f"change_{y}" for y in years]
    return company_means(wide.select("ticker", *value_cols), names, value_cols, rounding).dropna(
        subset=value_cols
    )


def company_trends(
    prices: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    rounding: str = "trunc",
    completeness: str = "company",
    unambiguous: bool = False,
) -> DataFrame:
    """One row per company name with a whole-percent value per year.

    ``completeness="company"`` keeps a company when, for every year, at least
    one of its tickers has a change; ``"ticker"`` counts only tickers that
    have rows and a non-zero first and last close in every year. With
    ``unambiguous`` a ticker listed under two different names is dropped.
    Columns: ``name`` and ``change_<year>``; companies missing a year are
    left out.
    """
    return company_trends_from_tickers(
        ticker_trends(prices, years), listings, years, rounding, completeness, unambiguous
    )


def groups_from_ticker_trends(
    wide: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    rounding: str = "trunc",
    completeness: str = "company",
    unambiguous: bool = False,
    min_size: int = 2,
) -> DataFrame:
    """Shared-trend company groups from ``ticker_trends`` rows."""
    trends = company_trends_from_tickers(wide, listings, years, rounding, completeness, unambiguous)
    return equal_value_groups(
        trends, "name", [f"change_{y}" for y in years], "companies", "n_companies", min_size
    )


def same_trend_companies(
    prices: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    rounding: str = "trunc",
    completeness: str = "company",
    unambiguous: bool = False,
    min_size: int = 2,
) -> DataFrame:
    """Groups of at least ``min_size`` companies with equal values in every year.

    Columns: ``companies`` (names sorted by code point), ``n_companies`` and
    ``change_<year>`` for each year.
    """
    return groups_from_ticker_trends(
        ticker_trends(prices, years), listings, years, rounding, completeness, unambiguous, min_size
    )


def same_trend_tickers(
    prices: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    rounding: str = "trunc",
    min_size: int = 2,
) -> DataFrame:
    """Groups of tickers whose whole-percent change agrees in every year.

    Listings are not used. Columns: ``tickers``, ``n_tickers`` and
    ``change_<year>``.
    """
    wide = yearly_changes_wide(_window_quotes(prices, years), years)
    members = wide.select(
        "ticker", *[whole_pct(F.col(f"change_{y}"), rounding).alias(f"change_{y}") for y in years]
    )
    return equal_value_groups(
        members, "ticker", [f"change_{y}" for y in years], "tickers", "n_tickers", min_size
    )


def company_annual_change(
    prices: DataFrame, listings: DataFrame, rounding: str = "trunc"
) -> DataFrame:
    """Per company name and year: mean yearly change of its tickers, made whole.

    ``n_tickers`` counts tickers with a non-null change; ``change_pct`` is
    NULL when there are none.
    """
    per_year = ticker_year_summary(usable_quotes(prices)).select("ticker", "year", "change_pct")
    joined = per_year.join(listing_pairs(listings, "name"), "ticker", "inner")
    return joined.groupBy("name", "year").agg(
        whole_pct(stable_mean(F.col("change_pct")), rounding).alias("change_pct"),
        F.count("change_pct").alias("n_tickers"),
    )


def company_trends_side_by_side(prices: DataFrame, listings: DataFrame, years: Sequence[int], rounding: str = "trunc") -> DataFrame:
    """``company_annual_change`` of the given years as one row per company that has all of them.

    Only prices from the first to the last of the years are read. Columns:
    ``name`` and ``change_<year>`` in the given order.
    """
    yearly = company_annual_change(in_years(prices, min(years), max(years)), listings, rounding)
    return align_years(yearly, years, "change_pct")


def same_trend_companies_rolling(
    prices: DataFrame,
    listings: DataFrame,
    first_year: int = 2004,
    last_first_year: int = 2016,
    span: int = 3,
    rounding: str = "trunc",
    min_size: int = 2,
) -> DataFrame:
    """Shared-trend groups for every window of ``span`` consecutive years.

    Company values are computed once per year; each company-year is then
    copied to the ``span`` windows that contain it (a fixed fan-out, not a
    pairing), and groups are formed per window. Columns: ``first_year``,
    ``companies``, ``n_companies`` and ``change_1`` .. ``change_<span>``.
    """
    quotes = in_years(usable_quotes(prices), first_year, last_first_year + span - 1)
    per_year = ticker_year_summary(quotes).select("ticker", "year", "change_pct")
    joined = per_year.join(listing_pairs(listings, "name"), "ticker", "inner")
    company_year = (
        joined.groupBy("name", "year")
        .agg(whole_pct(stable_mean(F.col("change_pct")), rounding).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    offsets = F.array(*[F.lit(i) for i in range(span)])
    windows = (
        company_year.select("name", "year", "value", F.explode(offsets).alias("pos"))
        .withColumn("first_year", (F.col("year") - F.col("pos")).cast("int"))
        .filter(F.col("first_year").between(first_year, last_first_year))
    )
    pos = F.col("pos")
    per_window = windows.groupBy("first_year", "name").agg(
        *[F.max(F.when(pos == i, F.col("value"))).alias(f"change_{i + 1}") for i in range(span)]
    )
    value_cols = [f"change_{i + 1}" for i in range(span)]
    complete = per_window.dropna(subset=value_cols)
    groups = complete.groupBy("first_year", *value_cols).agg(
        F.array_sort(F.collect_list("name")).alias("companies"),
        F.count(F.lit(1)).alias("n_companies"),
    )
    return groups.filter(F.col("n_companies") >= min_size).select(
        "first_year", "companies", "n_companies", *value_cols
    )
