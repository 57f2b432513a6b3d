"""Batch jobs from delivered CSV lines to stored result tables.

Each job parses delivered price (and listing) lines by position with a
fixed schema, drops header lines and lines that fail validation, computes
its analysis and stores the result as a comma-delimited catalog table,
replacing any earlier result. The input lines may come from a table of raw
lines or from files on storage (``sources.files.read_delivered_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.text import join_names
from stocklens.plans import performance, sector_trend, shared_trend
from stocklens.session import checkpoint_root
from stocklens.sources.listing_lines import read_listings
from stocklens.sources.price_lines import read_prices
from stocklens.sources.sinks import save_table


def ranking_order() -> tuple[F.Column, F.Column]:
    """Change descending with NULLs last, then ticker: the order of a ranking."""
    return F.col("change_pct").desc_nulls_last(), F.col("ticker").asc()


def ticker_performance_job(
    price_lines: DataFrame,
    table: str,
    path: str | None = None,
    validation: str = "required",
    rounding: str = "trunc",
) -> DataFrame:
    """Rank tickers over 2008-2018 from delivered lines and store the ranking.

    Returns the stored rows, read back from the table, in rank order.
    """
    quotes = read_prices(price_lines, validation)
    ranking = performance.ticker_performance(quotes, rounding=rounding)
    return save_table(ranking, table, path).orderBy(*ranking_order())


def sector_yearly_trend_job(
    price_lines: DataFrame,
    listing_lines: DataFrame,
    table: str,
    path: str | None = None,
    validation: str = "required",
) -> DataFrame:
    """Sector yearly trend for 2008-2018 from delivered lines, stored as a table."""
    quotes = read_prices(price_lines, validation)
    listings = read_listings(listing_lines)
    return save_table(sector_trend.sector_yearly_trend(quotes, listings), table, path)


def same_trend_companies_job(
    price_lines: DataFrame,
    listing_lines: DataFrame,
    table: str,
    path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Shared 2016-2018 trend groups from delivered lines, stored as a table.

    The default follows the lenient reading (required validation, every
    year required per company). ``strict`` applies strict validation, drops
    tickers listed under two names and requires every year per ticker.
    In the stored table the names are one text field joined by ``--``; the
    returned DataFrame keeps them as a sorted array. The groups (one row per
    shared trend) are checkpointed first, so they are computed once and the
    returned rows are exactly the stored ones.
    """
    quotes = read_prices(price_lines, "strict" if strict else "required")
    listings = read_listings(listing_lines)
    checkpoint_root(price_lines.sparkSession)
    groups = shared_trend.same_trend_companies(
        quotes, listings, completeness="ticker" if strict else "company", unambiguous=strict
    ).checkpoint()
    stored = groups.select(
        join_names(F.col("companies"), "dashes").alias("companies"),
        "n_companies",
        "change_2016",
        "change_2017",
        "change_2018",
    )
    save_table(stored, table, path)
    return groups


def load_price_table(price_lines: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create or replace a typed price table from delivered lines.

    Keeps every valid line under required validation, repeats and resent
    files included. The source lines are only read, never moved.
    """
    quotes = read_prices(price_lines, "required").drop("file_name", "line_no")
    return save_table(quotes, table, path, fmt="parquet")


def load_listing_table(listing_lines: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create or replace a five-column text table of listings from delivered lines."""
    listings = read_listings(listing_lines).drop("file_name", "line_no")
    return save_table(listings, table, path, fmt="parquet")
