"""Joins between per-ticker results and the listing dimension.

Listings may repeat a ticker (an exact repeat or a second row under a former
name). Each helper first reduces them to distinct ``(ticker, attribute)``
pairs, so a repeat never multiplies rows, while a ticker with two different
values counts under each. Joins are plain equi-joins: Spark broadcasts the
listing side only when its measured size is under the broadcast threshold
(adaptive execution re-plans at run time from real shuffle sizes) and uses a
shuffled join otherwise, so the plan stays valid as listings grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_pairs(listings: DataFrame, attribute: str) -> DataFrame:
    """Distinct ``(ticker, attribute)`` pairs, a NULL attribute read as ''."""
    return listings.select(
        "ticker", F.coalesce(F.col(attribute), F.lit("")).alias(attribute)
    ).distinct()


def attach_attribute(df: DataFrame, listings: DataFrame, attribute: str) -> DataFrame:
    """Inner-join ``df`` with the distinct listing values of ``attribute``.

    Rows of unlisted tickers are dropped; a ticker with several values
    appears once per value.
    """
    return df.join(listing_pairs(listings, attribute), "ticker", "inner")


def unambiguous_name_pairs(listings: DataFrame) -> DataFrame:
    """``(ticker, name)`` for tickers listed under exactly one distinct name.

    Repeated identical rows do not make a ticker ambiguous; NULL reads as ''.
    """
    named = listings.select("ticker", F.coalesce(F.col("name"), F.lit("")).alias("name"))
    return (
        named.groupBy("ticker")
        .agg(F.min("name").alias("name"), F.max("name").alias("_other"))
        .filter(F.col("name") == F.col("_other"))
        .drop("_other")
    )
