"""Listings as they stood on a given day, from monthly exports of the listing service.

A ticker has one row per export, so its exports are bounded by the calendar,
as are its quotes once each day is reduced to its current version. Windows
over one ticker therefore stay small, however often a day was recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean
from stocklens.operators.endpoints import ticker_year_summary
from stocklens.operators.validity import in_years, usable_quotes
from stocklens.operators.versions import current_versions
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR
from stocklens.plans.quality import name_key

LISTED_AS = ("ticker", "exchange", "name_key", "sector", "industry")


def _texts(snapshots: DataFrame, *columns: str) -> list[F.Column]:
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]


def listing_periods(snapshots: DataFrame) -> DataFrame:
    """The periods in which each ticker had a given name, exchange, sector and industry.

    A period is a run of successive exports that all hold the listing. It
    begins with its first export (``valid_from``) and ends with the first
    export after it (``valid_to``, NULL while it is still listed so).
    Spellings of a name that differ in case, white space or Unicode form are
    one name; ``name`` is the last one used. Two listings of a ticker in one
    export give overlapping periods.
    """
    day = Window.orderBy("snapshot_date")
    # One row per export, so the calendar bounds this table.
    exports = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(day).alias("export"), F.lead("snapshot_date").over(day).alias("next_date")
    )
    rows = snapshots.select("ticker", "snapshot_date", *_texts(snapshots, "exchange", "name", "sector", "industry")).distinct()
    listed = rows.withColumn("name_key", name_key(F.col("name"))).groupBy(*LISTED_AS, "snapshot_date").agg(F.max("name").alias("name"))
    numbered = listed.join(F.broadcast(exports), "snapshot_date")
    # Along a run of successive exports both numbers grow by one, so their difference names the run.
    run = F.col("export") - F.row_number().over(Window.partitionBy(*LISTED_AS).orderBy("export"))
    periods = numbered.withColumn("run", run).groupBy(*LISTED_AS, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max(F.struct("snapshot_date", "name", "next_date")).alias("last"), F.count(F.lit(1)).alias("n_exports")
    )
    return periods.select(
        "ticker", "exchange", F.col("last.name").alias("name"), "sector", "industry", "valid_from", F.col("last.next_date").alias("valid_to"), "n_exports"
    )


def quotes_as_listed(prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every current quote with the name and sector of its ticker's latest export up to that day.

    Exports and quotes of a ticker are laid out in order of time, and each
    quote takes the last export before it; no quote is paired with exports it
    does not use. An export that lists a ticker under several names or
    sectors gives a row for each; a quote before the first export has NULLs.
    """
    listed = snapshots.select("ticker", "snapshot_date", *_texts(snapshots, "name", "sector"))
    exports = listed.groupBy("ticker", F.col("snapshot_date").alias("date")).agg(F.collect_set(F.struct("name", "sector")).alias("listings"))
    quotes = current_versions(prices).select("ticker", "date", F.struct("close", "volume").alias("quote"))
    events = exports.select("ticker", "date", F.struct("date", "listings").alias("export")).unionByName(quotes, allowMissingColumns=True)
    # On the day of an export, the export comes first.
    so_far = Window.partitionBy("ticker").orderBy("date", F.col("quote").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("latest", F.last("export", ignorenulls=True).over(so_far)).filter("quote IS NOT NULL")
    return found.select(
        "ticker", "date", "quote.close", "quote.volume", F.col("latest.date").alias("snapshot_date"), F.inline_outer("latest.listings")
    ).select("ticker", "date", "close", "volume", "name", "sector", "snapshot_date")


def survivorship_bias(prices: DataFrame, snapshots: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Each year's mean change of the tickers listed at its start, and of those still listed in the last export.

    Tickers without a change in the year are left out of both means.
    """
    year = F.year("snapshot_date").alias("year")
    ends = snapshots.groupBy(year).agg(F.min("snapshot_date").alias("snapshot_date"))
    listed = snapshots.select("ticker", "snapshot_date").distinct()
    members = listed.join(F.broadcast(ends), "snapshot_date").select("ticker", "year")
    latest = listed.join(F.broadcast(snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))), "snapshot_date")
    changes = ticker_year_summary(in_years(usable_quotes(prices), first_year, last_year)).select("ticker", "year", "change_pct").filter("change_pct IS NOT NULL")
    rows = changes.join(members, ["ticker", "year"]).join(latest.select("ticker", F.lit(True).alias("survived")), "ticker", "left")
    survivor = F.when(F.col("survived"), F.col("change_pct"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_listed"),
        stable_mean(F.col("change_pct")).alias("listed_change_pct"),
        F.count(survivor).alias("n_survivors"),
        stable_mean(survivor).alias("survivor_change_pct"),
    )
