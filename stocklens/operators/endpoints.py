"""Grouped aggregates over quotes: first and last close, ranges, totals.

The first close of a group is the smallest close on its earliest date and the
last close is the largest close on its latest date. Both come from one
aggregation pass as ``min``/``max`` of a ``(date, close)`` struct, so repeated
or corrected rows on an endpoint date give a stable answer and no self-join
back to the quotes is needed. Spark plans this as a partial aggregate before
the shuffle, so a ticker holding a large share of all rows (intraday
snapshots, say) is collapsed map-side and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import exact_sum, pct_change

_ENDPOINT = ("date", "close")


def _endpoint_struct(cond: Column | None = None) -> Column:
    s = F.struct(*[F.col(c) for c in _ENDPOINT])
    return s if cond is None else F.when(cond, s)


def with_year(df: DataFrame, col: str = "date") -> DataFrame:
    """Add the calendar year of ``col`` as an int column ``year``."""
    return df.withColumn("year", F.year(col).cast("int"))


def _endpoint_aggregates(assume_unique: bool) -> list[Column]:
    if assume_unique:
        # With one row per group and date, the close on the first and last
        # date is an arg-min / arg-max over the date, which Spark can keep in
        # a hash aggregation buffer.
        first = F.struct(F.min("date").alias("date"), F.min_by("close", "date").alias("close"))
        last = F.struct(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
        return [first.alias("_first"), last.alias("_last")]
    return [F.min(_endpoint_struct()).alias("_first"), F.max(_endpoint_struct()).alias("_last")]


def quote_summary(quotes: DataFrame, keys: Sequence[str], assume_unique: bool = False) -> DataFrame:
    """Per group of ``keys``: endpoints, change, close range, volume and totals.

    Output columns: the keys, ``first_date``, ``first_close``, ``last_date``,
    ``last_close``, ``change_pct`` (unrounded double, NULL when the first close
    is 0), ``min_close``, ``max_close``, ``avg_volume``, ``volume_sum`` (a decimal,
    since a busy group's total may exceed a bigint),
    ``close_sum``, ``close_sum_exact`` (the same total as an exact decimal, NULL where it
    does not fit one)
    and ``n_rows``. Unused columns are pruned by the optimizer,
    so callers select what they need. Pass ``assume_unique`` only when each
    group has at most one row per date (for example after reducing a feed to
    current versions): the endpoints then come from a hash aggregation.
    """
    agg = quotes.groupBy(*keys).agg(
        *_endpoint_aggregates(assume_unique),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("volume").alias("avg_volume"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("volume_sum"),
        F.sum("close").alias("close_sum"),
        exact_sum(F.col("close")).alias("close_sum_exact"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        *keys,
        F.col("_first.date").alias("first_date"),
        F.col("_first.close").alias("first_close"),
        F.col("_last.date").alias("last_date"),
        F.col("_last.close").alias("last_close"),
        pct_change(F.col("_first.close"), F.col("_last.close")).alias("change_pct"),
        "min_close",
        "max_close",
        "avg_volume",
        "volume_sum",
        "close_sum",
        "close_sum_exact",
        "n_rows",
    )


def ticker_year_summary(quotes: DataFrame) -> DataFrame:
    """``quote_summary`` per ticker and calendar year."""
    return quote_summary(with_year(quotes), ["ticker", "year"])


def endpoint_counts(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: first and last date, the close on each and the rows on each.

    Quotes are first reduced to one row per group and date (smallest and
    largest close, row count); with the date unique inside a group, the
    earliest and latest of those rows carry the endpoint counts. Both steps
    are partial aggregates before their shuffles.
    """
    daily = quotes.groupBy(*keys, "date").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    agg = daily.groupBy(*keys).agg(
        F.min(F.struct("date", "lo", "n")).alias("_first"),
        F.max(F.struct("date", "hi", "n")).alias("_last"),
    )
    return agg.select(
        *keys,
        F.col("_first.date").alias("first_date"),
        F.col("_first.lo").alias("first_close"),
        F.col("_first.n").alias("n_first"),
        F.col("_last.date").alias("last_date"),
        F.col("_last.hi").alias("last_close"),
        F.col("_last.n").alias("n_last"),
    )


def yearly_changes_wide(quotes: DataFrame, years: Sequence[int], key: str = "ticker") -> DataFrame:
    """One row per ``key`` with a change column per year, in one aggregation.

    For each year ``y`` the output has ``change_y`` (unrounded, NULL when the
    key has no rows that year or its first close is 0) and ``usable_y`` (the
    key has rows that year and a non-zero first and last close). Pivoting
    inside the aggregate keeps the data at one shuffle by ``key``.
    """
    year = F.year("date")
    aggs = []
    for y in years:
        aggs.append(F.min(_endpoint_struct(year == y)).alias(f"_first_{y}"))
        aggs.append(F.max(_endpoint_struct(year == y)).alias(f"_last_{y}"))
    agg = quotes.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    for y in years:
        first, last = F.col(f"_first_{y}.close"), F.col(f"_last_{y}.close")
        cols.append(pct_change(first, last).alias(f"change_{y}"))
        cols.append(F.coalesce((first != 0) & (last != 0), F.lit(False)).alias(f"usable_{y}"))
    return agg.select(*cols)
