"""Closes looked up on given dates, and yearly values lined up side by side.

The analyses compute first and last closes with one aggregation; the look-ups
here serve an existing table of date bounds, and the tests hold them equal to
the aggregate forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.validity import on_days_of


def close_on(keys: DataFrame, prices: DataFrame, date_col: str, pick: str = "min") -> DataFrame:
    """The close of each key row on its date ``date_col``.

    ``keys`` has ``ticker``, ``date_col`` and any other columns; ``prices``
    has ``ticker``, ``date`` and ``close``. Several prices on one date are
    reduced with ``pick`` (``min`` for a first close, ``max`` for a last),
    so the result has one row per key row. Only prices of the keys' days are
    read and shuffled.
    """
    daily = on_days_of(prices, keys.select(date_col)).groupBy("ticker", "date").agg(
        (F.min("close") if pick == "min" else F.max("close")).alias("close")
    )
    return keys.join(
        daily.withColumnRenamed("date", date_col), ["ticker", date_col], "inner"
    )


def pair_endpoints(firsts: DataFrame, lasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last closes side by side: ``first_close`` and ``last_close`` per key."""
    return firsts.withColumnRenamed("close", "first_close").join(
        lasts.withColumnRenamed("close", "last_close"), list(keys), "inner"
    )


def endpoint_closes_by_join(quotes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """First and last close per group via date bounds and two lookups.

    Equal to the aggregate form in ``operators.endpoints``: the smallest
    close on the first date and the largest on the last date.
    """
    keys = list(keys)
    bounds = quotes.groupBy(*keys).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    firsts = close_on(bounds.select(*keys, "first_date"), quotes, "first_date", "min")
    lasts = close_on(bounds.select(*keys, "last_date"), quotes, "last_date", "max")
    return pair_endpoints(firsts, lasts, keys)


def align_years(company_years: DataFrame, years: Sequence[int], value: str = "value", key: str = "name") -> DataFrame:
    """One row per name with a column ``change_<year>`` for each year, side by side.

    ``company_years`` has one row per ``key`` and ``year`` with a ``value``.
    Names without a value in any of the years are left out, which is the
    completeness rule for companies. One aggregation by name lines up all
    years, however many they are.
    """
    columns = [F.max(F.when(F.col("year") == y, F.col(value))).alias(f"change_{y}") for y in years]
    return company_years.filter(F.col("year").isin(list(years))).groupBy(key).agg(*columns).dropna(subset=[f"change_{y}" for y in years])
