"""Row filters: which quotes an analysis may use, and over which period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import is_finite

DateLike = str | dt.date


def _as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def usable_quotes(prices: DataFrame) -> DataFrame:
    """Rows whose close is a finite number and whose volume is present.

    Repeated rows are kept: every delivered row counts.
    """
    return prices.filter(is_finite(F.col("close")) & F.col("volume").isNotNull())


def in_date_range(df: DataFrame, start: DateLike, end: DateLike, col: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both inclusive.

    Comparing the date column with literals lets the bound reach the Parquet
    scan as a pushed filter.
    """
    return df.filter(F.col(col).between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def in_years(df: DataFrame, first_year: int, last_year: int, col: str = "date") -> DataFrame:
    """Rows of calendar years ``first_year`` to ``last_year`` inclusive.

    Written as a date range rather than ``year(date)`` so that it pushes down.
    """
    return in_date_range(df, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31), col)


def on_days_of(df: DataFrame, days: DataFrame, col: str = "date") -> DataFrame:
    """Rows dated on one of the days in the only column of ``days``.

    The calendar bounds the number of days, so they are fetched when this is
    called and become literals: the scan of ``df`` skips other days, and no
    row is moved to find its day.
    """
    return df.filter(F.col(col).isin([row[0] for row in days.distinct().collect() if row[0] is not None]))
