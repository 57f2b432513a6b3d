"""Small made-up price and listing tables for tests, given as tuples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PRICES = "ticker string, open double, close double, adj_close double, low double, high double, volume long, date date, recorded_at timestamp"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def price_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Prices from ``(ticker, date, close)``, with the volume and the day of recording where given."""
    full = []
    for ticker, date, close, *more in rows:
        volume, recorded = (*more, None)[:2] if more else (10, None)
        stamp = dt.datetime.fromisoformat(recorded or date)
        full.append((ticker, close, close, close, close, close, volume, day(date), stamp))
    return spark.createDataFrame(full, PRICES)


def snapshot_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Listing exports from ``(ticker, snapshot_date, name, sector)``."""
    full = [(ticker, "NYSE", name, sector, None, day(date)) for ticker, date, name, sector in rows]
    return spark.createDataFrame(full, "ticker string, exchange string, name string, sector string, industry string, snapshot_date date")
