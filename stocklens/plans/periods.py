"""Ticker returns over periods that the caller gives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import pct_change, whole_pct
from stocklens.operators.endpoints import quote_summary
from stocklens.operators.staging import stage
from stocklens.operators.validity import DateLike, in_date_range, on_days_of, usable_quotes


def is_weekday(date: Column) -> Column:
    """True from Monday to Friday."""
    return F.weekday(date) < 5


def performance_in_periods(prices: DataFrame, periods: Sequence[tuple[DateLike, DateLike]], rounding: str = "trunc") -> DataFrame:
    """The ticker ranking for each ``(start, end)`` of ``periods``, both days included.

    Periods may overlap; each is computed on its own rows, in one pass over
    the prices. Sorted by period start, then as ``ticker_performance``.
    """
    spans = F.array(*[
        F.struct(F.lit(str(start)).cast("date").alias("period_start"), F.lit(str(end)).cast("date").alias("period_end"))
        for start, end in periods
    ])
    first, last = min(str(start) for start, _ in periods), max(str(end) for _, end in periods)
    quotes = in_date_range(usable_quotes(prices), first, last).select("ticker", "date", "close", "volume")
    own = F.filter(spans, lambda p: F.col("date").between(p.period_start, p.period_end))
    summary = quote_summary(quotes.select("*", F.inline(own)), ["period_start", "period_end", "ticker"])
    return summary.select(
        "period_start",
        "period_end",
        "ticker",
        whole_pct(F.col("change_pct"), rounding).alias("change_pct"),
        "min_close",
        "max_close",
        "avg_volume",
    ).orderBy("period_start", F.col("change_pct").desc_nulls_last(), "ticker")


def market_years(prices: DataFrame) -> DataFrame:
    """``(period_start, period_end)``: every year's first and last weekday with a usable quote."""
    days = usable_quotes(prices).filter(is_weekday(F.col("date")))
    bounds = days.groupBy(F.year("date").alias("year")).agg(F.min("date").alias("period_start"), F.max("date").alias("period_end"))
    return bounds.drop("year")


def common_period_returns(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Every ticker's return between the very same two days of each period.

    ``periods`` has ``period_start`` and ``period_end``. A ticker without a
    usable quote on one of the days has a NULL close there and no change;
    one without either has no row. Only quotes of the periods' end days are read; they are
    reduced to one row per ticker and day before they meet the periods.
    """
    ends = stage(periods.distinct(), "periods").select("*", F.explode(F.array_distinct(F.array("period_start", "period_end"))).alias("date"))
    daily = on_days_of(usable_quotes(prices), ends.select("date")).groupBy("ticker", "date").agg(F.min("close").alias("low"), F.max("close").alias("high"))
    closes = daily.join(ends, "date").groupBy("period_start", "period_end", "ticker").agg(
        F.min(F.when(F.col("date") == F.col("period_start"), F.col("low"))).alias("start_close"),
        F.max(F.when(F.col("date") == F.col("period_end"), F.col("high"))).alias("end_close"),
    )
    return closes.withColumn("change_pct", pct_change(F.col("start_close"), F.col("end_close")))
