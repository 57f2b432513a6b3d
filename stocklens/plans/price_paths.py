"""How prices moved from day to day: falls, averages, gaps and sector indexes.

A ticker's days are ordered by windows over its current quotes. These hold
one row per ticker and date, so the calendar bounds a window's rows however
often a day was recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import is_finite
from stocklens.operators.listings import attach_attribute
from stocklens.operators.validity import in_years
from stocklens.operators.versions import current_versions
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR
from stocklens.plans.periods import is_weekday
from stocklens.sources.sinks import stage_view

#: Two means count as equal when they differ by at most this share.
EQUAL_SHARE = 1e-9


def daily_closes(prices: DataFrame) -> DataFrame:
    """``(ticker, date, close)`` of current versions with a finite close above zero.

    A current version that fails this is not replaced by an older one.
    """
    closes = current_versions(prices).select("ticker", "date", "close")
    return closes.filter(is_finite(F.col("close")) & (F.col("close") > 0))


def ticker_drawdowns(prices: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Each ticker's deepest fall from an earlier high, and when the high was reached again.

    ``peak_date`` is the latest day at the high before the fall. A ticker
    that never fell has a drawdown of 0 and no dates.
    """
    ticker = Window.partitionBy("ticker")
    so_far = ticker.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = daily_closes(in_years(prices, first_year, last_year)).withColumn("high", F.max("close").over(so_far))
    falls = closes.withColumn("peak_date", F.max(F.when(F.col("close") == F.col("high"), F.col("date"))).over(so_far)).withColumn(
        "fall", (F.col("close") - F.col("high")) / F.col("high") * 100
    )
    deepest = falls.withColumn("low", F.min(F.struct("fall", "date", "close", "high", "peak_date")).over(ticker))
    again = (F.col("date") > F.col("low.date")) & (F.col("close") >= F.col("low.high"))
    found = deepest.groupBy("ticker").agg(F.first("low").alias("low"), F.min(F.when(again, F.col("date"))).alias("recovery"))
    fell = F.col("low.fall") < 0
    return found.select(
        "ticker",
        F.col("low.fall").alias("drawdown_pct"),
        F.when(fell, F.col("low.peak_date")).alias("peak_date"),
        F.when(fell, F.col("low.high")).alias("peak_close"),
        F.when(fell, F.col("low.date")).alias("trough_date"),
        F.when(fell, F.col("low.close")).alias("trough_close"),
        F.when(fell, F.col("recovery")).alias("recovery_date"),
    )


def moving_average_crossovers(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which a ticker's mean close over ``short`` quotes crossed that over ``long`` quotes.

    Days before the ``long``-th quote have no side; a day with equal means
    keeps the side of the day before.
    """
    days = Window.partitionBy("ticker").orderBy("date")
    mean = lambda size: F.avg("close").over(days.rowsBetween(1 - size, Window.currentRow))
    rows = daily_closes(prices).select(
        "ticker", "date", F.row_number().over(days).alias("number"), mean(short).alias(f"mean_{short}"), mean(long).alias(f"mean_{long}")
    )
    apart = F.col(f"mean_{short}") - F.col(f"mean_{long}")
    differs = (F.col("number") >= long) & (F.abs(apart) > EQUAL_SHARE * F.col(f"mean_{long}"))
    side = F.when(differs, F.when(apart > 0, F.lit("up")).otherwise(F.lit("down")))
    sides = rows.withColumn("side", side).withColumn(
        "signal", F.last("side", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    crossed = sides.withColumn("before", F.lag("signal").over(days)).filter(F.col("signal") != F.col("before"))
    return crossed.select("ticker", "date", "signal", f"mean_{short}", f"mean_{long}")


def quote_gaps(prices: DataFrame) -> DataFrame:
    """Runs of market days without a quote between a ticker's first and last date.

    Market days are weekdays on which any ticker has a row. They are numbered
    once, in a table as short as the calendar, and two neighbouring quotes
    whose numbers are not neighbours enclose a gap. Weekend quotes count only
    as a ticker's first or last date.
    """
    quoted = prices.select("ticker", "date").distinct()
    order = Window.orderBy("date")
    market = F.when(is_weekday(F.col("date")), F.col("date"))
    calendar = quoted.select("date").distinct().select(
        "date",
        market.isNotNull().alias("is_market"),
        F.count(market).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("until"),
        F.count(market).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max(market).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"),
        F.min(market).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("day_after"),
    )
    ticker = Window.partitionBy("ticker")
    ends = (F.col("date") == F.min("date").over(ticker)) | (F.col("date") == F.max("date").over(ticker))
    days = quoted.join(calendar, "date").withColumn("is_end", ends).filter("is_market or is_end")
    previous = Window.partitionBy("ticker").orderBy("date")
    return (
        days.select(
            "ticker",
            F.lag("day_after").over(previous).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("before") - F.lag("until").over(previous)).alias("n_days"),
        )
        .filter("n_days > 0")
    )


def sector_daily_index(prices: DataFrame, listings: DataFrame, view: str = "sector_quotes", first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """A daily index per sector from the mean daily change of its tickers; it starts from 100.

    The quotes with their sector stay available to SQL in the same session
    as the view ``view``. Days are aggregated per sector before they are
    chained, so the chain of a sector is as long as the calendar.
    """
    closes = daily_closes(in_years(prices, first_year, last_year))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    quotes = stage_view(attach_attribute(closes.withColumn("ratio", F.col("close") / before), listings, "sector"), view)
    days = quotes.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("mean_ratio")
    )
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_value", 100 * F.product("mean_ratio").over(so_far))
