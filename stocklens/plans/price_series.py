"""Each ticker's closes as one series: market phases, and past paths like a given one.

A series holds one close per day, so the calendar bounds its length however
often a day was recorded, and a task needs to hold one ticker at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.validity import DateLike
from stocklens.plans.price_paths import daily_closes

PHASE_SCHEMA = "ticker string, phase string, start_date date, start_close double, end_date date, end_close double, change_pct double"
PATH_SCHEMA = "ticker string, start_date date, end_date date, distance double, next_change_pct double"


def ticker_series(prices: DataFrame) -> DataFrame:
    """``(ticker, days, closes)``: the days, counted from 1970, and usable closes of each ticker in order."""
    day = F.struct(F.unix_date("date").alias("day"), "close")
    series = daily_closes(prices).groupBy("ticker").agg(F.array_sort(F.collect_list(day)).alias("series"))
    return series.select("ticker", F.col("series.day").alias("days"), F.col("series.close").alias("closes"))


def phases(days: list[int], closes: list[float], turn: float = 0.2) -> Iterator[tuple]:
    """``(phase, start day, start close, end day, end close)`` of a series; the last phase has no end.

    A phase ends at its extreme close, the earliest if several, once a later
    close has moved from it by ``turn`` of its value.
    """
    phase, start = None, None
    high = low = None
    for point in zip(days, closes):
        close = point[1]
        if phase != "bear" and high and close <= (1 - turn) * high[1]:
            if phase:
                yield phase, *start, *high
            phase, start, low, high = "bear", high, point, None
        elif phase != "bull" and low and close >= (1 + turn) * low[1]:
            if phase:
                yield phase, *start, *low
            phase, start, high, low = "bull", low, point, None
        else:
            if phase != "bear" and (high is None or close > high[1]):
                high = point
            if phase != "bull" and (low is None or close < low[1]):
                low = point
    if phase:
        yield phase, *start, None, None


def bull_bear_phases(prices: DataFrame, turn: float = 0.2) -> DataFrame:
    """Each ticker's history split into bull and bear phases.

    A phase turns once the close has moved by ``turn`` from its last extreme,
    and is dated from extreme to extreme. A ticker's last phase is open: it has
    no end and no change. Tickers that never moved that far have no phase.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tickers = zip(*(column.to_pylist() for column in batch.columns))
            rows = [(ticker, *phase) for ticker, days, closes in tickers for phase in phases(days, closes, turn)]
            ticker, name, start_day, start, end_day, end = zip(*rows) if rows else [()] * 6
            change = [None if b is None else (b - a) / a * 100 for a, b in zip(start, end)]
            dates = [pa.array(days, pa.int32()).cast(pa.date32()) for days in (start_day, end_day)]
            values = [pa.array(column, pa.float64()) for column in (start, end, change)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ticker, pa.string()), pa.array(name, pa.string()), dates[0], values[0], dates[1], values[1], values[2]],
                ["ticker", "phase", "start_date", "start_close", "end_date", "end_close", "change_pct"],
            )

    return ticker_series(prices).mapInArrow(split, PHASE_SCHEMA)


def similar_price_paths(
    prices: DataFrame, ticker: str, end: DateLike, length: int = 60, ahead: int = 20, k: int = 20
) -> DataFrame:
    """The ``k`` tickers whose past closes once ran most like the given ticker's last ``length`` up to ``end``.

    A path is taken as percent changes from its first close, so the level of
    prices plays no part. Every earlier path of every ticker is compared; a
    ticker keeps its closest. ``distance`` is the root of the mean squared
    difference, rounded to 6 places, and ``next_change_pct`` tells how the
    close moved over the ``ahead`` quotes after the path. A given ticker
    with fewer than ``length`` quotes gives no rows.
    """
    own = daily_closes(prices.filter(F.col("ticker") == ticker)).filter(F.col("date") <= F.lit(str(end)).cast("date"))
    given = own.orderBy(F.desc("date")).limit(length).select(F.unix_date("date"), "close").collect()[::-1]
    first_day, shape = (given[0][0], [(close - given[0][1]) / given[0][1] * 100 for _, close in given]) if given else (0, [])

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, days, closes in zip(batch.column("ticker").to_pylist(), batch.column("days"), batch.column("closes")):
                days, closes = days.values.to_numpy(), closes.values.to_numpy()
                paths = int(np.searchsorted(days, first_day)) - length + 1
                if paths < 1:
                    continue
                windows = np.lib.stride_tricks.sliding_window_view(closes, length)[:paths]
                starts = windows[:, :1]
                distance = np.round(np.sqrt(np.mean(((windows - starts) / starts * 100 - shape) ** 2, axis=1)), 6)
                at = int(np.argmin(distance))
                last = at + length - 1
                after = float((closes[last + ahead] - closes[last]) / closes[last] * 100) if last + ahead < len(closes) else None
                rows.append((name, int(days[at]), int(days[last]), float(distance[at]), after))
            ticker, start, end, distance, after = zip(*rows) if rows else [()] * 5
            dates = [pa.array(days, pa.int32()).cast(pa.date32()) for days in (start, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ticker, pa.string()), *dates, pa.array(distance, pa.float64()), pa.array(after, pa.float64())],
                ["ticker", "start_date", "end_date", "distance", "next_change_pct"],
            )

    series = ticker_series(prices if len(given) == length else prices.limit(0))
    best = series.mapInArrow(closest, PATH_SCHEMA).orderBy("distance", "ticker").limit(k)
    return best.select(F.row_number().over(Window.orderBy("distance", "ticker")).alias("rank"), "*")
