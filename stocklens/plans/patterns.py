"""Patterns across years and tickers: momentum, reversals and close peers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean
from stocklens.operators.endpoints import ticker_year_summary
from stocklens.operators.listings import attach_attribute, listing_pairs
from stocklens.operators.numbering import number_sorted_rows
from stocklens.operators.validity import in_years, usable_quotes
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR

#: A mean change this close to zero counts as none.
NO_CHANGE = 1e-9
#: Tickers of a sector that are compared with as many others in one task.
PEER_BLOCK = 1024


def yearly_momentum_backtest(prices: DataFrame, first_year: int = FIRST_YEAR + 1, last_year: int = LAST_YEAR, parts: int = 10) -> DataFrame:
    """What the best ``1/parts`` of one year's tickers gained in the next, against all tickers.

    Ranks come from a distributed sort over all years, so no task holds a
    year's tickers. A pick without a change in the year held is not replaced.
    """
    changes = ticker_year_summary(in_years(usable_quotes(prices), first_year - 1, last_year)).select("ticker", "year", "change_pct")
    changes = changes.filter("change_pct is not null")
    ranked = number_sorted_rows(changes, [F.col("year"), F.col("change_pct").desc(), F.col("ticker")], "place")
    years = ranked.groupBy("year").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("tickers"))
    best = ranked.join(years, "year").filter(F.col("place") - F.col("first") < F.ceil(F.col("tickers") / parts))
    picks = best.filter(F.col("year") < last_year).select("ticker", (F.col("year") + 1).alias("year"))
    held = picks.join(ranked.select("ticker", "year", "change_pct"), ["ticker", "year"], "left").groupBy("year")
    result = held.agg(
        F.count(F.lit(1)).alias("n_picked"), F.count("change_pct").alias("n_held"), stable_mean(F.col("change_pct")).alias("picked_change_pct")
    )
    market = ranked.groupBy("year").agg(stable_mean(F.col("change_pct")).alias("market_change_pct"))
    return result.join(market, "year", "left")


def company_trend_reversals(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Years in which a company's mean change had the opposite sign of both neighbouring years."""
    changes = ticker_year_summary(usable_quotes(prices)).select("ticker", "year", "change_pct").filter("change_pct is not null")
    means = attach_attribute(changes, listings, "name").groupBy("name", "year").agg(stable_mean(F.col("change_pct")).alias("change_pct"))
    years = Window.partitionBy("name").orderBy("year")
    around = means.select(
        "name",
        "year",
        F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("change_pct").over(years)).alias("change_before"),
        "change_pct",
        F.when(F.lead("year").over(years) == F.col("year") + 1, F.lead("change_pct").over(years)).alias("change_after"),
    )
    sign = lambda c: F.when(F.abs(c) > NO_CHANGE, F.signum(c))
    opposite = lambda c: sign(F.col("change_pct")) == -sign(F.col(c))
    return around.filter(opposite("change_before") & opposite("change_after"))


def monthly_returns(prices: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``(ticker, months, returns)``: the months, counted from year 0, in which a ticker has a return.

    A month's close is the largest on its latest day; a return needs a close
    in the month before.
    """
    quotes = in_years(usable_quotes(prices), first_year, last_year).filter("close > 0")
    month = F.year("date") * 12 + F.month("date")
    closes = quotes.groupBy("ticker", month.alias("month")).agg(F.max(F.struct("date", "close")).alias("last"))
    order = Window.partitionBy("ticker").orderBy("month")
    change = F.when(F.lag("month").over(order) == F.col("month") - 1, F.col("last.close") / F.lag("last.close").over(order) - 1)
    rows = closes.select("ticker", "month", change.alias("change")).filter("change is not null")
    series = rows.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("month", "change"))).alias("series"))
    return series.select("ticker", F.col("series.month").alias("months"), F.col("series.change").alias("returns"))


def _closest(first_month: int, months: int, least_months: int, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The ``k`` closest of the right-hand tickers for every left-hand ticker."""

    def table(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, values = np.zeros((len(rows), months)), np.zeros((len(rows), months))
        for i, (at, change) in enumerate(zip(rows["months"], rows["returns"])):
            known[i, np.asarray(at) - first_month] = 1
            values[i, np.asarray(at) - first_month] = change
        # Sums of squares lose fewer digits around the mean.
        return known, values, (values - values.sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True)) * known

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[~rows["is_peer"]], rows[rows["is_peer"]].sort_values("ticker")
        if left.empty or right.empty:
            return pd.DataFrame(columns=["sector", "ticker", "peer", "correlation", "n_months"])
        (a, raw_a, x), (b, raw_b, y) = table(left), table(right)
        n = a @ b.T
        shared = np.maximum(n, 1)
        sum_x, sum_y, squares_x, squares_y = x @ b.T, a @ y.T, (x * x) @ b.T, a @ (y * y).T
        spread_x, spread_y = squares_x - sum_x**2 / shared, squares_y - sum_y**2 / shared
        with np.errstate(divide="ignore", invalid="ignore"):
            found = (x @ y.T - sum_x * sum_y / shared) / np.sqrt(spread_x * spread_y)
        names, peers = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        usable = (n >= least_months) & (names[:, None] != peers)
        # Where hardly any spread is left, only the returns themselves tell whether they are all equal.
        for i, j in np.argwhere(usable & ((spread_x <= 1e-9 * squares_x) | (spread_y <= 1e-9 * squares_y))):
            both = (a[i] * b[j]) > 0
            u, v = raw_a[i, both], raw_b[j, both]
            usable[i, j] = u.min() < u.max() and v.min() < v.max()
            if usable[i, j]:
                found[i, j] = np.corrcoef(u, v)[0, 1]
        found = np.where(usable, np.round(found, 6) + 0.0, -2)
        order = np.argsort(-found, axis=1, kind="stable")[:, :k]
        i, j = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
        i, j = i[usable[i, j]], j[usable[i, j]]
        return pd.DataFrame({"sector": rows["sector"].iloc[0], "ticker": names[i], "peer": peers[j], "correlation": found[i, j], "n_months": n[i, j].astype(np.int64)})

    return compare


def closest_sector_peers(
    prices: DataFrame, listings: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, k: int = 5, least_months: int = 24
) -> DataFrame:
    """For each ticker the ``k`` tickers of its sector with the most similar monthly returns.

    Similar means a high Pearson correlation over at least ``least_months``
    common months. A sector's tickers are dealt into blocks, and a task
    compares two blocks by matrix products and passes on ``k`` peers per
    ticker only; a sector of any size keeps tasks small.
    """
    series = monthly_returns(prices, first_year, last_year).filter(F.size("months") >= least_months)
    varied = series.filter(F.array_min("returns") < F.array_max("returns"))
    members = varied.join(listing_pairs(listings, "sector"), "ticker")
    sizes = members.groupBy("sector").agg(F.ceil(F.count(F.lit(1)) / PEER_BLOCK).alias("blocks"))
    dealt = members.join(sizes, "sector").withColumn("block", F.pmod(F.xxhash64("ticker"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["sector", "ticker", "months", "returns"]
    met = dealt.select(*columns, F.col("block").alias("a"), F.col("other").alias("b"), F.lit(False).alias("is_peer")).unionByName(
        dealt.select(*columns, F.col("other").alias("a"), F.col("block").alias("b"), F.lit(True).alias("is_peer"))
    )
    compare = _closest(first_year * 12 + 1, (last_year - first_year + 1) * 12, least_months, k)
    found = met.groupBy("sector", "a", "b").applyInPandas(compare, "sector string, ticker string, peer string, correlation double, n_months long")
    best = Window.partitionBy("sector", "ticker").orderBy(F.desc("correlation"), "peer")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("sector", "ticker", "rank", "peer", "correlation", "n_months")


def ticker_market_risk(prices: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, least_months: int = 24) -> DataFrame:
    """How strongly each ticker's monthly returns vary, and how far they follow the market's.

    The market's return in a month is the mean over all tickers. ``beta`` is
    NULL where the market's returns in a ticker's months are all equal.
    """
    months = monthly_returns(prices, first_year, last_year).select("ticker", F.inline(F.arrays_zip("months", "returns"))).toDF("ticker", "month", "change")
    # One row per month, so the calendar bounds this table.
    market = months.groupBy("month").agg(stable_mean(F.col("change")).alias("market"))
    spread = F.when(F.min("market") < F.max("market"), F.var_samp("market"))
    risk = months.join(F.broadcast(market), "month").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_months"),
        (F.stddev_samp("change") * F.sqrt(F.lit(12.0))).alias("volatility"),
        (F.covar_samp("change", "market") / spread).alias("beta"),
        F.min(F.struct("change", "month")).alias("worst"),
    )
    month = F.col("worst.month") - 1
    first_day = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return risk.filter(F.col("n_months") >= least_months).select(
        "ticker", "n_months", "volatility", "beta", F.col("worst.change").alias("worst_return"), first_day.alias("worst_month")
    )
