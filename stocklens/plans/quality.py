"""Checks on the delivered feed: versions, repeats, late rows and listing gaps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stocklens.functions.numeric import is_finite, pct_change
from stocklens.functions.parsing import is_alphanumeric
from stocklens.operators.versions import VERSION_ORDER, current_versions
from stocklens.plans import performance, sector_trend
from stocklens.sources.sinks import save_table

PRICE_FIELDS = ("open", "close", "adj_close", "low", "high")


def current_daily_quotes(prices: DataFrame) -> DataFrame:
    """The latest recorded version of each ticker and date, with its version count."""
    return current_versions(prices)


def ticker_performance_current(prices: DataFrame, **kw) -> DataFrame:
    """Ticker ranking computed on the current version of each ticker and date.

    Current versions are unique per ticker and date, so the ranking uses the
    hash-aggregated endpoint form.
    """
    return performance.ticker_performance(current_versions(prices), assume_unique=True, **kw)


def sector_yearly_trend_current(prices: DataFrame, listings: DataFrame, **kw) -> DataFrame:
    """Sector yearly trend computed on the current version of each ticker and date."""
    return sector_trend.sector_yearly_trend(current_versions(prices), listings, **kw)


def duplicate_quotes(prices: DataFrame) -> DataFrame:
    """Every ticker and date delivered more than once, and how its versions differ.

    Most ticker-days are delivered once, so those delivered more often are
    found first, from the keys alone, and only their rows are compared. These
    are reduced to distinct rows with their multiplicity (grouping treats
    NULLs as equal and NaN as one value), so the per-key step sees each
    distinct version once. Repeats are counted before the shuffle, which
    spreads a ticker-day's versions over all partitions; the next one combines
    them before it gathers a ticker-day.
    """
    cols = prices.columns
    repeated = prices.groupBy("ticker", "date").count().filter("count > 1").select(F.col("ticker").alias("_ticker"), F.col("date").alias("_date"))
    same_day = F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("date").eqNullSafe(F.col("_date"))
    # Only keys are held in memory, each once, so prices need no sort for this join.
    distinct_rows = prices.join(repeated.hint("shuffle_hash"), same_day, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    usable_close = F.when(~F.isnan("close"), F.col("close"))
    return distinct_rows.groupBy("ticker", "date").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("close").alias("n_closes"),
        F.min(usable_close).alias("min_close"),
        F.max(usable_close).alias("max_close"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def _utc_day(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def late_quotes(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Rows recorded ``min_days`` or more calendar days (UTC) after their date."""
    days_late = (_utc_day(F.col("recorded_at")) - F.unix_date(F.col("date"))).cast("int")
    return (
        prices.select("ticker", "date", "close", "volume", "recorded_at", days_late.alias("days_late"))
        .filter(F.col("days_late") >= min_days)
    )


def quarantine_reason() -> F.Column:
    """The first reason a typed price row is unfit for strict analyses, or NULL."""
    missing = F.lit(False)
    for c in (*PRICE_FIELDS, "volume"):
        missing = missing | F.col(c).isNull()
    not_finite = F.lit(False)
    for c in PRICE_FIELDS:
        not_finite = not_finite | ~is_finite(F.col(c))
    return (
        F.when(~is_alphanumeric(F.col("ticker")), F.lit("ticker"))
        .when(missing, F.lit("missing"))
        .when(not_finite, F.lit("not_finite"))
    )


def split_quotes(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``reason``) of the typed feed."""
    tagged = prices.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantined


def write_quote_split(prices: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Store clean and quarantined rows as two catalog tables, replacing both."""
    clean, quarantined = split_quotes(prices)
    save_table(clean, clean_table, fmt="parquet")
    save_table(quarantined, quarantine_table, fmt="parquet")


def unlisted_tickers(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers with price rows but no listing of exactly the same text.

    Prices are aggregated per ticker first, so the anti-join sees one row
    per ticker rather than every daily row.
    """
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_ticker.join(listings.select("ticker"), "ticker", "left_anti")


def listings_without_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed tickers that never appear in the price feed, with their names."""
    traded = prices.select("ticker").distinct()
    per_ticker = listings.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_set(F.coalesce(F.col("name"), F.lit("")))).alias("names"),
    )
    return per_ticker.join(traded, "ticker", "left_anti")


def ambiguous_listings(listings: DataFrame) -> DataFrame:
    """Tickers listed under two or more distinct names (NULL read as '')."""
    names = F.array_sort(F.collect_set(F.coalesce(F.col("name"), F.lit(""))))
    return (
        listings.groupBy("ticker")
        .agg(names.alias("names"))
        .withColumn("n_names", F.size("names").cast("bigint"))
        .filter(F.col("n_names") >= 2)
    )


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    # NFC form, inner runs of any white space made one space, outer blanks trimmed,
    # lower case. Kept free of references to this package so that executors
    # can run it without the package installed.
    import re
    import unicodedata

    blanks = re.compile(r"\s+")

    def key(name):
        return None if name is None else blanks.sub(" ", unicodedata.normalize("NFC", name)).strip().lower()

    return names.map(key)


def near_duplicate_company_names(listings: DataFrame) -> DataFrame:
    """Groups of distinct raw names that become equal once normalized.

    The normalizing key runs on distinct ``(name, ticker)`` pairs only, as a
    vectorized helper (Spark has no Unicode normalization function).
    """
    pairs = listings.filter(F.col("name").isNotNull()).select("name", "ticker").distinct()
    keyed = pairs.withColumn("name_key", name_key(F.col("name")))
    groups = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
    )
    return (
        groups.withColumn("n_names", F.size("names").cast("bigint"))
        .filter(F.col("n_names") >= 2)
        .select("name_key", "names", "n_names", "tickers")
    )


def restated_yearly_changes(prices: DataFrame) -> DataFrame:
    """Yearly ticker changes that quotes recorded after the year's figures were published have altered.

    A year's figures are published from the rows recorded before 1 February
    (UTC) of the next year. Both the published and the current change come
    from one pass: each day keeps its current version among all rows, and
    among those recorded in time. A version without a usable close and volume
    is not replaced by an older one.
    """
    published = F.unix_date(F.make_date(F.year("date") + 1, F.lit(2), F.lit(1))).cast("bigint") * 86_400_000_000
    version = F.struct(*VERSION_ORDER)
    days = prices.groupBy("ticker", "date").agg(
        F.max(version).alias("current"), F.max(F.when(F.unix_micros("recorded_at") < published, version)).alias("published")
    )

    def change(side: str) -> F.Column:
        close = F.col(f"{side}.close")
        quoted = F.when(is_finite(close) & F.col(f"{side}.volume").isNotNull(), F.struct("date", close.alias("close")))
        return pct_change(F.min(quoted)["close"], F.max(quoted)["close"])

    yearly = days.groupBy("ticker", F.year("date").alias("year")).agg(change("published").alias("published_change_pct"), change("current").alias("current_change_pct"))
    return yearly.filter(~F.col("published_change_pct").eqNullSafe(F.col("current_change_pct")))
