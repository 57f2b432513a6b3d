"""Reduce a feed with repeats and corrections to one current row per key.

The current version of a ``(ticker, date)`` is the row recorded last; among
rows recorded at the same instant the larger close wins, then volume, open,
adj_close, low and high, with NULL lowest and NaN highest (Spark's own
ordering of doubles). The rule is a ``max`` plus a count, so it is
associative and commutative: merging a later batch into an earlier result
gives the same table as recomputing from all rows, in any arrival order.
That is what lets the streaming upsert and the batch reduction agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("ticker", "date")
VERSION_ORDER = ("recorded_at", "close", "volume", "open", "adj_close", "low", "high")
QUOTE_COLUMNS = ("ticker", "date", "open", "close", "adj_close", "low", "high", "volume", "recorded_at")


def _version_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def current_versions(prices: DataFrame, count_col: str = "n_versions", counted: F.Column | None = None) -> DataFrame:
    """One row per ticker and date: its current version and how many rows it had.

    ``counted`` is the aggregate that counts them, for rows that stand for several.
    """
    agg = prices.groupBy(*KEY).agg(
        F.max(_version_struct()).alias("_v"), (F.count(F.lit(1)) if counted is None else counted).alias(count_col)
    )
    return agg.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER], count_col).select(
        *QUOTE_COLUMNS, count_col
    )


def merge_versions(current: DataFrame, batch: DataFrame, count_col: str = "n_versions") -> DataFrame:
    """Fold a batch of raw rows into an existing current table.

    Rows of the table keep their counts and each raw row counts once, so one
    aggregation reduces both. Equal to ``current_versions`` over the union of
    all rows seen.
    """
    incoming = batch.select(*QUOTE_COLUMNS, F.lit(1).cast("bigint").alias(count_col))
    both = current.select(*QUOTE_COLUMNS, count_col).unionByName(incoming)
    return current_versions(both, count_col, F.sum(count_col))
