"""Company-level yearly trends and grouping of members that share a trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean, whole_pct


def company_means(
    ticker_values: DataFrame,
    names: DataFrame,
    value_cols: Sequence[str],
    rounding: str = "trunc",
) -> DataFrame:
    """Mean of each value column over a company's tickers, made whole.

    ``ticker_values`` has one row per ticker; ``names`` holds distinct
    ``(ticker, name)`` pairs. NULL values are skipped by the mean, and the
    rounding is applied only after averaging. One row per name.
    """
    joined = ticker_values.join(names, "ticker", "inner")
    return joined.groupBy("name").agg(
        *[whole_pct(stable_mean(F.col(c)), rounding).alias(c) for c in value_cols]
    )


def equal_value_groups(
    members: DataFrame,
    member_col: str,
    value_cols: Sequence[str],
    list_col: str,
    count_col: str,
    min_size: int = 2,
) -> DataFrame:
    """One row per distinct combination of ``value_cols`` shared by enough members.

    Members with a NULL in any value column are left out. The member list is
    sorted by code point. The aggregation is partial before the shuffle, so
    a very common trend is merged from per-partition lists; its list is the
    result itself and is the only thing gathered in one place.
    """
    complete = members.dropna(subset=list(value_cols))
    groups = complete.groupBy(*value_cols).agg(
        F.array_sort(F.collect_list(member_col)).alias(list_col),
        F.count(F.lit(1)).alias(count_col),
    )
    return groups.filter(F.col(count_col) >= min_size).select(list_col, count_col, *value_cols)
