"""Analyses kept up to date while delivered price files arrive.

Each job parses the line stream with the batch reader, keeps the one
aggregation over daily rows as streaming state, and finishes the analysis
per batch with the same functions the batch analyses use. After every file
has been processed the stored result equals the batch analysis over all
lines; late files count fully because the state keeps every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocklens.functions.numeric import whole_pct
from stocklens.operators.endpoints import quote_summary
from stocklens.operators.validity import DateLike, in_date_range, in_years, usable_quotes
from stocklens.plans import sector_trend, shared_trend
from stocklens.plans.performance import FIRST_YEAR, LAST_YEAR, PERIOD_END, PERIOD_START
from stocklens.sources.price_lines import read_prices
from stocklens.streaming.jobs import start_maintained_result


def finish_ticker_ranking(summary: DataFrame, rounding: str = "trunc") -> DataFrame:
    """Ranking rows from per-ticker summaries, in rank order."""
    return summary.select(
        "ticker",
        whole_pct(F.col("change_pct"), rounding).alias("change_pct"),
        "min_close",
        "max_close",
        "avg_volume",
    ).orderBy(F.col("change_pct").desc_nulls_last(), F.col("ticker").asc())


def start_ticker_performance(
    lines: DataFrame,
    result_path: str,
    checkpoint_dir: str,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    rounding: str = "trunc",
    **trigger,
) -> StreamingQuery:
    """Maintain the ticker ranking over ``start``..``end`` at ``result_path``."""
    quotes = in_date_range(usable_quotes(read_prices(lines, "required")), start, end)
    state = quote_summary(quotes, ["ticker"]).select(
        "ticker", "change_pct", "min_close", "max_close", "avg_volume"
    )
    return start_maintained_result(
        state, lambda s: finish_ticker_ranking(s, rounding), result_path, checkpoint_dir, **trigger
    )


def start_sector_yearly_trend(
    lines: DataFrame,
    listings: DataFrame,
    result_path: str,
    checkpoint_dir: str,
    group: str = "sector",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    **trigger,
) -> StreamingQuery:
    """Maintain the yearly trend per ``group``; ``listings`` is a static table."""
    quotes = in_years(usable_quotes(read_prices(lines, "required")), first_year, last_year)
    state = sector_trend.ticker_year_totals(quotes)
    return start_maintained_result(
        state,
        lambda s: sector_trend.trend_from_ticker_years(s, listings, group),
        result_path,
        checkpoint_dir,
        **trigger,
    )


def start_same_trend_companies(
    lines: DataFrame,
    listings: DataFrame,
    result_path: str,
    checkpoint_dir: str,
    years: tuple[int, ...] = shared_trend.TREND_YEARS,
    rounding: str = "trunc",
    **trigger,
) -> StreamingQuery:
    """Maintain the shared-trend company groups; ``listings`` is a static table."""
    state = shared_trend.ticker_trends(read_prices(lines, "required"), years)
    return start_maintained_result(
        state,
        lambda s: shared_trend.groups_from_ticker_trends(s, listings, years, rounding),
        result_path,
        checkpoint_dir,
        **trigger,
    )
