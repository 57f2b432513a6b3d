"""Yearly trading totals of the market, its sectors, industries and tickers, extended batch by batch.

What is stored for each ticker and year are sums and a quantile sketch of its
volumes, which later rows are merged into; earlier price rows are not read
again. Totals of a level are merged from those of the level below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.validity import usable_quotes
from stocklens.sources.published import latest_version, publish, read_published

#: Size of the quantile sketches; ranks are then off by about 0.3 %.
SKETCH_SIZE = 1200
LEVELS = ("all", "sector", "industry", "ticker")


def _sums() -> list[Column]:
    return [F.sum("n_rows").alias("n_rows"), F.sum("volume_sum").alias("volume_sum"), F.kll_merge_agg_bigint("volumes", SKETCH_SIZE).alias("volumes")]


def ticker_activity(prices: DataFrame) -> DataFrame:
    """Per ticker and year: rows, total volume and a sketch of volumes, over usable rows.

    Rows are summed up before they are shuffled, so a ticker with very many
    rows is no burden.
    """
    return usable_quotes(prices).groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("volume_sum"),
        F.kll_sketch_agg_bigint("volume", SKETCH_SIZE).alias("volumes"),
    )


def extend_activity(batch: DataFrame, root: str, version: int) -> None:
    """Adds price rows to the totals stored under ``root``.

    ``version`` numbers the batches from 0. A batch that is repeated after a
    stop is not counted twice.
    """
    spark = batch.sparkSession
    latest = latest_version(spark, root)
    if latest is not None and version <= latest:
        return
    totals = ticker_activity(batch)
    if latest is not None:
        totals = read_published(spark, root, latest).unionByName(totals).groupBy("ticker", "year").agg(*_sums())
    publish(totals, root, version)


def activity_totals(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Totals of each year for all listed tickers, each sector, industry and ticker.

    ``stored`` has the columns of ``ticker_activity``. A ticker listed in several
    industries counts in each of them, and so at every level above. Columns
    finer than a row's ``level`` are NULL. ``n_tickers_approx`` and
    ``median_volume_approx`` come from mergeable sketches.
    """
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("sector", "industry")]
    rows = stored.join(listings.select("ticker", *names).distinct(), "ticker").withColumn("tickers", F.lit(None).cast("binary"))
    result = None
    for level in reversed(LEVELS):
        keys = [c for c in ("sector", "industry", "ticker") if LEVELS.index(c) <= LEVELS.index(level)]
        if level != "ticker":
            tickers = F.hll_sketch_agg("ticker") if level == "industry" else F.hll_union_agg("tickers")
            rows = rows.groupBy("year", *keys).agg(*_sums(), tickers.alias("tickers"))
        finer = [(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("sector", "industry", "ticker")]
        count = F.lit(1.0) if level == "ticker" else F.hll_sketch_estimate("tickers").cast("double")
        part = rows.select(
            "year",
            F.lit(level).alias("level"),
            *finer,
            "n_rows",
            F.col("volume_sum").cast("decimal(38,0)").alias("volume_sum"),
            count.alias("n_tickers_approx"),
            F.kll_sketch_get_quantile_bigint("volumes", F.lit(0.5)).alias("median_volume_approx"),
        )
        result = part if result is None else result.unionByName(part)
    return result


def stored_activity(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals under ``root``."""
    return read_published(spark, root)
