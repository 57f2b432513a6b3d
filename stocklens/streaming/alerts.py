"""Alerts for tickers that stop quoting, kept up to date while the price feed streams in.

The stored table has a row for every ticker's latest sign of life and for each
earlier one that was followed by a silence. Each batch continues from the last
complete version, so its cost follows the batch and the number of tickers,
not the length of the feed. Time passes with the rows of all tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocklens.operators.staging import stage
from stocklens.sources.published import latest_version, publish, read_published
from stocklens.streaming.jobs import with_trigger

SILENT_DAYS = 30
DAY_MICROS = 86_400_000_000


def _signs(rows: DataFrame) -> DataFrame:
    """First and last recording of each ticker and day.

    A silence is longer than a day, so none lies within one; and a ticker
    recorded very often has no more rows than others.
    """
    return rows.groupBy("ticker", F.floor(F.unix_micros("recorded_at") / DAY_MICROS).alias("day")).agg(
        F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"), F.max("date").alias("last_date")
    ).drop("day")


def merge_signs(known: DataFrame | None, batch: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The table of signs of life after a further batch of price rows.

    Columns: ``ticker``, ``seen``, ``last_date`` (the latest trading date
    recorded until then), ``resumed_at`` (NULL for a ticker's latest sign) and
    ``silent``: more than ``silent_days`` passed before the next sign, or
    until the latest row of any ticker. That row is known only after all signs
    have been found, so these few rows are stored before they are compared.
    """
    signs = _signs(batch)
    if known is not None:
        latest = known.filter("resumed_at IS NULL")
        signs = signs.unionByName(latest.select("ticker", F.col("seen").alias("first"), F.col("seen").alias("last"), "last_date"))
    order = Window.partitionBy("ticker").orderBy("last", "first")
    far = lambda a, b: F.unix_micros(b) - F.unix_micros(a) > silent_days * DAY_MICROS
    following = signs.select(
        "ticker",
        F.col("last").alias("seen"),
        F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("last_date"),
        F.lead("first").over(order).alias("resumed_at"),
    )
    kept = following.filter(F.col("resumed_at").isNull() | far(F.col("seen"), F.col("resumed_at")))
    if known is not None:
        kept = kept.unionByName(known.filter("resumed_at IS NOT NULL").drop("silent"))
    kept = stage(kept, "signs-of-life")
    now = kept.agg(F.max("seen").alias("now"))
    return kept.join(F.broadcast(now)).withColumn("silent", far(F.col("seen"), F.coalesce("resumed_at", "now"))).drop("now")


def start_silence_alerts(rows: DataFrame, root: str, checkpoint_dir: str, silent_days: int = SILENT_DAYS, **trigger) -> StreamingQuery:
    """Keeps the alerts under ``root`` current while price rows arrive in order of recording.

    The checkpoint and ``root`` belong together: batches are numbered by the
    checkpoint, and one that is repeated after a stop changes nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_version(spark, root)
        known = None if latest is None else read_published(spark, root, latest)
        if latest is None or batch_id > latest:
            publish(merge_signs(known, batch, silent_days), root, batch_id)

    return with_trigger(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), **trigger).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``ticker``, ``silent_since``, ``last_date`` and ``resumed_at`` (NULL while the ticker is silent) of every alert."""
    alerts = read_published(spark, root).filter("silent")
    return alerts.select("ticker", F.col("seen").alias("silent_since"), "last_date", "resumed_at")
