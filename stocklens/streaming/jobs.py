"""Structured Streaming jobs over delivered files.

Delivered files land in a folder; the file source picks up new files in
order of their modification (arrival) time, optionally a bounded number per
micro-batch. Every job keeps its progress in a checkpoint folder, so after a
stop it resumes at the first unprocessed file: no line is lost or counted
twice.

Three shapes are used:

* **Append** (``start_price_ingest``, ``start_monthly_volume``): rows go to
  file sinks, whose commit log makes each batch visible exactly once.
* **Maintained result** (``start_maintained_result``): the one step over
  daily rows is a streaming aggregation whose state lives in the state
  store (RocksDB in sessions from ``session.build_session``); each batch
  finishes the analysis from that state with ordinary batch operators and
  publishes the result as a new version, so readers always see a whole one.
* **Upsert** (``start_current_quotes``): see ``streaming.upsert``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocklens import schemas
from stocklens.sources.files import lines_of_whole_files
from stocklens.sources.price_lines import read_prices, rejected_price_lines
from stocklens.sources.published import latest_version, publish


def delivered_line_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of raw lines (``file_name``, ``line_no``, ``line``, ``arrived_at``).

    Each new file under ``landing_dir`` is read whole and split into numbered
    lines; ``file_name`` is relative to ``landing_dir`` and ``arrived_at`` is
    the file's modification time.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return lines_of_whole_files(reader.load(landing_dir), landing_dir)


def line_table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw lines from Parquet files of the columns in ``schemas.LINES``, as a collector appends them."""
    reader = spark.readStream.schema(schemas.LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, available_now: bool = False, interval: str | None = None) -> DataStreamWriter:
    """A stream writer that handles what is there and stops, or starts a batch every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_price_ingest(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append validated typed rows to ``table_path`` and rejected lines to
    ``quarantine_path``, each as a Parquet file sink with its own checkpoint.

    Rows carry the file's ``arrived_at``; repeats and resent files stay, as
    in the batch reader. Read the outputs with ``spark.read.parquet``: the
    sink's commit log hides files of batches that did not commit.
    """
    valid = read_prices(lines, "required", keep=("arrived_at",))
    rejected = rejected_price_lines(lines)
    rows = with_trigger(
        valid.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", f"{checkpoint_dir}/rows"),
        available_now,
        interval,
    ).start()
    quarantine = with_trigger(
        rejected.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        available_now,
        interval,
    ).start()
    return rows, quarantine


def start_maintained_result(
    state: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    result_path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``finish(state)`` stored at ``result_path``, refreshed every batch.

    Read it with ``sources.published.read_published``.

    ``state`` is a streaming aggregation; in complete mode each batch sees
    all of its groups, and ``finish`` turns them into the final result with
    batch operators (joins with static tables, further aggregation,
    ordering) before it is published.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        latest = latest_version(batch.sparkSession, result_path)
        publish(finish(batch), result_path, 0 if latest is None else latest + 1)

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, available_now, interval).start()


def start_monthly_volume(
    lines: DataFrame,
    result_path: str,
    checkpoint_dir: str,
    delay: str = "32 days",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Monthly traded volume per ticker, each month emitted once it is closed.

    The event time is the last day of a quote's month. The watermark trails
    the latest such day by ``delay``; with the default, a month of any length
    closes once quotes of the second month after it arrive. Its totals are appended to ``result_path`` and its state is dropped,
    and rows of files that arrive later for that month are discarded.
    Columns: ``ticker``, ``month`` (first day), ``volume``, ``n_rows``.
    """
    quotes = read_prices(lines, "required")
    monthly = (
        quotes.withColumn("month_end", F.to_timestamp(F.last_day("date")))
        .withWatermark("month_end", delay)
        .groupBy("ticker", "month_end")
        .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_rows"))
        .select("ticker", F.to_date(F.trunc("month_end", "month")).alias("month"), "volume", "n_rows")
    )
    writer = (
        monthly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", result_path)
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, available_now, interval).start()
