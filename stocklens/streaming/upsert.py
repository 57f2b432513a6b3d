"""Upsert a stream of typed quotes into a current-version table.

The target holds one row per ticker and date (the current version and how
many versions were seen), stored as Parquet partitioned by month. Each
micro-batch:

1. reads only the target months the batch touches (partition pruning) and
   copies them to a staging folder named after the batch id,
2. merges the copy with the batch by the associative version rule,
3. replaces just those months of the target (dynamic partition overwrite).

Step 1 is skipped when the copy of that batch id is already complete, so a
batch replayed after a failure in step 3 starts from the months as they were
before it and never merges its rows twice. Step 3 is followed by a note that
the batch is done, after which a replay does nothing. Copies are kept for
inspection and can be removed by the operator once the target has moved on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from stocklens import schemas
from stocklens.operators.versions import current_versions, merge_versions



def typed_price_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of typed price rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schemas.PRICES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _complete(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _by_month(df: DataFrame) -> DataFrame:
    # Each month goes to one task, so a partitioned write makes about one file
    # per month instead of one per task for every month. Adaptive execution
    # splits a busy month across tasks and joins small ones.
    return df.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")


def _replace_months(df: DataFrame, target_path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(target_path)
    )


def upsert_batch(
    batch: DataFrame, batch_id: int, target_path: str, staging_root: str | None
) -> None:
    """Merge one batch of raw rows into the target table (see module notes).

    ``staging_root`` may be None only for a one-off load into a target that
    does not exist yet: nothing can then be merged twice, so the current
    versions are written straight into the target.
    """
    spark = batch.sparkSession
    if staging_root is None:
        if _existing(spark, target_path) is not None:
            raise ValueError("an existing target needs a staging folder for safe replays")
        _replace_months(_by_month(current_versions(batch)), target_path)
        return
    before, done = f"{staging_root}/before={batch_id}", f"{staging_root}/done={batch_id}"
    if _complete(spark, done):
        return
    if not _complete(spark, before):
        current = _existing(spark, target_path)
        if current is None:
            touched = current_versions(batch).limit(0)
        else:
            # Few values, bounded by the calendar: as literals they prune the target's partitions.
            months = [row.month for row in batch.select(F.trunc("date", "month").alias("month")).distinct().collect()]
            touched = current.filter(F.col("month").isin(months)).drop("month")
        touched.write.mode("overwrite").parquet(before)
    _replace_months(_by_month(merge_versions(spark.read.parquet(before), batch)), target_path)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(done)


def start_current_quotes(
    rows: DataFrame,
    target_path: str,
    staging_root: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``target_path`` equal to the current versions of all rows streamed so far."""
    writer = rows.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, target_path, staging_root)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_current_quotes(spark: SparkSession, target_path: str) -> DataFrame:
    """The target table without its partition column."""
    return spark.read.parquet(target_path).drop("month")
