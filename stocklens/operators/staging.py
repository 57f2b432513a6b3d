"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stocklens.session import checkpoint_root

#: Whether Spark removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the shared checkpoint folder; nothing is created."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """The same rows, stored once as Parquet in the shared checkpoint folder.

    Later uses read only the columns they need, and a lost executor costs no
    recomputation of what lies before. With ``free_shuffles``, the shuffle
    files of the job go as soon as the rows are stored, rather than when the
    driver next collects its garbage.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
