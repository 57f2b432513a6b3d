"""Results that are replaced while others read them.

Every version is written to a folder of its own and announced by a small file
once it is complete. Readers take the latest announced version, so they never
see a missing or half-written one. Older versions stay until they are removed
by whoever runs the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The number of the latest complete version under ``root``, if there is one."""
    try:
        return spark.read.schema("version long").parquet(f"{root}/complete").agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def publish(df: DataFrame, root: str, version: int) -> None:
    """Writes ``df`` as the given version and makes it the one that readers see.

    Doing so again with a version that is already complete changes nothing,
    so a step that is repeated after a stop has no further effect.
    """
    spark = df.sparkSession
    latest = latest_version(spark, root)
    if latest is not None and version <= latest:
        return
    df.write.mode("overwrite").parquet(f"{root}/version-{version}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")).coalesce(1).write.mode("append").parquet(f"{root}/complete")


def read_published(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The given version, by default the latest."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root}/version-{version}")
