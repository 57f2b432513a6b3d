"""Number the rows of a sorted DataFrame 1, 2, 3, ... without one task.

A window over the whole table would pull every row into one partition. Here
the table is range-partitioned and sorted by Spark, pinned with a reliable
checkpoint in the shared checkpoint folder (so partition contents cannot
change between the two passes below, even if an executor is lost), and each
row's number is its partition's starting offset plus its position inside the
partition. Only one count per partition goes through a small window and a
broadcast, whose size is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.session import checkpoint_root


def number_sorted_rows(df: DataFrame, order: Sequence[Column], col: str = "line_no") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based bigint ``col`` in that order."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        col, (F.col("_off") + position + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_mid", "_off").orderBy(col)
