"""Groups of rows to be compared with each other, split so that no task holds a large one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_pieces(rows: DataFrame, group: Sequence[str], row: str, limit: int) -> DataFrame:
    """Adds ``piece``, ``low`` and ``high``, with which every two rows of a group still meet.

    A group of more than ``limit`` rows is split into pieces by the hash of
    column ``row``, and each of its rows occurs once for each pair of pieces
    ``(low, high)`` that holds its own ``piece``. Rows of different pieces meet
    in one pair only, rows of one piece also where ``low`` equals ``high``. A
    smaller group is one piece.
    """
    size = F.count(F.lit(1))
    large = rows.groupBy(*group).agg(F.ceil(size / limit).cast("int").alias("pieces"), size.alias("rows")).filter(F.col("rows") > limit).drop("rows")
    pieces = F.coalesce("pieces", F.lit(1))
    return (
        rows.join(large, list(group), "left")
        .withColumn("piece", F.pmod(F.xxhash64(row), pieces).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .withColumns({"low": F.least("piece", "other"), "high": F.greatest("piece", "other")})
        .drop("pieces", "other")
    )
