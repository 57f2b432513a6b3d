"""Read delivered CSV files from storage as raw lines.

The result has the shape of the ``price_lines`` and ``listing_lines`` tables
(``file_name``, ``line_no``, ``line``, ``arrived_at``), so every parser and
job accepts lines from either source. The arrival time is the file's
modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Files up to this size are read as one value each; larger ones in blocks.
WHOLE_FILE_BYTES = 64 << 20


def relative_name(path: F.Column, root: str | None) -> F.Column:
    """``path`` made relative to the folder ``root`` (any URI scheme ignored)."""
    if not root:
        return path
    tail = root.split("://", 1)[-1].split(":", 1)[-1].rstrip("/") + "/"
    pos = F.locate(tail, path)
    return F.when(pos > 0, F.substr(path, pos + F.lit(len(tail)))).otherwise(path)


def file_path() -> F.Column:
    """The path of a row's file as it is named in storage, without percent-encoding."""
    # A plus is itself in a path, but a blank to the decoder.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def lines_of_whole_files(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Split whole-file text rows (``value`` plus file metadata) into numbered lines.

    Works on batch and streaming DataFrames alike. A final line break does
    not start another line; every other empty piece is an (empty) line.
    """
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
    return raw.select(
        relative_name(file_path(), root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(lines).alias("pos", "line"),
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
        "arrived_at",
    )


def numbered_lines_of_blocks(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Number the lines of splittable text, whose files are read by several tasks each.

    A first pass counts the lines of every block of a file. A line's number is
    the count of all blocks before its own, plus its place in the block: a
    task reads a block from beginning to end, so its running ids are in line
    order. The count table has a row per block, thousands of times fewer than
    lines. Should the two passes not cut files alike, the job stops.
    """
    lines = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
        relative_name(file_path(), root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    blocks = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first_id"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("block")) - F.col("lines")
    starts = blocks.select("path", "block", "first_id", "lines", before.alias("before"))
    place = F.col("id") - F.col("first_id")
    number = F.when(place.between(0, F.col("lines") - 1), F.col("before") + place + 1)
    changed = F.raise_error(F.concat(F.lit("blocks changed while reading "), F.col("path")))
    return lines.join(starts, ["path", "block"], "left").select(
        "file_name", F.coalesce(number, changed.cast("bigint")).alias("line_no"), "line", "arrived_at"
    )


def read_delivered_lines(
    spark: SparkSession, path: str, numbered: bool = True, relative: bool = False, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Raw lines of every file under ``path`` (searched recursively).

    With ``numbered`` lines have their exact 1-based numbers. Files of up to
    ``whole_file_bytes`` are then read as one value each and split into
    lines; larger ones are read in blocks by several tasks, in two passes.
    Without it all files are read as splittable text, once, and ``line_no``
    is NULL. Splittable text leaves out a byte-order mark at a file's start.
    With ``relative`` file names are given relative to ``path``.
    """
    root = path if relative else None
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = reader.text(path, lineSep="\n")
    if numbered:
        # The size is known from the listing, so each side opens only its own files.
        small = reader.text(path, wholetext=True).filter(F.col("_metadata.file_size") <= whole_file_bytes)
        large = raw.filter(F.col("_metadata.file_size") > whole_file_bytes)
        return lines_of_whole_files(small, root).unionByName(numbered_lines_of_blocks(large, root))
    return raw.select(
        relative_name(file_path(), root).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
