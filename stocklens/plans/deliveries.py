"""Checks on delivered files: per-file quality and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.session import checkpoint_root
from stocklens.sources.price_lines import parse_price_lines

# Moduli below 2**31 keep per-file sums of hash residues far from bigint overflow.
_HASH_MODULI = (2147483647, 2147483629, 2147483587)


def price_file_quality(lines: DataFrame) -> DataFrame:
    """Per delivered price file: line counts by outcome and the valid date range.

    ``n_valid`` counts lines kept under required validation, ``n_strict``
    under strict validation; ``n_rejected = n_lines - n_header - n_valid``.
    One pass over the parsed lines, one aggregation by file.
    """
    parsed = parse_price_lines(lines, ("is_header", "reason", "strict_ok", "date"))
    valid = ~F.col("is_header") & F.col("reason").isNull()
    valid_date = F.when(valid, F.col("date"))
    agg = parsed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_header"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(F.col("strict_ok")).alias("n_strict"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )
    return agg.select(
        "file_name",
        "arrived_at",
        "n_lines",
        "n_header",
        "n_valid",
        "n_strict",
        (F.col("n_lines") - F.col("n_header") - F.col("n_valid")).alias("n_rejected"),
        "first_date",
        "last_date",
    )


def _content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and three additive hashes of its lines.

    A sum of per-line hashes ignores line order and counts repeated lines,
    so equal multisets of lines always get equal fingerprints.
    """
    hashes = [
        F.pmod(F.xxhash64(F.col("line")), F.lit(_HASH_MODULI[0])),
        F.pmod(F.hash(F.col("line")), F.lit(_HASH_MODULI[1])),
        F.pmod(F.xxhash64(F.lit("salt"), F.col("line")), F.lit(_HASH_MODULI[2])),
    ]
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(h).alias(f"_h{i}") for i, h in enumerate(hashes)],
    )


def resent_price_files(lines: DataFrame) -> DataFrame:
    """Files whose multiset of lines repeats an earlier delivered file.

    Files are grouped by a content fingerprint; the original of a group is
    the earliest arrival (ties by smaller name). Each candidate is then
    confirmed line by line against its original with an exact comparison of
    ``(line, count)`` pairs, so a hash collision can never report a file as
    resent. The candidate pairs (one row per repeated file) are checkpointed
    so the lines are fingerprinted once, and only the lines of files in a
    candidate pair are counted for the confirmation. Only per-file and
    per-line rows move; no file is gathered whole.
    """
    checkpoint_root(lines.sparkSession)
    prints = _content_fingerprints(lines)
    key = ["_n", "_h0", "_h1", "_h2"]
    originals = prints.groupBy(*key).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("_orig")
    )
    candidates = (
        prints.join(originals, key, "inner")
        .filter(F.col("file_name") != F.col("_orig.file_name"))
        .select(
            "file_name",
            F.col("_orig.file_name").alias("original_file"),
            "arrived_at",
            F.col("_orig.arrived_at").alias("original_arrived_at"),
        )
        .checkpoint()
    )
    involved = candidates.select("file_name").union(
        candidates.select(F.col("original_file").alias("file_name"))
    ).distinct()
    counts = (
        lines.join(involved, "file_name", "left_semi")
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    pairs = candidates.select("file_name", "original_file")
    mine = pairs.join(counts, "file_name")
    theirs = pairs.join(
        counts.withColumnRenamed("file_name", "original_file").withColumnRenamed("c", "c_orig"),
        "original_file",
    )
    compared = mine.join(theirs, ["file_name", "original_file", "line"], "full_outer")
    mismatched = compared.filter(
        ~F.coalesce(F.col("c") == F.col("c_orig"), F.lit(False))
    ).select("file_name").distinct()
    return candidates.join(mismatched, "file_name", "left_anti")
