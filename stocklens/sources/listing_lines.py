"""Parse delivered listing CSV lines into five text fields.

Fields are separated by commas. A field that starts with a double quote runs
to its closing quote and may contain commas; a doubled quote inside it is one
quote. After a closing quote must come a comma or the line end. A quote
inside an unquoted field is an ordinary character. Empty fields are empty
strings, never NULL.

The grammar is checked with one regular expression over the whole line and
the fields are then cut out with another, so parsing stays a projection of
JVM built-ins with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.parsing import (
    first_csv_field,
    is_well_formed_csv,
    split_quoted_csv,
    strip_line_ends,
)
from stocklens.operators.projection import parsed_once
from stocklens.sources.files import read_delivered_lines

FIELDS = ("ticker", "exchange", "name", "sector", "industry")


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (unquoted), ``is_header`` and ``reason`` to each line.

    ``reason`` is ``quote`` when a quoted field is unterminated or followed by
    something other than a comma, ``field_count`` when there are not exactly
    five fields, and NULL for kept lines and header lines.
    """
    text = strip_line_ends(F.col("line"))
    well_formed = is_well_formed_csv(text)
    parsed = lines.withColumn("_fields", F.when(well_formed, split_quoted_csv(text))).withColumn(
        "is_header", first_csv_field(text) == F.lit("ticker")
    )
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(~well_formed, F.lit("quote"))
        .when(F.size("_fields") != len(FIELDS), F.lit("field_count"))
    )
    return parsed_once(parsed.withColumn("reason", reason), ["_fields", "is_header", "reason"])


def read_listings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listing rows from lines that parse into exactly five fields."""
    parsed = parse_listing_lines(lines)
    kept = parsed.filter(~F.col("is_header") & F.col("reason").isNull())
    return kept.select(
        "file_name",
        "line_no",
        *[F.col("_fields")[i].alias(name) for i, name in enumerate(FIELDS)],
        *keep,
    )


def rejected_listing_lines(lines: DataFrame) -> DataFrame:
    """Every non-header listing line the reader rejects, with its reason."""
    parsed = parse_listing_lines(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing rows from the delivered listing CSV files under ``path``."""
    return read_listings(read_delivered_lines(spark, path))
