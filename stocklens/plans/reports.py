"""Text reports in the layouts that downstream consumers read.

Each ``*_lines`` function turns a result into one text line per row; the
``write_*`` functions store those lines as text part files, replacing
earlier output. ``read_ticker_report`` parses a stored ranking back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens import schemas
from stocklens.functions.numeric import fixed_2
from stocklens.functions.parsing import (
    is_well_formed_csv,
    parse_date,
    parse_integer,
    parse_number,
    split_quoted_csv,
)
from stocklens.functions.text import csv_field, csv_line, join_names, plain_double, trend_label
from stocklens.operators.numbering import number_sorted_rows
from stocklens.sources.sinks import read_text, write_text

def ranking_order() -> tuple[F.Column, F.Column]:
    """Change descending with NULLs last, then ticker: the order of a ranking."""
    return F.col("change_pct").desc_nulls_last(), F.col("ticker").asc()


def ticker_report_lines(ranking: DataFrame) -> DataFrame:
    """Numbered CSV lines of a ticker ranking, in rank order.

    A line is ticker, change_pct, min_close, max_close, avg_volume; doubles
    are written as the shortest plain decimal that reads back to the same
    value, NULL as an empty field, and a field is quoted only when needed.
    """
    line = csv_line(
        [
            csv_field(F.col("ticker")),
            F.col("change_pct").cast("string"),
            plain_double(F.col("min_close")),
            plain_double(F.col("max_close")),
            plain_double(F.col("avg_volume")),
        ]
    )
    numbered = number_sorted_rows(ranking, ranking_order())
    return numbered.select("line_no", line.alias("line"))


def write_ticker_report(ranking: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the ranking report to ``path`` and return its numbered lines."""
    lines = ticker_report_lines(ranking)
    write_text(lines, path, single_file)
    return lines


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse stored comma-delimited result lines back into typed rows.

    ``schema`` is a DDL string of ``string``, ``bigint``, ``double`` and
    ``date`` columns. Quoted fields are unquoted and empty fields read as
    NULL; a line with the wrong number of fields or a value that does not
    parse as its column's type is dropped. Doubles read back bit for bit.
    """
    columns = [c.strip().split() for c in schema.split(",")]
    text = read_text(spark, path).select(F.col("line"))
    fields = F.when(is_well_formed_csv(F.col("line")), split_quoted_csv(F.col("line")))
    parsed = text.select(fields.alias("f")).filter(F.size("f") == len(columns))
    parsers = {"bigint": parse_integer, "double": parse_number, "date": parse_date}
    values, ok = [], F.lit(True)
    for i, (name, kind) in enumerate(columns):
        raw = F.get(F.col("f"), i)
        if kind == "string":
            values.append(raw.alias(name))
            continue
        value = parsers[kind](raw)
        empty = raw == F.lit("")
        ok = ok & (empty | value.isNotNull())
        values.append(F.when(empty, F.lit(None)).otherwise(value).cast(kind).alias(name))
    return parsed.filter(ok).select(*values)


def read_ticker_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse stored ranking lines back into typed rows (see ``read_result``)."""
    return read_result(spark, path, schemas.RANKING)


def ticker_keyed_lines(ranking: DataFrame) -> DataFrame:
    """Numbered ``ticker<TAB>change,min_close,max_close,avg_volume`` lines in rank order.

    Doubles use the same shortest plain decimals as the CSV ranking report;
    NULL is an empty field.
    """
    value = csv_line(
        [
            F.col("change_pct").cast("string"),
            plain_double(F.col("min_close")),
            plain_double(F.col("max_close")),
            plain_double(F.col("avg_volume")),
        ]
    )
    numbered = number_sorted_rows(ranking, ranking_order())
    return numbered.select("line_no", F.concat(F.col("ticker"), F.lit("\t"), value).alias("line"))


def sector_trend_keyed_lines(trend: DataFrame, group: str = "sector") -> DataFrame:
    """``group,year<TAB>volume,change,close`` lines with two-decimal means."""
    key = F.concat_ws(",", F.col(group), F.col("year").cast("string"))
    value = csv_line(
        [
            F.col("avg_annual_volume").cast("string"),
            fixed_2(F.col("avg_change_pct")),
            fixed_2(F.col("avg_close")),
        ]
    )
    return trend.select(F.concat(key, F.lit("\t"), value).alias("line"))


def _values(years: Sequence[int]) -> list[F.Column]:
    return [F.col(f"change_{y}").cast("string") for y in years]


def trend_groups_dashed_lines(groups: DataFrame, years: Sequence[int] = (2016, 2017, 2018)) -> DataFrame:
    """``A--B,x,y,z`` lines: names joined by two dashes, then the values."""
    line = F.concat_ws(",", join_names(F.col("companies"), "dashes"), *_values(years))
    return groups.select(line.alias("line"))


def trend_groups_keyed_lines(groups: DataFrame, years: Sequence[int] = (2016, 2017, 2018)) -> DataFrame:
    """``{A, B}<TAB>2016: x, 2017: y, 2018: z`` lines."""
    label = trend_label(years, [F.col(f"change_{y}") for y in years])
    line = F.concat(join_names(F.col("companies"), "braces"), F.lit("\t"), label)
    return groups.select(line.alias("line"))


def trend_groups_flat_lines(groups: DataFrame, years: Sequence[int] = (2016, 2017, 2018)) -> DataFrame:
    """``A,B,x,y,z`` lines of varying width, without quoting."""
    line = F.concat_ws(",", join_names(F.col("companies"), "commas"), *_values(years))
    return groups.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write report lines to ``path`` and return the lines as stored."""
    write_text(lines, path, single_file)
    return read_text(lines.sparkSession, path)
