"""Parse delivered price CSV lines by position into typed quotes.

Input is a DataFrame of raw lines with ``file_name``, ``line_no`` and
``line`` (other columns pass through). Each line is split on every comma,
there is no quoting, and the eight fields are taken by position:
``ticker,open,close,adj_close,low,high,volume,date``. Parsing is a
set of projections of built-in functions, so it runs in the scan stage with
no shuffle and no Python.

Validation modes:

* ``required`` keeps lines with 8 fields whose close, volume and date are
  valid; other prices become NULL when unparsable.
* ``strict`` keeps only lines where every field is present and valid and the
  ticker is ASCII letters and digits.
* ``nullable`` keeps every non-empty data line, unparsable values as NULL.
* ``fail`` behaves as ``required`` but stops the job at the first invalid
  line instead of dropping it.

Header lines (first field ``ticker``) are neither kept nor rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.parsing import (
    finite_or_null,
    is_alphanumeric,
    number_text_value,
    parse_date,
    parse_integer,
    strip_line_ends,
)
from stocklens.operators.projection import parsed_once
from stocklens.sources.files import read_delivered_lines

FIELDS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")
PRICE_FIELDS = ("open", "close", "adj_close", "low", "high")
QUOTE_COLUMNS = ("file_name", "line_no", *FIELDS)
VALIDATIONS = ("required", "strict", "nullable", "fail")


def parse_price_lines(lines: DataFrame, outputs: tuple[str, ...] | None = None) -> DataFrame:
    """Add raw fields, typed values and checks to each line.

    Adds ``_text`` (line without BOM and final CR), ``is_header``,
    the typed columns of ``FIELDS``, ``reason`` (first failed check of the
    required mode, NULL if the line is kept or a header) and ``strict_ok``.
    The work is laid out as successive projections that refer to earlier
    results by name, so each field is split, matched and cast exactly once
    and the generated code stays compact; the results leave through
    ``parsed_once`` so later filters do not repeat the parse. ``outputs``
    names the parsed columns the caller needs (all by default); checks that
    no output depends on are never computed.
    """
    staged = lines.withColumn("_text", strip_line_ends(F.col("line")))
    staged = staged.withColumn("_fields", F.split("_text", ",", -1))
    staged = staged.select(
        "*",
        F.size("_fields").alias("_n"),
        *[F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(f"_raw_{name}") for i, name in enumerate(FIELDS)],
    )
    staged = staged.select(
        "*",
        *[number_text_value(F.col(f"_raw_{name}")).alias(f"_num_{name}") for name in PRICE_FIELDS],
        parse_integer(F.col("_raw_volume")).alias("volume"),
        parse_date(F.col("_raw_date")).alias("date"),
        F.coalesce(F.col("_raw_ticker") == F.lit("ticker"), F.lit(False)).alias("is_header"),
        F.col("_raw_ticker").alias("ticker"),
    )
    staged = staged.select(
        "*", *[finite_or_null(F.col(f"_num_{name}")).alias(name) for name in PRICE_FIELDS]
    )
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(F.col("_n") != 8, F.lit("field_count"))
        .when(F.col("close").isNull(), F.lit("close"))
        .when(F.col("volume").isNull(), F.lit("volume"))
        .when(F.col("date").isNull(), F.lit("date"))
    )
    strict_ok = (F.col("_n") == 8) & ~F.col("is_header") & is_alphanumeric(F.col("_raw_ticker"))
    for name in FIELDS:
        strict_ok = strict_ok & (F.coalesce(F.length(F.col(f"_raw_{name}")), F.lit(0)) > 0)
    for name in (*PRICE_FIELDS, "volume", "date"):
        strict_ok = strict_ok & F.col(name).isNotNull()
    internal = [f"_raw_{n}" for n in FIELDS] + [f"_num_{n}" for n in PRICE_FIELDS] + ["_fields", "_n"]
    checked = staged.select("*", reason.alias("reason"), strict_ok.alias("strict_ok")).drop(*internal)
    wanted = outputs or (*FIELDS, "is_header", "reason", "strict_ok", "_text")
    return parsed_once(checked, list(wanted))


def read_prices(lines: DataFrame, validation: str = "required", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed quotes from raw price lines under one validation mode.

    Columns: ``file_name``, ``line_no``, the eight fields, then ``keep``
    (extra input columns such as ``arrived_at``).
    """
    if validation not in VALIDATIONS:
        raise ValueError(f"validation must be one of {VALIDATIONS}")
    needs = {
        "required": ("is_header", "reason"),
        "strict": ("strict_ok",),
        "nullable": ("is_header", "_text"),
        "fail": ("is_header", "reason"),
    }[validation]
    parsed = parse_price_lines(lines, (*FIELDS, *needs))
    out = [*QUOTE_COLUMNS, *keep]
    if validation == "required":
        return parsed.filter(~F.col("is_header") & F.col("reason").isNull()).select(*out)
    if validation == "strict":
        return parsed.filter(F.col("strict_ok")).select(*out)
    if validation == "nullable":
        data = parsed.filter(~F.col("is_header") & (F.length("_text") > 0))
        ticker = F.when(F.length("ticker") > 0, F.col("ticker"))
        return data.withColumn("ticker", ticker).select(*out)
    checked = parsed.filter(~F.col("is_header")).withColumn(
        "_ok",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("invalid price line "),
                    F.col("file_name"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" ("),
                    F.col("reason"),
                    F.lit(")"),
                )
            ),
        ).otherwise(F.lit(True)),
    )
    return checked.filter(F.col("_ok")).select(*out)


def rejected_price_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line that required validation rejects, with its reason.

    Together with ``read_prices(lines, "required")`` it covers every
    non-header line exactly once.
    """
    parsed = parse_price_lines(lines, ("reason",))
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_price_files(spark: SparkSession, path: str, validation: str = "required") -> DataFrame:
    """Typed quotes from the delivered price CSV files under ``path``.

    Files are read as splittable text (line numbers are not needed for the
    quotes themselves) and parsed by position under ``validation``.
    """
    return read_prices(read_delivered_lines(spark, path, numbered=False), validation)
