"""Column expressions that format results as report text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _plain_double(values: pd.Series) -> pd.Series:
    # numpy gives the shortest digits that read back to the same double, in
    # positional notation; Java's Double.toString may add a digit or switch
    # to exponent notation, so it cannot be used for round-trippable reports.
    out = [
        None if v is None or pd.isna(v) else np.format_float_positional(v, unique=True, trim="0")
        for v in values.astype(object)
    ]
    return pd.Series(out, dtype=object)


def plain_double(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, without an exponent.

    At least one digit follows the point (``12.0``); NULL stays NULL. The
    text reads back to the identical double.
    """
    return _plain_double(x)


def csv_field(s: Column) -> Column:
    """Quote a text field only when it holds a comma, a quote or outer blanks.

    Inner quotes are doubled inside a quoted field; NULL becomes an empty field.
    """
    needs_quotes = s.rlike(r'[,"]') | s.rlike(r"^\s|\s$")
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def csv_line(fields: Sequence[Column]) -> Column:
    """Join already formatted fields with commas; NULL fields become empty."""
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])


def join_names(names: Column, style: str = "dashes") -> Column:
    """Render a sorted name array as report text.

    ``dashes`` gives ``A--B``, ``braces`` gives ``{A, B}`` and ``commas``
    gives ``A,B``.
    """
    if style == "dashes":
        return F.array_join(names, "--")
    if style == "braces":
        return F.concat(F.lit("{"), F.array_join(names, ", "), F.lit("}"))
    if style == "commas":
        return F.array_join(names, ",")
    raise ValueError(f"unknown name style {style!r}")


def trend_label(years: Sequence[int], values: Sequence[Column]) -> Column:
    """Text such as ``2016: 25, 2017: 50, 2018: -12``."""
    parts = [F.concat(F.lit(f"{y}: "), v.cast("string")) for y, v in zip(years, values)]
    return F.concat_ws(", ", *parts)
