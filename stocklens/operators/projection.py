"""Projection helpers that shape how Catalyst plans a chain of parsed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parsed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hand ``columns`` on as the output of a one-row generator.

    Catalyst pushes filters down through projections by substituting each
    column's defining expression, so a filter on a parsed value would repeat
    the whole parse (split, regex, cast) in the scan's filter, once per
    reference. Filters on a generator's output are never pushed below it,
    so routing the parsed values through ``inline(array(struct(...)))``
    keeps every value computed exactly once, however many later filters
    (validity, date range, finiteness) refer to it.
    """
    others = [c for c in df.columns if c not in set(columns)]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
