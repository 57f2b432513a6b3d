"""Column-level building blocks: arithmetic, parsing and report text."""

from stocklens.functions.numeric import (
    fixed_2,
    is_finite,
    pct_change,
    round_half_up,
    whole_pct,
)
from stocklens.functions.parsing import (
    is_alphanumeric,
    parse_date,
    parse_integer,
    parse_number,
    strip_line_ends,
)
from stocklens.functions.text import csv_field, csv_line, join_names, plain_double, trend_label

__all__ = [
    "csv_field",
    "csv_line",
    "fixed_2",
    "is_alphanumeric",
    "is_finite",
    "join_names",
    "parse_date",
    "parse_integer",
    "parse_number",
    "pct_change",
    "plain_double",
    "round_half_up",
    "strip_line_ends",
    "trend_label",
    "whole_pct",
]
