"""Text-to-value parsers for delivered CSV fields.

Spark's casts accept more than a delivered file may contain (``NaN``,
``Infinity``, Java suffixes such as ``1d``), so every parser first checks the
text against an explicit pattern and only then casts. Each returns NULL for
text that is not a valid value, which lets callers either drop, keep or
quarantine the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.numeric import is_finite

# A decimal or scientific number with an optional sign, blanks around it allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# A whole number with an optional sign, blanks around it allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
# A date written yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A ticker made only of ASCII letters and digits. Patterns end in \z, not $,
# because Java's $ also matches before a final carriage return.
ALPHANUMERIC_PATTERN = r"^[A-Za-z0-9]+\z"


def number_text_value(s: Column) -> Column:
    """The double written in ``s`` when it matches the number pattern, else NULL.

    A very large exponent can still give an infinity; ``finite_or_null``
    removes it. Split in two so that a plan can compute the cast once and
    then refer to it.
    """
    # The cast trims the blanks the pattern allows around the number.
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def finite_or_null(v: Column) -> Column:
    """``v`` when it is a finite number, else NULL."""
    return F.when(is_finite(v), v)


def parse_number(s: Column) -> Column:
    """A finite double, or NULL when ``s`` is not a number or overflows."""
    return finite_or_null(number_text_value(s))


def parse_integer(s: Column) -> Column:
    """A bigint, or NULL when ``s`` is not a whole number that fits."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_date(s: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, or NULL."""
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def is_alphanumeric(s: Column) -> Column:
    """True when ``s`` consists only of ASCII letters and digits."""
    return F.coalesce(s.rlike(ALPHANUMERIC_PATTERN), F.lit(False))


def strip_line_ends(line: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF) and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(
        no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


# One quoted-CSV field: quoted (inner quotes doubled), unquoted, or empty.
# Repeats are possessive, so Java's regex engine never returns into them and
# needs no stack for lines with very many commas or doubled quotes.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
# A whole line made only of well-formed quoted-CSV fields.
CSV_LINE = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+\z"


def unquote_csv_field(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def is_well_formed_csv(text: Column) -> Column:
    """True when every quoted field is closed and followed by a comma or the end."""
    return text.rlike(CSV_LINE)


def split_quoted_csv(text: Column) -> Column:
    """The unquoted fields of a well-formed quoted-CSV line, as an array.

    Each field is matched together with the comma before it (a comma is put
    in front of the line), so no match is empty and a quoted field's inner
    commas never split it. Check ``is_well_formed_csv`` first: on a line
    that is not well formed the split is not meaningful.
    """
    pieces = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(rf",({CSV_FIELD})"), 1)
    return F.transform(pieces, unquote_csv_field)


def first_csv_field(text: Column) -> Column:
    """The first field of a quoted-CSV line, unquoted, even if the line is malformed.

    An unterminated quoted field ends at its last doubled quote, if it has one.
    """
    return unquote_csv_field(F.regexp_extract(text, r'^("[^"]*+(?:""[^"]*+)*+"|"[\s\S]*"(?=")|[^,]*+)', 1))
