"""The quoted listing reader against a plain-Python parser of the same rules.

Every line here is made up by a seeded generator from pieces that exercise
quoting: commas inside quotes, doubled quotes, bare quotes inside unquoted
fields, unterminated quotes and text after a closing quote.
"""

from __future__ import annotations

import random

import pytest

from stocklens.sources.listing_lines import read_listings, rejected_listing_lines
from tests.fixtures import LINE_SCHEMA

PIECES = ["A", "NYSE", "Beta, Ltd", 'Say "Hi"', "", " padded ", 'x"y', "N/A", "ticker"]


def _strip(line):
    text = line[1:] if line.startswith("\ufeff") else line
    return text[:-1] if text.endswith("\r") else text


def _first_field(text):
    """The first field on its own, even when the rest of the line is malformed."""
    if not text.startswith('"'):
        return text.split(",", 1)[0]
    j, value = 1, []
    while j < len(text):
        if text[j] == '"':
            if j + 1 < len(text) and text[j + 1] == '"':
                value.append('"')
                j += 2
                continue
            return "".join(value)
        value.append(text[j])
        j += 1
    return None


def _reference(text):
    """Fields of a stripped line, or 'quote' when a quoted field is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return "quote"
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(text[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i < n and text[i] != ",":
                return "quote"
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def _render(piece, rng):
    style = rng.random()
    if style < 0.5 and "," not in piece and not piece.startswith('"'):
        return piece
    if style < 0.9:
        return '"' + piece.replace('"', '""') + '"'
    if style < 0.95:
        return '"' + piece
    return '"' + piece + '"junk'


def _lines(seed):
    rng = random.Random(seed)
    out = []
    for i in range(300):
        n = rng.choice([5, 5, 5, 4, 6])
        line = ",".join(_render(rng.choice(PIECES), rng) for _ in range(n))
        if rng.random() < 0.1:
            line = "\ufeff" + line
        if rng.random() < 0.2:
            line += "\r"
        out.append(("l.csv", i + 1, line))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_listing_reader_matches_reference(spark, seed):
    rows = _lines(seed)
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    kept = {r.line_no: tuple(r)[2:] for r in read_listings(lines).collect()}
    rejected = {r.line_no: r.reason for r in rejected_listing_lines(lines).collect()}
    for _, n, line in rows:
        text = _strip(line)
        parsed = _reference(text)
        if _first_field(text) == "ticker":
            assert n not in kept and n not in rejected, line
        elif parsed == "quote":
            assert rejected.get(n) == "quote", line
        elif len(parsed) == 5:
            assert kept.get(n) == tuple(parsed), line
        else:
            assert rejected.get(n) == "field_count", line
