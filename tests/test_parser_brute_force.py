"""The price-line reader against a plain-Python parser of the same rules.

Every line here is made up by a seeded generator from valid and invalid
tokens, with byte-order marks, carriage returns and wrong field counts.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from stocklens.sources.price_lines import read_prices, rejected_price_lines
from tests.fixtures import LINE_SCHEMA

NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
INTEGER = re.compile(r"\s*[+-]?\d+\s*")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}")

TOKENS = ["1", "1.5", " 2 ", "\t3\t", "1e3", "-4.25", "+3", ".5", "5.", "0", "NaN", "Infinity", "abc", "", "-",
          "1d", "100.5", "1e999", "12345678901234567890", "2016-01-04", "2016-02-30", "04/01/2016", "2016-1-4"]
TICKERS = ["AB", "ab", "A.B", "", "ticker", " C ", "X1"]


def _number(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def _integer(s):
    if s is None or not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _date(s):
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _reference(line):
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    f = text.split(",")

    def get(i):
        return f[i] if i < len(f) else None

    header = f[0] == "ticker"
    values = {
        "ticker": get(0),
        "open": _number(get(1)),
        "close": _number(get(2)),
        "adj_close": _number(get(3)),
        "low": _number(get(4)),
        "high": _number(get(5)),
        "volume": _integer(get(6)),
        "date": _date(get(7)),
    }
    if header:
        reason = None
    elif len(f) != 8:
        reason = "field_count"
    elif values["close"] is None:
        reason = "close"
    elif values["volume"] is None:
        reason = "volume"
    elif values["date"] is None:
        reason = "date"
    else:
        reason = None
    strict = (
        len(f) == 8
        and not header
        and re.fullmatch(r"[A-Za-z0-9]+", f[0]) is not None
        and all(x != "" for x in f)
        and all(values[k] is not None for k in ("open", "close", "adj_close", "low", "high", "volume", "date"))
    )
    return header, reason, strict, values, text


def _lines(seed):
    rng = random.Random(seed)
    out = []
    for i in range(300):
        n = rng.choice([8, 8, 8, 8, 7, 9, 1])
        fields = [rng.choice(TICKERS)] + [rng.choice(TOKENS) for _ in range(n - 1)]
        line = ",".join(fields)
        if rng.random() < 0.1:
            line = "\ufeff" + line
        if rng.random() < 0.2:
            line += "\r"
        out.append(("f.csv", i + 1, line))
    return out


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


@pytest.mark.parametrize("seed", range(3))
def test_reader_matches_reference(spark, seed):
    rows = _lines(seed)
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    ref = {n: _reference(line) for _, n, line in rows}
    cols = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")

    required = {r.line_no: tuple(_norm(getattr(r, c)) for c in cols) for r in read_prices(lines, "required").collect()}
    assert required == {
        n: tuple(_norm(v[c]) for c in cols) for n, (h, reason, _, v, _) in ref.items() if not h and reason is None
    }
    strict = {r.line_no for r in read_prices(lines, "strict").collect()}
    assert strict == {n for n, (_, _, s, _, _) in ref.items() if s}
    reasons = {r.line_no: r.reason for r in rejected_price_lines(lines).collect()}
    assert reasons == {n: reason for n, (_, reason, _, _, _) in ref.items() if reason is not None}
    nullable = {r.line_no for r in read_prices(lines, "nullable").collect()}
    assert nullable == {n for n, (h, _, _, _, text) in ref.items() if not h and text != ""}
