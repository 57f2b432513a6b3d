"""Validation modes of the price-line reader and the quoted listing reader.

Every line here is made up for the test, including the deliberately broken
ones.
"""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from stocklens.sources.listing_lines import read_listings, rejected_listing_lines
from stocklens.sources.price_lines import read_prices, rejected_price_lines
from tests.fixtures import LINE_SCHEMA

DIRTY = [
    # line, kept strict, kept required, quarantine reason under required
    ("OK,1,2,2,1,2,100,2016-01-04", True, True, None),
    ("ticker,open,close,adj_close,low,high,volume,date", False, False, None),
    ("BRK.B,1,2,2,1,2,100,2016-01-04", False, True, None),
    ("X1,abc,2,2,1,2,100,2016-01-04", False, True, None),
    ("X2,,2,2,1,2,100,2016-01-04", False, True, None),
    ("X3,1,abc,2,1,2,100,2016-01-04", False, False, "close"),
    ("X4,1,2,2,1,2,100", False, False, "field_count"),
    ("X5,1,2,2,1,2,100,2016-01-04,9", False, False, "field_count"),
    ("X6,1,2,2,1,2,100,04/01/2016", False, False, "date"),
    ("X7,1,2,2,1,2,100,2016-02-30", False, False, "date"),
    ("X8,1,2,2,1,2,100.5,2016-01-04", False, False, "volume"),
    ("X9,1,NaN,2,1,2,100,2016-01-04", False, False, "close"),
    ("X10,1,2,2,1,2,100,2016-01-04,", False, False, "field_count"),
    ("X11,1,Infinity,2,1,2,100,2016-01-04", False, False, "close"),
    ("X12,1,1e999,2,1,2,100,2016-01-04", False, False, "close"),
    ("X13,1, 2.5e1 ,2,1,2, 100 ,2016-01-04", True, True, None),
    ("X14,1,2d,2,1,2,100,2016-01-04", False, False, "close"),
    ("X15,1,-,2,1,2,100,2016-01-04", False, False, "close"),
    ("", False, False, "field_count"),
    ("ok,1,2,2,1,2,100,2016-01-04", True, True, None),
    ("X16,1,2,2,1,2,100,2016-1-4", False, False, "date"),
    ("X17,1,\t2.5\t,2,1,2,\t100 ,2016-01-04", True, True, None),
    ("X18\r,1,2,2,1,2,100,2016-01-04", False, True, None),
    ("X19,1,2,2,1,2,100,2016-01-04\r\r", False, False, "date"),
]


@pytest.fixture
def dirty_lines(spark):
    rows = [("f.csv", i + 1, line) for i, (line, *_rest) in enumerate(DIRTY)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _kept(df):
    return {r.line_no for r in df.collect()}


def test_strict_and_required_keep_the_right_lines(dirty_lines):
    strict = {i + 1 for i, (_, s, _r, _q) in enumerate(DIRTY) if s}
    required = {i + 1 for i, (_, _s, r, _q) in enumerate(DIRTY) if r}
    assert _kept(read_prices(dirty_lines, "strict")) == strict
    assert _kept(read_prices(dirty_lines, "required")) == required


def test_quarantine_reasons_cover_every_rejected_line_once(dirty_lines):
    reasons = {r.line_no: r.reason for r in rejected_price_lines(dirty_lines).collect()}
    expected = {i + 1: q for i, (_, _s, _r, q) in enumerate(DIRTY) if q}
    assert reasons == expected
    kept = _kept(read_prices(dirty_lines, "required"))
    header = {2}
    assert kept.isdisjoint(reasons) and kept | set(reasons) | header == set(range(1, len(DIRTY) + 1))


def test_required_keeps_unparsable_optional_prices_as_null(dirty_lines):
    row = read_prices(dirty_lines, "required").filter("line_no = 4").first()
    assert row.ticker == "X1" and row.open is None and row.close == 2.0


def test_blanks_around_numbers_are_ignored(dirty_lines):
    row = read_prices(dirty_lines, "strict").filter("line_no = 16").first()
    assert row.close == 25.0 and row.volume == 100
    row = read_prices(dirty_lines, "strict").filter("line_no = 22").first()
    assert row.close == 2.5 and row.volume == 100


def test_nullable_keeps_every_data_line(dirty_lines):
    rows = {r.line_no: r for r in read_prices(dirty_lines, "nullable").collect()}
    assert set(rows) == set(range(1, len(DIRTY) + 1)) - {2, 19}
    assert rows[7].date is None and rows[7].volume == 100
    assert rows[10].date is None and rows[12].close is None


def test_fail_fast_stops_on_a_bad_line(dirty_lines):
    with pytest.raises(SparkRuntimeException, match="invalid price line"):
        read_prices(dirty_lines, "fail").collect()


def test_fail_fast_passes_clean_input(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "ticker,open,close,adj_close,low,high,volume,date"), ("f.csv", 2, "OK,1,2,2,1,2,100,2016-01-04")],
        LINE_SCHEMA,
    )
    assert [r.ticker for r in read_prices(lines, "fail").collect()] == ["OK"]


def test_byte_order_mark_and_carriage_return(spark):
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "\ufeffticker,open,close,adj_close,low,high,volume,date\r"),
            ("f.csv", 2, "OK,1,2,2,1,2,100,2016-01-04\r"),
        ],
        LINE_SCHEMA,
    )
    assert rejected_price_lines(lines).count() == 0
    assert [(r.ticker, r.date.isoformat()) for r in read_prices(lines).collect()] == [("OK", "2016-01-04")]


LISTING_LINES = [
    # line, expected fields or the quarantine reason
    ("ticker,exchange,name,sector,industry", "header"),
    ('AAA,NYSE,"Alpha, Inc",TECH,"CHIPS, BOARDS"', ("AAA", "NYSE", "Alpha, Inc", "TECH", "CHIPS, BOARDS")),
    ('"BBB","NASDAQ","Say ""Hi"" Co","FIN",""', ("BBB", "NASDAQ", 'Say "Hi" Co', "FIN", "")),
    ("CCC,NYSE,Gamma Co,FIN,", ("CCC", "NYSE", "Gamma Co", "FIN", "")),
    ('DDD,NYSE,Dee"s Co,FIN,BANKS', ("DDD", "NYSE", 'Dee"s Co', "FIN", "BANKS")),
    ("EEE,NYSE,Eps, Ltd,FIN,BANKS", "field_count"),
    ("FFF,NYSE,Foo Co,FIN", "field_count"),
    ('GGG,NYSE,"Unclosed Co,FIN,BANKS', "quote"),
    ('HHH,NYSE,"Closed" Co,FIN,BANKS', "quote"),
    ("  III ,NYSE, Spaced Co ,FIN,BANKS", ("  III ", "NYSE", " Spaced Co ", "FIN", "BANKS")),
    ("", "field_count"),
]


def test_listing_reader(spark):
    lines = spark.createDataFrame(
        [("l.csv", i + 1, line) for i, (line, _) in enumerate(LISTING_LINES)], LINE_SCHEMA
    )
    kept = {r.line_no: tuple(r)[2:] for r in read_listings(lines).collect()}
    rejected = {r.line_no: r.reason for r in rejected_listing_lines(lines).collect()}
    for i, (_, expected) in enumerate(LISTING_LINES):
        n = i + 1
        if expected == "header":
            assert n not in kept and n not in rejected
        elif isinstance(expected, tuple):
            assert kept[n] == expected
        else:
            assert rejected[n] == expected


def test_very_long_quoted_field(spark):
    # A made-up listing whose quoted industry runs to 200,000 characters.
    long_text = ("ab, c" * 40_000).replace('"', "")
    line = f'ZZZ,NYSE,Long Co,FIN,"{long_text}"'
    lines = spark.createDataFrame([("l.csv", 1, line)], LINE_SCHEMA)
    row = read_listings(lines).first()
    assert row.industry == long_text
