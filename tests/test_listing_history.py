"""Listings over time on hand-written exports. All companies are made up."""

from __future__ import annotations

import pytest

from stocklens.plans.listing_history import listing_periods, quotes_as_listed, survivorship_bias
from stocklens.plans.quality import restated_yearly_changes
from tests.rows import day, price_rows, snapshot_rows

EXPORTS = [
    ("A", "2010-01-01", "Old Name", "TECH"),
    ("A", "2010-02-01", "OLD  NAME ", "TECH"),
    ("A", "2010-02-01", "OLD  NAME ", "TECH"),
    # No row for A in March; B keeps that month's export in the table.
    ("B", "2010-03-01", None, None),
    ("A", "2010-04-01", "Old Name", "TECH"),
    ("A", "2010-04-01", "New Name", "TECH"),
    ("A", "2010-06-01", "New Name", "TECH"),
]


def test_periods_of_renamed_and_missing_listings(spark):
    found = {tuple(row) for row in listing_periods(snapshot_rows(spark, EXPORTS)).drop("exchange", "industry").collect()}
    assert found == {
        ("A", "OLD  NAME ", "TECH", day("2010-01-01"), day("2010-03-01"), 2),
        ("A", "Old Name", "TECH", day("2010-04-01"), day("2010-06-01"), 1),
        ("A", "New Name", "TECH", day("2010-04-01"), None, 2),
        ("B", "", "", day("2010-03-01"), day("2010-04-01"), 1),
    }


def test_spelling_changes_no_period(spark):
    plain = [(t, d, n and " ".join(n.split()).upper(), s) for t, d, n, s in EXPORTS]
    periods = [listing_periods(snapshot_rows(spark, rows)).drop("name").collect() for rows in (EXPORTS, plain)]
    assert sorted(map(str, periods[0])) == sorted(map(str, periods[1]))


def test_quotes_take_the_latest_export_up_to_their_day(spark):
    quotes = [("A", "2009-12-31", 1.0), ("A", "2010-01-01", 2.0), ("A", "2010-03-31", 3.0), ("A", "2010-04-01", 4.0), ("A", "2030-01-02", None, None), ("C", "2010-05-05", 5.0)]
    # The same day again, recorded later, and once more as an exact repeat.
    quotes += [("A", "2010-03-31", 3.5, 11, "2010-05-01")] * 2
    found = sorted((tuple(row) for row in quotes_as_listed(price_rows(spark, quotes), snapshot_rows(spark, EXPORTS)).collect()), key=str)
    january, february, april, june = (day(f"2010-0{month}-01") for month in (1, 2, 4, 6))
    assert found == sorted(
        [
            ("A", day("2009-12-31"), 1.0, 10, None, None, None),
            ("A", day("2010-01-01"), 2.0, 10, "Old Name", "TECH", january),
            ("A", day("2010-03-31"), 3.5, 11, "OLD  NAME ", "TECH", february),
            ("A", april, 4.0, 10, "Old Name", "TECH", april),
            ("A", april, 4.0, 10, "New Name", "TECH", april),
            ("A", day("2030-01-02"), None, None, "New Name", "TECH", june),
            ("C", day("2010-05-05"), 5.0, 10, None, None, None),
        ],
        key=str,
    )


def test_vanished_tickers_count_only_in_the_first_mean(spark):
    exports = [(t, "2010-02-01", t, "S") for t in "ABC"] * 2 + [("D", "2010-03-01", "D", "S"), ("A", "2012-01-01", "new name", "S"), ("D", "2012-01-01", "D", "S")]
    closes = {"A": 11.0, "B": 5.0, "C": None, "D": 90.0}
    quotes = [(t, "2010-01-04", 10.0) for t in "ABD"] + [(t, "2010-12-30", close) for t, close in closes.items()]
    found = survivorship_bias(price_rows(spark, quotes), snapshot_rows(spark, exports)).collect()
    assert [tuple(row) for row in found] == [(2010, 2, pytest.approx(-20.0), 1, pytest.approx(10.0))]


def test_changes_restated_by_late_rows(spark):
    quotes = [
        # Corrected in time, so published as it is.
        ("IN", "2010-01-04", 10.0), ("IN", "2010-12-31", 20.0), ("IN", "2010-12-31", 30.0, 10, "2011-01-31T23:59:59"),
        # The year's last close was corrected on the day of publication.
        ("LATE", "2010-01-04", 10.0), ("LATE", "2010-12-31", 20.0), ("LATE", "2010-12-31", 30.0, 10, "2011-02-01"),
        # Withdrawn later: the newest version has no volume, and the older one does not come back.
        ("GONE", "2010-01-04", 10.0), ("GONE", "2010-12-31", 20.0), ("GONE", "2010-12-31", 20.0, None, "2011-06-01"),
        ("NEW", "2010-05-05", 10.0, 10, "2011-03-01"),
        ("ZERO", "2010-01-04", 0.0), ("ZERO", "2010-12-31", 20.0, 10, "2011-06-01"),
    ]
    found = {tuple(row) for row in restated_yearly_changes(price_rows(spark, quotes)).collect()}
    assert found == {("LATE", 2010, 100.0, 200.0), ("GONE", 2010, 100.0, 0.0), ("NEW", 2010, None, 0.0)}
