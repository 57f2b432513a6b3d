"""Schemas of the input tables and of the main results, as DDL strings.

Readers and writers use these so that a stored result reads back with the
same types, and streams of typed rows have a fixed schema.
"""

from __future__ import annotations

# The typed daily price feed; rows may repeat or be corrected later.
PRICES = (
    "ticker string, open double, close double, adj_close double, low double, high double, "
    "volume bigint, date date, recorded_at timestamp"
)
# Typed quotes as parsed from delivered lines (no recording time).
QUOTES = (
    "ticker string, open double, close double, adj_close double, low double, high double, "
    "volume bigint, date date"
)
# Company listings: one row per ticker and listing, repeats possible.
LISTINGS = "ticker string, exchange string, name string, sector string, industry string"
# Raw lines of delivered files.
LINES = "file_name string, line_no bigint, line string, arrived_at timestamp"

# The ticker ranking.
RANKING = "ticker string, change_pct bigint, min_close double, max_close double, avg_volume double"
# A group's yearly trend (the group column is sector, industry, exchange or name).
GROUP_TREND = "{group} string, year int, avg_annual_volume bigint, avg_change_pct double, avg_close double"
# Shared-trend company groups over three years.
TREND_GROUPS = (
    "companies array<string>, n_companies bigint, change_2016 bigint, change_2017 bigint, change_2018 bigint"
)
