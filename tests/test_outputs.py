"""Stored outputs: report layouts, exact round trips and rerunnable jobs."""

from __future__ import annotations

import datetime as dt
import os

from stocklens.plans import jobs, reports
from stocklens.plans.performance import ticker_performance
from stocklens.plans.sector_trend import sector_yearly_trend
from stocklens.plans.shared_trend import same_trend_companies
from stocklens.sources.files import read_delivered_lines
from tests.fixtures import (
    LISTINGS_CSV,
    PRICE_SCHEMA,
    PRICES_CSV,
    golden_listings,
    golden_prices,
    lines_frame,
)


def _awkward_ranking(spark):
    # Made-up tickers with a comma, a quote and outer blanks, and awkward doubles.
    rows = [
        ("A,B", 1.0, 5, "2010-01-04"),
        ("A,B", 0.1 + 0.2, 7, "2010-02-01"),
        (' "Q" ', 1e-7, 1, "2010-01-04"),
        (' "Q" ', 123456789.125, 3, "2010-02-01"),
        ("Z", 0.0, 2, "2010-01-04"),
        ("Z", 2.82879384806159e17, 2, "2010-02-01"),
    ]
    full = [(t, c, c, c, c, c, v, dt.date.fromisoformat(d)) for t, c, v, d in rows]
    return ticker_performance(spark.createDataFrame(full, PRICE_SCHEMA))


def test_ranking_report_round_trips_exactly(spark, scratch_dir):
    ranking = _awkward_ranking(spark)
    path = os.path.join(scratch_dir, "ranking")
    lines = reports.write_ticker_report(ranking, path)
    numbered = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert [n for n, _ in numbered] == [1, 2, 3]
    assert all("E" not in line and "e-" not in line for _, line in numbered)
    back = {tuple(r) for r in reports.read_ticker_report(spark, path).collect()}
    assert back == {tuple(r) for r in ranking.collect()}


def test_ranking_report_quotes_only_when_needed(spark, scratch_dir):
    lines = [r.line for r in reports.ticker_report_lines(_awkward_ranking(spark)).orderBy("line_no").collect()]
    assert any(line.startswith('"A,B",') for line in lines)
    assert lines[0].startswith('" ""Q"" ",')
    assert any(line.startswith("Z,,0.0,") for line in lines)


def test_keyed_ranking_lines(spark):
    lines = [r.line for r in reports.ticker_keyed_lines(ticker_performance(golden_prices(spark))).orderBy("line_no").collect()]
    assert lines[0] == "AAA\t250,8.0,32.0,400.0"
    assert lines[-1] == "ORF\t-50,5.0,10.0,5.0"


def test_reload_drops_lines_that_do_not_parse(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hand")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("OK,3,1.0,2.0,1.5\nBAD,3,x,2.0,1.5\nSHORT,3,1.0\nNUL,,1.0,2.0,\n")
    rows = {r.ticker: tuple(r) for r in reports.read_ticker_report(spark, path).collect()}
    assert rows == {"OK": ("OK", 3, 1.0, 2.0, 1.5), "NUL": ("NUL", None, 1.0, 2.0, None)}


def test_sector_keyed_lines(spark):
    trend = sector_yearly_trend(golden_prices(spark), golden_listings(spark))
    lines = {r.line for r in reports.sector_trend_keyed_lines(trend).collect()}
    assert "FINANCE,2018\t61,-12.50,7.50" in lines
    assert "N/A,2016\t3,0.00,256.00" in lines


def test_trend_group_layouts(spark):
    groups = same_trend_companies(golden_prices(spark), golden_listings(spark))
    dashed = {r.line for r in reports.trend_groups_dashed_lines(groups).collect()}
    keyed = {r.line for r in reports.trend_groups_keyed_lines(groups).collect()}
    flat = {r.line for r in reports.trend_groups_flat_lines(groups).collect()}
    assert "Alpha Inc--Beta, Ltd--Gamma Co,25,50,-12" in dashed
    assert "{Delta Fund, Epsilon Fund}\t2016: 0, 2017: 0, 2018: 0" in keyed
    assert "Alpha Inc,Beta, Ltd,Gamma Co,25,50,-12" in flat


def test_jobs_store_results_and_reruns_replace_them(spark):
    prices = lines_frame(spark, PRICES_CSV)
    listings = lines_frame(spark, LISTINGS_CSV)
    first = [tuple(r) for r in jobs.ticker_performance_job(prices, "t_perf").collect()]
    again = [tuple(r) for r in jobs.ticker_performance_job(prices, "t_perf").collect()]
    assert first == again == [tuple(r) for r in ticker_performance(golden_prices(spark)).collect()]
    stored = spark.table("t_perf").count()
    assert stored == len(first)
    jobs.sector_yearly_trend_job(prices, listings, "t_sector")
    jobs.sector_yearly_trend_job(prices, listings, "t_sector")
    assert spark.table("t_sector").count() == 10
    jobs.same_trend_companies_job(prices, listings, "t_groups")
    stored_names = {r.companies for r in spark.table("t_groups").collect()}
    assert "Alpha Inc--Beta, Ltd--Gamma Co" in stored_names


def test_loading_twice_does_not_double(spark):
    prices = lines_frame(spark, PRICES_CSV)
    jobs.load_price_table(prices, "t_prices")
    loaded = jobs.load_price_table(prices, "t_prices")
    assert loaded.count() == 35
    listings = jobs.load_listing_table(lines_frame(spark, LISTINGS_CSV), "t_listings")
    assert listings.count() == 8
    assert listings.filter("ticker = 'BBA'").first().industry == "CHIPS, BOARDS"


def test_reading_delivered_files_keeps_line_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming", "eod")
    os.makedirs(folder)
    with open(os.path.join(folder, "quotes.csv"), "w", newline="") as f:
        f.write("ticker,open\r\nA,1\r\n\r\nB,2\r\n")
    lines = read_delivered_lines(spark, os.path.join(scratch_dir, "incoming"), relative=True)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("eod/quotes.csv", 1, "ticker,open\r"),
        ("eod/quotes.csv", 2, "A,1\r"),
        ("eod/quotes.csv", 3, "\r"),
        ("eod/quotes.csv", 4, "B,2\r"),
    ]


def test_rerun_replaces_a_result_the_catalog_no_longer_knows(spark):
    from stocklens.sources.sinks import save_table

    save_table(spark.range(5), "t_rerun")
    spark.sql("DROP TABLE t_rerun")
    again = save_table(spark.range(3), "t_rerun")
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]


def test_file_readers_and_generic_result_reader(spark, scratch_dir):
    from stocklens.plans.reports import read_result
    from stocklens.sources.listing_lines import read_listing_files
    from stocklens.sources.price_lines import read_price_files

    prices_dir = os.path.join(scratch_dir, "prices", "2018")
    os.makedirs(prices_dir)
    with open(os.path.join(prices_dir, "q.csv"), "w") as f:
        f.write(PRICES_CSV)
    listings_dir = os.path.join(scratch_dir, "listings")
    os.makedirs(listings_dir)
    with open(os.path.join(listings_dir, "l.csv"), "w") as f:
        f.write(LISTINGS_CSV)
    assert read_price_files(spark, os.path.join(scratch_dir, "prices")).count() == 35
    assert read_price_files(spark, os.path.join(scratch_dir, "prices"), "strict").count() == 35
    assert {r.name for r in read_listing_files(spark, listings_dir).collect()} >= {"Beta, Ltd", "No Prices Corp"}

    saved = os.path.join(scratch_dir, "saved")
    os.makedirs(saved)
    with open(os.path.join(saved, "part-0"), "w") as f:
        f.write('"A, B",2016-01-04,3\nC,2016-02-30,4\nD,,\nE,2016-01-05\n')
    rows = sorted(tuple(r) for r in read_result(spark, saved, "name string, day date, n bigint").collect())
    assert rows == [("A, B", dt.date(2016, 1, 4), 3), ("D", None, None)]


def test_csv_tables_keep_empty_text_apart_from_null(spark):
    from stocklens.sources.sinks import save_table

    # Made-up values: empty text, NULL, outer blanks, quotes and commas.
    rows = [("", 1, 1.5), (None, 2, None), ("  a b ", 3, 0.1 + 0.2), ('q"x,y', 4, -0.0), ("\\", 5, 1e-300)]
    back = save_table(spark.createDataFrame(rows, "t string, n bigint, v double"), "t_round_trip")
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[1]) == rows
