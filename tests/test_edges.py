"""Edge cases and invariants of the analyses, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stocklens.operators.versions import current_versions, merge_versions
from stocklens.plans.performance import company_performance, ticker_performance
from stocklens.plans.sector_trend import sector_yearly_trend
from stocklens.plans.shared_trend import same_trend_companies
from tests.fixtures import PRICE_SCHEMA, golden_listings, golden_prices

LISTING_SCHEMA = "ticker string, exchange string, name string, sector string, industry string"


def _prices(spark, rows):
    full = [(t, c, c, c, c, c, v, dt.date.fromisoformat(d)) for t, c, v, d in rows]
    return spark.createDataFrame(full, PRICE_SCHEMA)


def test_zero_first_close_gives_null_change_sorted_last(spark):
    prices = _prices(spark, [("Z", 0.0, 1, "2010-01-04"), ("Z", 5.0, 1, "2010-06-01"), ("A", 1.0, 1, "2010-01-04"), ("A", 0.5, 1, "2010-02-01")])
    rows = [(r.ticker, r.change_pct) for r in ticker_performance(prices).collect()]
    assert rows == [("A", -50), ("Z", None)]


def test_smallest_close_on_first_date_and_largest_on_last(spark):
    prices = _prices(spark, [("T", 12.0, 1, "2010-01-04"), ("T", 10.0, 1, "2010-01-04"), ("T", 20.0, 1, "2010-03-01"), ("T", 19.0, 1, "2010-03-01")])
    assert ticker_performance(prices).first().change_pct == 100


def test_double_arithmetic_before_truncation(spark):
    prices = _prices(spark, [("T", 100.0, 1, "2010-01-04"), ("T", 129.0, 1, "2010-03-01")])
    assert ticker_performance(prices).first().change_pct == 28


def test_unusable_rows_are_ignored(spark):
    rows = [("T", 10.0, 1, "2010-01-04"), ("T", 20.0, 1, "2010-03-01")]
    bad = [("T", float("nan"), 1, "2009-01-04"), ("T", float("inf"), 1, "2011-01-04")]
    prices = _prices(spark, rows + bad).union(
        spark.createDataFrame([("T", 1.0, None, 1.0, 1.0, 1.0, None, dt.date(2012, 1, 2))], PRICE_SCHEMA)
    )
    r = ticker_performance(prices).first()
    assert (r.change_pct, r.min_close, r.max_close) == (100, 10.0, 20.0)


def test_no_rows_in_period_gives_empty_result_with_schema(spark):
    prices = _prices(spark, [("T", 10.0, 1, "2001-01-04")])
    out = ticker_performance(prices)
    assert out.count() == 0
    assert out.columns == ["ticker", "change_pct", "min_close", "max_close", "avg_volume"]


def test_repeated_listing_counts_once(spark):
    listings = golden_listings(spark)
    doubled = listings.unionByName(listings)
    prices = golden_prices(spark)
    assert {tuple(r) for r in sector_yearly_trend(prices, doubled).collect()} == {
        tuple(r) for r in sector_yearly_trend(prices, listings).collect()
    }
    a = {tuple(r.companies) for r in same_trend_companies(prices, doubled).collect()}
    assert a == {tuple(r.companies) for r in same_trend_companies(prices, listings).collect()}


def test_ticker_under_two_names_counts_for_both_unless_unambiguous(spark):
    prices = golden_prices(spark)
    extra = spark.createDataFrame([("DDD", "NYSE", "Delta Twin", "N/A", "N/A")], LISTING_SCHEMA)
    listings = golden_listings(spark).unionByName(extra)
    perf = {r.name for r in company_performance(prices, listings).collect()}
    assert {"Delta Fund", "Delta Twin"} <= perf
    groups = same_trend_companies(prices, listings, unambiguous=True).collect()
    assert all("Delta Twin" not in g.companies and "Delta Fund" not in g.companies for g in groups)


def test_result_does_not_depend_on_row_order_or_partitioning(spark):
    prices = golden_prices(spark)
    shuffled = prices.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    listings = golden_listings(spark)
    assert ticker_performance(prices).collect() == ticker_performance(shuffled).collect()
    assert {tuple(r) for r in sector_yearly_trend(prices, listings).collect()} == {
        tuple(r) for r in sector_yearly_trend(shuffled, listings).collect()
    }


def test_scaling_all_closes_leaves_changes_alone(spark):
    prices = golden_prices(spark)
    doubled = prices.withColumn("close", F.col("close") * 2)
    a = [(r.ticker, r.change_pct) for r in ticker_performance(prices).collect()]
    b = [(r.ticker, r.change_pct) for r in ticker_performance(doubled).collect()]
    assert a == b


def test_current_versions_merge_in_any_order(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(60):
        ticker = rng.choice(["A", "B"])
        close = rng.choice([1.0, 2.0, None, float("nan")])
        rows.append(
            (ticker, 1.0, close, 1.0, 1.0, 1.0, rng.choice([5, None]), dt.date(2020, 1, rng.randint(1, 3)),
             base + dt.timedelta(seconds=rng.randint(0, 3)))
        )
    schema = PRICE_SCHEMA + ", recorded_at timestamp"
    whole = current_versions(spark.createDataFrame(rows, schema))
    expected = {tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in whole.collect()}
    for _ in range(3):
        rng.shuffle(rows)
        first, second = rows[:25], rows[25:]
        merged = merge_versions(current_versions(spark.createDataFrame(first, schema)), spark.createDataFrame(second, schema))
        got = {tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in merged.collect()}
        assert got == expected


def test_merging_a_batch_shuffles_its_rows_once(spark):
    from tests.test_plans import plan_text

    # Made-up quotes; the second and third rows are equal, and a ticker is missing.
    rows = [(t, 1.0, c, 1.0, 1.0, 1.0, 5, dt.date(2020, 1, 2), dt.datetime(2020, 1, 3)) for t, c in [("A", 1.0), ("A", 2.0), ("A", 2.0), (None, None), (None, None)]]
    batch = spark.createDataFrame(rows, PRICE_SCHEMA + ", recorded_at timestamp")
    stored = spark.createDataFrame(current_versions(batch).collect(), current_versions(batch).schema)
    merged = merge_versions(stored, batch)
    assert {(r.ticker, r.close, r.n_versions) for r in merged.collect()} == {("A", 2.0, 6), (None, None, 4)}
    assert plan_text(merge_versions(stored, batch)).count("Arguments: hashpartitioning(ticker") == 1


def test_duplicates_are_compared_only_among_repeated_ticker_days(spark):
    from stocklens.plans.quality import duplicate_quotes
    from tests.rows import price_rows
    from tests.test_plans import plan_text

    # Made-up quotes: repeats, corrections, missing tickers, and days delivered once.
    nan = float("nan")
    rows = [("A", "2020-01-02", 1.0), ("A", "2020-01-02", 1.0), ("A", "2020-01-02", nan), ("A", "2020-01-03", 1.0), ("B", "2020-01-02", 1.0)]
    missing = [(None, "2020-01-02", None), (None, "2020-01-02", 2.0, None, "2020-01-05"), (None, "2020-01-03", 2.0)]
    prices = price_rows(spark, rows + missing)
    undated = prices.filter("ticker = 'B'").withColumn("date", F.lit(None).cast("date"))
    found = duplicate_quotes(prices.unionByName(undated).unionByName(undated))
    day, later = dt.date(2020, 1, 2), dt.datetime(2020, 1, 5)
    first = dt.datetime(2020, 1, 2)
    assert {tuple(row) for row in found.collect()} == {
        ("A", day, 3, 2, 2, 1.0, 1.0, first, first), (None, day, 2, 2, 1, 2.0, 2.0, first, later), ("B", None, 2, 1, 1, 1.0, 1.0, first, first)
    }
    assert duplicate_quotes(prices.limit(0)).collect() == []
    tree = plan_text(duplicate_quotes(prices)).split("\n\n")[0]
    assert "ShuffledHashJoin LeftSemi" in tree and tree.index("HashAggregate") < tree.index("ShuffledHashJoin")


def test_near_duplicate_names_by_case_blanks_and_unicode_form(spark):
    from stocklens.plans.quality import near_duplicate_company_names

    # Made-up company names: one company written four ways, plus distinct ones.
    rows = [
        ("CAF1", "Caf\u00e9 Holdings"),
        ("CAF2", "CAF\u00c9  HOLDINGS "),
        ("CAF3", " caf\u00e9 holdings"),
        ("CAF4", "Cafe\u0301 Holdings"),
        ("CAF1", "Caf\u00e9 Holdings"),
        ("OTH1", "Other Co"),
        ("OTH2", "Other Company"),
        ("NUL1", None),
    ]
    listings = spark.createDataFrame(
        [(t, "NYSE", n, "S", "I") for t, n in rows], "ticker string, exchange string, name string, sector string, industry string"
    )
    got = [tuple(r) for r in near_duplicate_company_names(listings).collect()]
    names = sorted(["Caf\u00e9 Holdings", "CAF\u00c9  HOLDINGS ", " caf\u00e9 holdings", "Cafe\u0301 Holdings"])
    assert got == [("caf\u00e9 holdings", names, 4, ["CAF1", "CAF2", "CAF3", "CAF4"])]
