"""Streaming jobs on made-up delivered files, batch by batch in arrival order.

All quotes and file names here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stocklens.streaming import jobs

HEADER = "ticker,open,close,adj_close,low,high,volume,date\n"


def _deliver(landing: str, name: str, rows: list[str], arrival: int) -> None:
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "".join(r + "\n" for r in rows))
    os.utime(path, (arrival, arrival))


def test_monthly_volume_closes_months_and_drops_late_files(spark, scratch_dir):
    # Made-up quotes: one file per month, then a late January file after April.
    landing = os.path.join(scratch_dir, "landing")
    base = 1_500_000_000
    _deliver(landing, "2016-01/a.csv", ["T,1,1,1,1,1,10,2016-01-04", "T,1,1,1,1,1,5,2016-01-05"], base)
    _deliver(landing, "2016-02/b.csv", ["T,1,1,1,1,1,20,2016-02-01"], base + 100)
    _deliver(landing, "2016-03/c.csv", ["T,1,1,1,1,1,30,2016-03-01"], base + 200)
    _deliver(landing, "2016-04/d.csv", ["T,1,1,1,1,1,40,2016-04-01"], base + 300)
    _deliver(landing, "2016-01/late.csv", ["T,1,1,1,1,1,1000,2016-01-29"], base + 400)
    lines = jobs.delivered_line_stream(spark, landing, files_per_batch=1)
    q = jobs.start_monthly_volume(
        lines, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"), available_now=True
    )
    q.awaitTermination()
    rows = {(r.month.isoformat(), r.volume) for r in spark.read.parquet(os.path.join(scratch_dir, "out")).collect()}
    assert ("2016-01-01", 15) in rows
    assert ("2016-02-01", 20) in rows
    assert all(month >= "2016-01-01" and volume != 1015 for month, volume in rows)


def test_ingest_numbers_lines_per_file(spark, scratch_dir):
    # A made-up delivered file with one broken line between two quotes.
    landing = os.path.join(scratch_dir, "landing")
    _deliver(landing, "eod/q.csv", ["A,1,2,2,1,2,100,2016-01-04", "bad line", "B,1,3,3,1,3,7,2016-01-05"], 1_500_000_000)
    lines = jobs.delivered_line_stream(spark, landing)
    rows_q, bad_q = jobs.start_price_ingest(
        lines,
        os.path.join(scratch_dir, "rows"),
        os.path.join(scratch_dir, "bad"),
        os.path.join(scratch_dir, "ck"),
        available_now=True,
    )
    rows_q.awaitTermination()
    bad_q.awaitTermination()
    rows = sorted((r.file_name, r.line_no, r.ticker) for r in spark.read.parquet(os.path.join(scratch_dir, "rows")).collect())
    assert rows == [("eod/q.csv", 2, "A"), ("eod/q.csv", 4, "B")]
    bad = [(r.line_no, r.reason) for r in spark.read.parquet(os.path.join(scratch_dir, "bad")).collect()]
    assert bad == [(3, "field_count")]


def test_unstaged_upsert_only_into_a_new_target(spark, scratch_dir):
    import pytest

    from stocklens.operators.versions import current_versions
    from stocklens.streaming import upsert
    from tests.fixtures import golden_prices

    prices = golden_prices(spark).withColumn("recorded_at", F.lit("2020-01-01 00:00:00").cast("timestamp"))
    target = os.path.join(scratch_dir, "target")
    upsert.upsert_batch(prices, 0, target, None)
    got = sorted(tuple(r) for r in upsert.read_current_quotes(spark, target).collect())
    assert got == sorted(tuple(r) for r in current_versions(prices).collect())
    with pytest.raises(ValueError):
        upsert.upsert_batch(prices, 1, target, None)


def test_upsert_stopped_while_it_replaces_months_is_repeated(spark, scratch_dir, monkeypatch):
    import pytest

    from stocklens.operators.versions import current_versions
    from stocklens.streaming import upsert
    from tests.rows import price_rows

    # Made-up quotes; the second batch repeats and corrects January and leaves February alone.
    first = price_rows(spark, [("A", "2016-01-04", 1.0), ("A", "2016-01-05", 1.0), ("A", "2016-02-01", 2.0)])
    second = price_rows(spark, [("A", "2016-01-04", 3.0, 10, "2016-03-01"), ("A", "2016-01-04", 1.0), (None, "2016-03-01", None)])
    target, staging, replace = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "staging"), upsert._replace_months

    def replace_and_stop(*args):
        replace(*args)
        raise RuntimeError("stopped")

    for batch_id, batch in enumerate([first, second]):
        with monkeypatch.context() as stopping, pytest.raises(RuntimeError, match="stopped"):
            stopping.setattr(upsert, "_replace_months", replace_and_stop)
            upsert.upsert_batch(batch, batch_id, target, staging)
        upsert.upsert_batch(batch, batch_id, target, staging)
    got = {tuple(r) for r in upsert.read_current_quotes(spark, target).collect()}
    assert got == {tuple(r) for r in current_versions(first.unionByName(second)).collect()}
    copied = [spark.read.parquet(f"{staging}/before={batch_id}").select("date").collect() for batch_id in (0, 1)]
    assert [sorted(r.date.isoformat() for r in rows) for rows in copied] == [[], ["2016-01-04", "2016-01-05"]]


def test_months_are_written_without_sampling_the_merged_rows(spark):
    from stocklens.streaming import upsert
    from tests.rows import price_rows
    from tests.test_plans import plan_text

    # Sampling for a range partitioning would compute the merged rows twice. The quote is made up.
    plan = plan_text(upsert._by_month(price_rows(spark, [("A", "2016-01-04", 1.0)])))
    assert "hashpartitioning(month" in plan and "rangepartitioning" not in plan
