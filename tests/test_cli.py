"""The command-line jobs over made-up delivered files."""

from __future__ import annotations

import os

from stocklens.__main__ import main
from stocklens.plans.performance import ticker_performance
from stocklens.sources.published import read_published
from tests.fixtures import LISTINGS_CSV, PRICES_CSV, golden_prices


def _deliver(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)
    return folder


def test_batch_commands(spark, scratch_dir):
    prices = _deliver(os.path.join(scratch_dir, "eod", "2018-12"), "quotes.csv", PRICES_CSV)
    listings = _deliver(os.path.join(scratch_dir, "listings"), "companies.csv", LISTINGS_CSV)
    out = os.path.join(scratch_dir, "out")
    main(["ticker-performance", "--prices", os.path.dirname(prices), "--output", f"{out}/ranking", "--table", "cli_ranking"], spark)
    stored = {tuple(r) for r in spark.table("cli_ranking").collect()}
    assert stored == {tuple(r) for r in ticker_performance(golden_prices(spark)).collect()}
    main(["same-trend", "--prices", prices, "--listings", listings, "--output", f"{out}/groups", "--table", "cli_groups"], spark)
    assert {r.companies for r in spark.table("cli_groups").collect()} == {
        "Alpha Inc--Beta, Ltd--Gamma Co",
        "Delta Fund--Epsilon Fund",
    }
    main(["ranking-report", "--prices", prices, "--output", f"{out}/report", "--single-file"], spark)
    parts = [p for p in os.listdir(f"{out}/report") if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(f"{out}/report", parts[0])) as f:
        assert f.readline().rstrip("\n") == "AAA,250,8.0,32.0,400.0"


def test_ingest_command(spark, scratch_dir):
    landing = _deliver(os.path.join(scratch_dir, "landing", "2018-12"), "quotes.csv", PRICES_CSV)
    base = os.path.join(scratch_dir, "tables")
    args = ["ingest", "--landing", os.path.dirname(landing), "--rows", f"{base}/rows",
            "--quarantine", f"{base}/bad", "--checkpoint", f"{base}/ck", "--available-now"]
    main(args, spark)
    main(args, spark)
    rows = spark.read.parquet(f"{base}/rows")
    assert rows.count() == 35
    assert rows.select("file_name").distinct().first().file_name == "2018-12/quotes.csv"


def test_live_ranking_command(spark, scratch_dir):
    landing = _deliver(os.path.join(scratch_dir, "landing", "2018-12"), "quotes.csv", PRICES_CSV)
    out = os.path.join(scratch_dir, "live")
    main(["live-ranking", "--landing", os.path.dirname(landing), "--output", out,
          "--checkpoint", os.path.join(scratch_dir, "ck"), "--available-now"], spark)
    got = {tuple(r) for r in read_published(spark, out).collect()}
    assert got == {tuple(r) for r in ticker_performance(golden_prices(spark)).collect()}


def test_current_quotes_command(spark, scratch_dir):
    from pyspark.sql import functions as F

    from stocklens.operators.versions import current_versions

    # The made-up golden quotes, each recorded at noon of its own date.
    rows = golden_prices(spark).withColumn("recorded_at", F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" 12:00:00"))))
    landing = os.path.join(scratch_dir, "feed")
    rows.write.parquet(landing)
    target = os.path.join(scratch_dir, "current")
    main(["current-quotes", "--landing", landing, "--target", target, "--staging", os.path.join(scratch_dir, "staging"),
          "--checkpoint", os.path.join(scratch_dir, "ck"), "--available-now"], spark)
    got = sorted(tuple(r) for r in spark.read.parquet(target).drop("month").collect())
    assert got == sorted(tuple(r) for r in current_versions(rows).collect())
