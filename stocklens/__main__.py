"""Command-line jobs, for ``spark-submit`` or ``python -m stocklens``.

Examples::

    spark-submit --py-files stocklens.zip stocklens/__main__.py ticker-performance \
        --prices s3a://feed/eod --output s3a://out/ranking
    python -m stocklens sector-trend --prices /data/eod --listings /data/listings --output /out/sectors
    python -m stocklens same-trend --prices /data/eod --listings /data/listings --output /out/groups --strict
    python -m stocklens ingest --landing /data/eod --rows /tables/quotes --quarantine /tables/bad \
        --checkpoint /checkpoints/ingest --available-now

Input folders hold delivered CSV files (searched recursively). Batch jobs
store a comma-delimited table at ``--output`` (registered in the catalog
under ``--table``, by default the output folder's name) and replace any
earlier result, so rerunning after a stop leaves exactly one result.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from stocklens.plans import jobs, reports
from stocklens.plans.performance import ticker_performance
from stocklens.session import build_session
from stocklens.sources.files import read_delivered_lines
from stocklens.sources.price_lines import read_prices
from stocklens.streaming import jobs as stream_jobs
from stocklens.streaming import results as stream_results
from stocklens.streaming import upsert


def _table(args) -> str:
    return args.table or os.path.basename(args.output.rstrip("/")).replace("-", "_")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stocklens", description=__doc__.split("\n")[0])
    p.add_argument("--master", help="Spark master, for runs outside spark-submit")
    p.add_argument(
        "--checkpoint-dir",
        help="shared folder for checkpoints when the cluster does not set spark.checkpoint.dir",
    )
    sub = p.add_subparsers(dest="command", required=True)

    perf = sub.add_parser("ticker-performance", help="rank tickers over 2008-2018")
    perf.add_argument("--prices", required=True)
    perf.add_argument("--output", required=True)
    perf.add_argument("--table")
    perf.add_argument("--validation", choices=["required", "strict"], default="required")
    perf.add_argument("--rounding", choices=["trunc", "floor"], default="trunc")

    for name, help_text in (("sector-trend", "yearly means per sector"), ("same-trend", "shared-trend company groups")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--prices", required=True)
        s.add_argument("--listings", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--table")
        if name == "same-trend":
            s.add_argument("--strict", action="store_true")

    for name in ("load-prices", "load-listings"):
        s = sub.add_parser(name, help="create or replace a typed table from delivered files")
        s.add_argument("--input", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--output", help="folder for the table's files (default: the warehouse)")

    rep = sub.add_parser("ranking-report", help="write the ranking as numbered CSV text lines")
    rep.add_argument("--prices", required=True)
    rep.add_argument("--output", required=True)
    rep.add_argument("--single-file", action="store_true")

    ing = sub.add_parser("ingest", help="stream delivered price files into a typed table")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--rows", required=True)
    ing.add_argument("--quarantine", required=True)
    ing.add_argument("--checkpoint", required=True)

    live = sub.add_parser("live-ranking", help="keep the ranking current while files arrive")
    live.add_argument("--landing", required=True)
    live.add_argument("--output", required=True)
    live.add_argument("--checkpoint", required=True)

    cur = sub.add_parser("current-quotes", help="upsert streamed typed rows by ticker and date")
    cur.add_argument("--landing", required=True)
    cur.add_argument("--target", required=True)
    cur.add_argument("--staging", required=True)
    cur.add_argument("--checkpoint", required=True)

    for s in (ing, live, cur):
        s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        s.add_argument("--interval", default="1 minute", help="trigger interval otherwise")
        s.add_argument("--files-per-batch", type=int)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. With ``spark`` given, that session is used and left running."""
    args = _parser().parse_args(argv)
    own_session = spark is None
    if own_session:
        spark = build_session(f"stocklens-{args.command}", args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    cmd = args.command
    if cmd == "ticker-performance":
        lines = read_delivered_lines(spark, args.prices, numbered=False)
        jobs.ticker_performance_job(lines, _table(args), args.output, args.validation, args.rounding)
    elif cmd == "sector-trend":
        jobs.sector_yearly_trend_job(
            read_delivered_lines(spark, args.prices, numbered=False),
            read_delivered_lines(spark, args.listings),
            _table(args),
            args.output,
        )
    elif cmd == "same-trend":
        jobs.same_trend_companies_job(
            read_delivered_lines(spark, args.prices, numbered=False),
            read_delivered_lines(spark, args.listings),
            _table(args),
            args.output,
            strict=args.strict,
        )
    elif cmd == "load-prices":
        jobs.load_price_table(read_delivered_lines(spark, args.input, numbered=False), args.table, args.output)
    elif cmd == "load-listings":
        jobs.load_listing_table(read_delivered_lines(spark, args.input), args.table, args.output)
    elif cmd == "ranking-report":
        ranking = ticker_performance(read_prices(read_delivered_lines(spark, args.prices, numbered=False)))
        reports.write_ticker_report(ranking, args.output, args.single_file)
    else:
        trigger = {"available_now": args.available_now, "interval": None if args.available_now else args.interval}
        if cmd == "ingest":
            lines = stream_jobs.delivered_line_stream(spark, args.landing, args.files_per_batch)
            queries = stream_jobs.start_price_ingest(lines, args.rows, args.quarantine, args.checkpoint, **trigger)
        elif cmd == "live-ranking":
            lines = stream_jobs.delivered_line_stream(spark, args.landing, args.files_per_batch)
            queries = (stream_results.start_ticker_performance(lines, args.output, args.checkpoint, **trigger),)
        else:
            rows = upsert.typed_price_stream(spark, args.landing, args.files_per_batch)
            queries = (upsert.start_current_quotes(rows, args.target, args.staging, args.checkpoint, **trigger),)
        for q in queries:
            q.awaitTermination()
    if own_session:
        spark.stop()


if __name__ == "__main__":
    main()
