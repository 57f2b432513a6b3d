"""Very long lines, very large closes, orders of rows, file names and duplicate versions."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F

from stocklens.functions.numeric import stable_mean
from stocklens.functions.parsing import first_csv_field, is_well_formed_csv, split_quoted_csv
from stocklens.plans.sector_trend import group_yearly_trend
from stocklens.sources.files import read_delivered_lines


def test_lines_with_very_many_commas_and_quotes(spark):
    many = 100_000
    lines = ["," * many, '"' + '""' * many + '",x', '"' + '""' * many, '"a""b', '"a,b",c', '"a"x,c']
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    line = F.col("line")
    found = rows.select("i", is_well_formed_csv(line).alias("ok"), first_csv_field(line).alias("first"), F.when(is_well_formed_csv(line), F.size(split_quoted_csv(line))).alias("n"))
    assert [(r.ok, len(r.first), r.n) for r in found.orderBy("i").collect()] == [(True, 0, many + 1), (True, many, 2), (False, many - 1, None), (False, 1, None), (True, 3, 2), (False, 1, None)]


def test_means_do_not_depend_on_the_order_of_rows(spark):
    for order in itertools.permutations([6.2, -8.5, 14.3]):
        rows = spark.createDataFrame([(x,) for x in order], "x double").coalesce(1)
        assert rows.agg(stable_mean(F.col("x"))).first()[0] == 4.0
    assert spark.createDataFrame([(1e300,), (1.0,), (None,)], "x double").agg(stable_mean(F.col("x"))).first()[0] == 5e299


def test_very_large_closes(spark):
    prices = spark.sql(
        "SELECT t ticker, c open, c close, c adj_close, c low, c high, 10L volume, DATE'2010-01-04' + d date, TIMESTAMP'2010-01-05' recorded_at "
        "FROM VALUES ('A', 1e21D, 0), ('A', 3e21D, 1), ('B', 1.10D, 0), ('B', 1.21D, 1) v(t, c, d)"
    )
    listings = spark.sql("SELECT t ticker, 'NYSE' exchange, t name, t sector, 'x' industry FROM VALUES ('A'), ('B') v(t)")
    found = {r.sector: (r.avg_close, r.avg_change_pct) for r in group_yearly_trend(prices, listings).collect()}
    assert found == {"A": (2e21, 200.0), "B": (1.16, 10.0)}


def test_file_names_and_line_ends(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in coming")
    os.makedirs(root)
    for name in ("a b%.csv", "c+d%20.csv"):
        with open(os.path.join(root, name), "w", newline="") as out:
            out.write("one\rstill one\r\ntwo\n")
    for numbered in (True, False):
        found = read_delivered_lines(spark, root, numbered=numbered, relative=True).select("file_name", "line").collect()
        lines = {line.removesuffix("\r") for _, line in found}
        assert {name for name, _ in found} == {"a b%.csv", "c+d%20.csv"} and lines == {"one\rstill one", "two"}


def test_one_file_is_numbered_by_several_tasks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "incoming")
    os.makedirs(root)
    texts = {
        "long.csv": "".join(f"line {i} {'x' * (i * 7 % 90)}\r\n\n" for i in range(4000)),
        "one line.csv": "y" * 50_000,
        "no final break.csv": "\n" * 3000 + "last",
        "small.csv": "a\n\nb\n",
        "empty.csv": "",
    }
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", newline="") as out:
            out.write(text)
    expected = {(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [])}
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, 7000)
    try:
        lines = read_delivered_lines(spark, root, relative=True, whole_file_bytes=1000)
        found = lines.select("file_name", "line_no", "line").collect()
        raw = spark.read.text(os.path.join(root, "long.csv"), lineSep="\n")
        assert raw.select(F.spark_partition_id()).distinct().count() > 10
    finally:
        spark.conf.set(split, before)
    assert len(found) == len(expected) and {(row.file_name, row.line_no, row.line) for row in found} == expected
