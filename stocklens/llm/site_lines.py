"""Boilerplate lines removed by how common they are within their site.

For every host, the number of its pages that hold a line is divided by the
number of its pages. Lines above a share are navigation, notices and the
like, and go; the same line stays on sites where it is rare. Everything runs
as DataFrame operations: lines are counted before they are shuffled, and
only the few lines that exceed the share travel back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.page_copies import near_copies
from stocklens.operators.staging import stage

#: Most recurring lines are on one to five of a hundred pages of their site.
MAX_SHARE = 0.01
MIN_PAGES = 5
#: Boilerplate lines that are broadcast at most; more are joined by a shuffle.
BROADCAST_LINES = 100_000


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """A line's hash without outer white space; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\f\x0b"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, line, pages, share)`` of lines on more than ``max_share`` of a host's pages.

    A line, given as its hash, must also be on at least ``min_pages`` pages,
    since on a small site every line has a large share. Pages with equal or
    nearly equal texts count once, so a page delivered many times does not make
    its content boilerplate. Pages without a host form a site of their own. Blank lines
    are never boilerplate.
    """
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    pages = docs.select(site.alias("host"), F.xxhash64(site, F.col(text)).alias("page"), F.col(text).alias("text"))
    copies = stage(near_copies(pages), "near-copies")
    original = F.coalesce("original", "page")
    totals = pages.select("host", "page").distinct().join(copies, "page", "left").groupBy("host").agg(F.count_distinct(original).alias("host_pages"))
    keys = F.array_distinct(F.transform(_lines("text"), _line_key))
    counted = (
        pages.select("host", "page", F.explode(keys).alias("line"))
        .filter("line is not null")
        .distinct()
        .join(copies, "page", "left")
        .groupBy("host", "line")
        .agg(F.count_distinct(original).alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    share = F.col("pages") / F.col("host_pages")
    return counted.join(totals, "host").select("host", "line", "pages", share.alias("share")).filter(F.col("share") > max_share)


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(document, dropped_lines)``: every input row with its boilerplate lines removed, and how many went.

    ``document`` is the row as a struct of its columns. A text that loses
    nothing is unchanged, a null one stays null, and one that consists of
    boilerplate only becomes empty. At most ``1 / max_share`` times a page's
    mean number of lines can be boilerplate on one host, which bounds the
    list joined to each document.
    """
    found = stage(boilerplate_lines(docs, host, text, max_share, min_pages), "boilerplate-lines")
    sites = found.groupBy("host").agg(F.collect_set("line").alias("boilerplate"))
    if found.count() <= BROADCAST_LINES:
        sites = F.broadcast(sites)
    rows = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.struct(*docs.columns).alias("document"))
    lines = _lines(f"document.{text}")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("boilerplate", _line_key(line)), F.lit(False)))
    dropped = F.when(F.col("boilerplate").isNull(), 0).otherwise(F.size(lines) - F.size("kept"))
    return (
        rows.join(sites, "host", "left")
        .withColumn("kept", F.when(F.col("boilerplate").isNotNull(), kept))
        .withColumn("dropped_lines", dropped)
        .select(
            F.when(F.col("dropped_lines") > 0, F.col("document").withField(text, F.array_join("kept", "\n"))).otherwise(F.col("document")).alias("document"),
            "dropped_lines",
        )
    )
