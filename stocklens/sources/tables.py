"""Readers for the typed price feed and listings stored as Parquet.

Each reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
date filters into the Parquet scan of whichever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICES = "stock_prices"
LISTINGS = "stock_listings"
PRICE_LINES = "price_lines"
LISTING_LINES = "listing_lines"
LISTING_SNAPSHOTS = "listing_snapshots"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed daily price feed: ticker, open, close, adj_close, low, high,
    volume, date, recorded_at. Rows may repeat or be corrected later."""
    return read_table(spark, data_dir, PRICES)


def read_stock_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company listings: ticker, exchange, name, sector, industry."""
    return read_table(spark, data_dir, LISTINGS)


def read_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered price files: file_name, line_no, line, arrived_at."""
    return read_table(spark, data_dir, PRICE_LINES)


def read_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered listing files: file_name, line_no, line, arrived_at."""
    return read_table(spark, data_dir, LISTING_LINES)


def read_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly exports of all listings: ticker, exchange, name, sector, industry, snapshot_date."""
    return read_table(spark, data_dir, LISTING_SNAPSHOTS)


def delivery_id(table: DataFrame) -> str:
    """A name for the files behind a table, which changes when a file is added, removed or replaced."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = table.select(file.alias("file")).distinct().agg(F.count(F.lit(1)), F.bit_xor("file")).first()
    return f"{found[0]}-{(found[1] or 0) % 2**64:016x}"
