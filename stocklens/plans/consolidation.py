"""One view of what several sources say: merged price history and company identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.components import connected_components
from stocklens.operators.validity import usable_quotes
from stocklens.plans.quality import name_key
from stocklens.sources.price_lines import read_prices

#: Closes of two sources differ when they are further apart than this share.
CLOSE_TOLERANCE = 0.0001


def consolidated_price_history(price_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per ticker and date from delivered files and the typed feed.

    Each source's latest row counts; the feed's close and volume win over the
    file's, and ``status`` tells whether the closes agree. Both sources meet
    in one aggregation, which combines repeats before the shuffle.
    """
    files = read_prices(price_lines, "required", keep=("arrived_at",)).select(
        "ticker", "date", F.struct("arrived_at", "file_name", "line_no", "close", "volume").alias("file")
    )
    feed = usable_quotes(prices).select("ticker", "date", F.struct("recorded_at", "close", "volume").alias("feed"))
    latest = files.unionByName(feed, allowMissingColumns=True).groupBy("ticker", "date").agg(F.max("file").alias("file"), F.max("feed").alias("feed"))
    apart = F.abs(F.col("file.close") - F.col("feed.close")) > CLOSE_TOLERANCE * F.abs("feed.close")
    status = F.when(F.col("file").isNull(), "feed_only").when(F.col("feed").isNull(), "file_only").when(apart, "differs").otherwise("match")
    return latest.select(
        "ticker",
        "date",
        F.coalesce("feed.close", "file.close").alias("close"),
        F.coalesce("feed.volume", "file.volume").alias("volume"),
        status.alias("status"),
        F.col("file.close").alias("file_close"),
        F.col("file.volume").alias("file_volume"),
        F.col("feed.close").alias("feed_close"),
        F.col("feed.volume").alias("feed_volume"),
    )


def company_identities(listings: DataFrame) -> DataFrame:
    """The company of every ticker, across share classes, renamings and spellings.

    Listing rows belong together when they share a ticker or a name, however
    long the chain; names are compared without regard to case, white space
    and Unicode form, and an empty name links nothing. ``company_id`` is the
    company's smallest ticker.
    """
    names = listings.select("ticker", F.coalesce("name", F.lit("")).alias("name")).distinct()
    rows = names.select("ticker", name_key(F.col("name")).alias("key")).distinct()
    ticker, key = F.concat(F.lit("t"), "ticker"), F.concat(F.lit("n"), "key")
    linked = connected_components(rows.filter("key != ''").select(ticker.alias("a"), key.alias("b")), "a", "b")
    nodes = rows.select(ticker.alias("node"), "ticker").distinct().unionByName(
        rows.filter("key != ''").select(key.alias("node")).distinct(), allowMissingColumns=True
    )
    placed = nodes.join(linked, "node", "left").withColumn("company", F.coalesce("component", "node"))
    companies = placed.groupBy("company").agg(
        F.min("ticker").alias("company_id"), F.count("ticker").alias("n_tickers"), F.count_if(F.col("ticker").isNull()).alias("n_names")
    )
    return placed.filter("ticker is not null").join(companies, "company").select("ticker", "company_id", "n_tickers", "n_names")
