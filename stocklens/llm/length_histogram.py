"""Token totals for every context limit, from an exact histogram of document lengths.

Documents are counted by encoded length once. Sums over all longer lengths
then tell, for any context limit, how many documents exceed it and how many
tokens are left after cutting them there, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths whose sums are taken together before sums of single lengths.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """``(n_tokens, documents)``: how many rows have each length; null lengths are left out."""
    counted = lengths.filter(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
    return counted.agg(F.count(F.lit(1)).alias("documents"))


def with_longer(histogram: DataFrame) -> DataFrame:
    """Adds ``longer_documents`` and ``longer_tokens``: sums over all greater lengths.

    Sums run over blocks of lengths first, so that no task sorts all lengths.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.sum("d").over(later).alias("d"), F.sum("t").over(later).alias("t"))
    greater = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    return rows.join(blocks, "block").select(
        "n_tokens",
        "documents",
        (F.coalesce(F.sum("documents").over(greater), none) + F.coalesce("d", none)).alias("longer_documents"),
        (F.coalesce(F.sum(tokens).over(greater), none) + F.coalesce("t", none)).alias("longer_tokens"),
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length would mean as a context limit.

    * ``context_limit``, ``documents``: the length and the documents of just that length;
    * ``longer_documents``, ``longer_tokens``: those that the limit would cut;
    * ``kept_tokens``: tokens left after cutting every document at the limit;
    * ``lost_tokens``: tokens cut off;
    * ``quantile``: the share of documents that fit whole.

    An empty histogram gives no rows.
    """
    total = histogram.agg(F.sum("documents").alias("all_documents"), F.sum(F.col("n_tokens") * F.col("documents")).alias("all_tokens"))
    lost = F.col("longer_tokens") - F.col("n_tokens") * F.col("longer_documents")
    return with_longer(histogram).join(F.broadcast(total)).select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "longer_documents",
        "longer_tokens",
        (F.col("all_tokens") - lost).alias("kept_tokens"),
        lost.alias("lost_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def kept_tokens(limits: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """``(context_limit, longer_documents, kept_tokens)`` for any wanted limits of at least zero.

    ``limits`` is the result of ``context_limits``. A limit between two
    occurring lengths cuts the same documents as the next smaller length.
    """
    whole = F.max(F.col("kept_tokens") + F.col("lost_tokens"))
    cut = [F.max_by(F.struct("longer_documents", "longer_tokens"), F.when(F.col("context_limit") <= limit, F.col("context_limit"))) for limit in wanted]
    everything = F.struct(F.sum("documents").alias("longer_documents"), whole.alias("longer_tokens"))
    rows = F.array(*[F.struct(F.lit(int(limit)).alias("context_limit"), F.coalesce(c, everything).alias("cut")) for limit, c in zip(wanted, cut)])
    lost = F.col("row.cut.longer_tokens") - F.col("row.context_limit") * F.col("row.cut.longer_documents")
    return limits.agg(rows.alias("rows"), whole.alias("all_tokens")).select(F.explode("rows").alias("row"), "all_tokens").select(
        "row.context_limit", "row.cut.longer_documents", (F.col("all_tokens") - lost).alias("kept_tokens")
    )


def length_quantiles(limits: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``(share, n_tokens)``: the smallest length within which at least that share of documents fits."""
    least = [F.struct(F.lit(float(s)).alias("share"), F.min(F.when(F.col("quantile") >= s, F.col("context_limit"))).alias("n_tokens")) for s in shares]
    return limits.agg(F.array(*least).alias("rows")).select(F.inline("rows"))
