"""Documents dealt to shards of nearly equal bytes, with equal texts kept together.

Groups of equal texts are indivisible. Their sizes are dealt by differencing:
a partial partition gives a load to every shard, and the two partial
partitions with the largest spread between their loads are combined again and
again, the largest load of one with the smallest of the other. What is left is
one partition whose loads nearly cancel out.

Groups that are small beside a shard are first gathered by the hash of their
text into at most ``BUNDLES`` bundles per shard. So the number of sizes to be
combined has a bound that does not depend on the corpus, and the table that
says where each bundle or large group goes can be broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklens.operators.staging import stage

#: Bytes that every document counts besides its text.
ROW_BYTES = 8
#: Bundles of small groups for each shard. A group of more than a shard's mean size divided by this is dealt by itself.
BUNDLES = 1000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the shards' sums are nearly equal.

    A size of at least an even share of what is left takes a shard by itself.
    A partial partition is a list of loads in ascending order, each with the
    sizes that make it up as nested pairs of their places.
    """
    chosen = [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda place: -sizes[place])
    left_over, alone = sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[order[alone]] * (shards - alone) >= left_over:
        chosen[order[alone]] = alone
        left_over -= sizes[order[alone]]
        alone += 1
    heap = [(-sizes[place], place, [(0, None)] * (shards - alone - 1) + [(sizes[place], place)]) for place in order[alone:]]
    heapq.heapify(heap)
    for number in range(len(sizes), len(sizes) + len(heap) - 1):
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        loads = [
            (a + b, held if other is None else other if held is None else (held, other))
            for (a, held), (b, other) in zip(first, reversed(second))
        ]
        loads.sort(key=lambda load: load[0])
        heapq.heappush(heap, (loads[0][0] - loads[-1][0], number, loads))
    for shard, (_, held) in enumerate(heap[0][2] if heap else [], alone):
        left = [held]
        while left:
            part = left.pop()
            if isinstance(part, tuple):
                left.extend(part)
            elif part is not None:
                chosen[part] = shard
    return chosen


def _sized(docs: DataFrame, text: str) -> DataFrame:
    """Each row as ``document``, with the hash of its text and its size; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.struct(*docs.columns).alias("document"), F.xxhash64(content).alias("text_hash"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size")
    )


def deal_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``(large, key, shard)`` for every group of equal texts, given as ``text_hash`` and ``size``.

    ``key`` is the hash of a large group, or the number of a bundle. Groups
    whose hashes are equal share a shard.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * shards * BUNDLES > total
    key = F.when(large, F.col("text_hash")).otherwise(F.pmod("text_hash", F.lit(shards * BUNDLES)))
    items = groups.groupBy(large.alias("large"), key.alias("key")).agg(F.sum("size").alias("size"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("large", pa.bool_()), ("key", pa.int64()), ("size", pa.int64())]))
        rows = rows.sort_by([("size", "descending"), ("large", "ascending"), ("key", "ascending")])
        chosen = difference(rows.column("size").to_pylist(), shards)
        yield from rows.drop_columns("size").append_column("shard", pa.array(chosen, pa.int32())).to_batches()

    return stage(items.repartition(1).mapInArrow(deal, "large boolean, key long, shard int"), "dealt-groups")


def write_shards(docs: DataFrame, folder: str, shards: int, text: str = "text") -> DataFrame:
    """Writes all documents to Parquet files of their shards in ``folder``; returns them as read back.

    ``folder`` is a new folder that all executors reach. Shards are numbered
    from 0 and differ in size by little more than their smallest group, unless
    one group of equal texts is larger than a shard should be: it then has a
    shard by itself, and the others share the rest evenly. A
    document's size is its text's bytes plus ``ROW_BYTES``; null and empty
    texts are equal. See ``read_shards`` for the columns.
    """
    sized = _sized(docs, text)
    groups = stage(sized.groupBy("text_hash").agg(F.sum("size").alias("size")), "text-groups")
    dealt = deal_groups(groups, shards)
    bundle = F.pmod("text_hash", F.lit(shards * BUNDLES))
    # At most two rows for each of the ``shards * BUNDLES`` bundles: the large groups are no more than those.
    of_group = F.broadcast(dealt.filter("large").select(F.col("key").alias("text_hash"), F.col("shard").alias("own_shard")))
    of_bundle = F.broadcast(dealt.filter("NOT large").select(F.col("key").alias("bundle"), F.col("shard").alias("bundle_shard")))
    placed = sized.withColumn("bundle", bundle).join(of_group, "text_hash", "left").join(of_bundle, "bundle", "left")
    rows = placed.select("document", "size", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return read_shards(docs.sparkSession, folder, rows.schema)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """``document`` (all columns as given), ``size``, ``shard`` and ``slot`` of shards written with the given schema.

    ``slot`` counts a shard's documents from 0, in the order of its files and of the rows in them.
    """
    rows = spark.read.schema(schema).parquet(folder).select("*", "_metadata.file_path", "_metadata.row_index")
    files = rows.groupBy("shard", "file_path").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("file_path")) - F.col("rows")
    # One short row for each file; sent to all tasks, so that the documents are read where they lie and not shuffled again.
    starts = F.broadcast(files.select("file_path", before.alias("start")))
    return rows.join(starts, "file_path").select("document", "size", "shard", (F.col("start") + F.col("row_index")).alias("slot"))


def shard_report(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Where each document lies after ``write_shards``: its id, size, text checksum, shard and slot.

    ``law`` names what the shards hold to: nearly equal bytes.
    """
    content = F.coalesce("document.text", F.lit(""))
    return write_shards(docs, folder, shards).select(
        "document.doc_id",
        "size",
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
