"""Shards hold every document once, keep equal texts together and have nearly equal bytes."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

from stocklens.llm.balanced_shards import ROW_BYTES, difference, shard_report, write_shards
from stocklens.operators.staging import new_folder
from tests.llm.corpus import SCHEMA, odd_documents


def loads(sizes: list[int], chosen: list[int], shards: int) -> list[int]:
    sums = [0] * shards
    for size, shard in zip(sizes, chosen):
        sums[shard] += size
    return sums


def test_differencing_of_two_shards_by_hand():
    # 8 and 7 leave 1, 6 and 5 leave 1; 4 takes 1, then 1 again.
    sizes = [8, 7, 6, 5, 4]
    assert sorted(loads(sizes, difference(sizes, 2), 2)) == [14, 16]


def test_differencing_is_close_to_the_best_partition():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randrange(1, 100) for _ in range(8)]
        best = min(max(loads(sizes, chosen, 3)) for chosen in itertools.product(range(3), repeat=8))
        assert max(loads(sizes, difference(sizes, 3), 3)) <= best * 7 / 6


def test_many_sizes_differ_by_little():
    rng = random.Random(4)
    sizes = [rng.randrange(1000, 90_000) for _ in range(4000)]
    sums = loads(sizes, difference(sizes, 24), 24)
    assert max(sums) - min(sums) < 1000
    assert difference([], 24) == []


def sizes_by_shard(rows) -> dict[int, int]:
    sums: dict[int, int] = defaultdict(int)
    for row in rows:
        sums[row["shard"]] += row["size"]
    return sums


def test_report_on_odd_documents(spark):
    rows = odd_documents() + [(100 + i, f"document {i} " * (i % 17), "en", "s", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS shard", "2 AS slot", "3 AS size").repartition(5)
    found = shard_report(docs, new_folder(spark, "shards"), 6).collect()
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, len(t) + ROW_BYTES, zlib.crc32(t)) for i, t in texts)
    shard_of = defaultdict(set)
    slots = defaultdict(list)
    for row in found:
        shard_of[row["text_crc32"], row["size"]].add(row["shard"])
        slots[row["shard"]].append(row["slot"])
    assert all(len(shards) == 1 for shards in shard_of.values())
    assert sorted(slots) == list(range(6)) and all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())


def test_bundled_groups_and_one_group_of_a_third_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr("stocklens.llm.balanced_shards.BUNDLES", 20)
    docs = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('copy ', 20), repeat(cast(id AS string), int(id % 40))) AS text")
    found = shard_report(docs, new_folder(spark, "shards"), 8).collect()
    copies = {row["shard"] for row in found if row["doc_id"] % 3 == 0}
    sums = sizes_by_shard(found)
    others = [size for shard, size in sums.items() if shard not in copies]
    assert len(copies) == 1 and len(others) == 7 and sums[copies.pop()] == 2000 * 108
    assert max(others) - min(others) < 0.01 * max(others)


def test_written_shards_hold_whole_documents(spark):
    rows = [row for row in odd_documents() if row[0] is not None]
    written = write_shards(spark.createDataFrame(rows, SCHEMA), new_folder(spark, "shards"), 3)
    assert Counter(tuple(row["document"]) for row in written.collect()) == Counter(rows)


def test_written_shards_are_read_without_a_shuffle_of_documents(spark, capsys):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('word ', int(id)) AS text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        write_shards(docs, new_folder(spark, "shards"), 3).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = capsys.readouterr().out.split("\n\n")
    shuffles = [step for step in steps if re.match(r"\s*\(\d+\) Exchange\n", step)]
    assert shuffles and not [step for step in shuffles if "document" in step]


def test_no_documents(spark):
    assert shard_report(spark.createDataFrame([], SCHEMA), new_folder(spark, "shards"), 24).count() == 0
