"""The tree of shared conversation openings: a node for every distinct sequence of first turns.

Conversations are dealt to blocks by the hash of their id. In a block, an
index holds for each place and turn the set of conversations with that turn
there, as the bits of one integer. The tree is walked depth first: the
conversations of a node that go on are intersected with the set of the next
turn of one of them, which gives a child; those left give the next child.
Nodes of all blocks are then merged: a node is named by a hash chained over
its turns, so it has the same name in every block.

A block holds a bounded number of conversations, and it is walked in bands of a
bounded number of turns, so neither a popular opening nor a very long
conversation needs more memory than others.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.staging import stage

#: Conversations in a block on average, and turns of each that are indexed at a time.
BLOCK_CONVERSATIONS, BAND_TURNS = 4096, 32
#: Parents with at least this part of all nodes as children are looked up in a broadcast table.
MANY_CHILDREN = 1 / 10_000

PART_SCHEMA = "node binary, parent binary, depth long, text_bytes long, conversations array<long>, ends array<long>"
ROOT = b"root"


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text``: turns in order of ``turn``, null first, then of role and text.

    A null role or text becomes empty.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "text")


# --- one block ------------------------------------------------------------------


def members(bits: int) -> list[int]:
    """The places of the bits that are set, in ascending order."""
    if bits & (bits - 1) == 0:
        return [bits.bit_length() - 1] if bits else []
    data = np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


class Block:
    """The nodes of one block, band by band."""

    def __init__(self) -> None:
        self._number: dict[int, int] = {}
        self._ids: list[int] = []
        #: Nodes at the end of the last band: conversations, name, parent's name, depth, bytes of the last text.
        self._open: list[tuple] = []

    def walk(self, rows: Iterator[tuple], last_place: int) -> Iterator[tuple]:
        """Nodes up to depth ``last_place``, from ``(conv_id, place, turn, text_bytes)`` of places up to it.

        The first band also tells the block's conversations; a null place
        stands for a conversation alone.
        """
        turn_of: dict[int, dict[int, tuple]] = defaultdict(dict)
        having: dict[int, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        going_on: dict[int, int] = defaultdict(int)
        first_band = not self._ids
        for conversation, place, turn, text_bytes in rows:
            number = self._number.setdefault(conversation, len(self._ids))
            if number == len(self._ids):
                self._ids.append(conversation)
            if place is not None:
                turn_of[place][number] = turn, text_bytes
                having[place][turn] |= 1 << number
                going_on[place] |= 1 << number
        if first_band:
            self._open = [((1 << len(self._ids)) - 1, ROOT, None, 0, 0)]
        nodes, self._open = self._open, []
        while nodes:
            node = bits, name, parent, depth, text_bytes = nodes.pop()
            if depth > last_place:
                self._open.append(node)
                continue
            left = bits & going_on[depth]
            yield name, parent, depth, text_bytes, self._conversations(bits), self._conversations(bits ^ left)
            while left:
                turn, size = turn_of[depth][(left & -left).bit_length() - 1]
                child = left & having[depth][turn]
                left ^= child
                nodes.append((child, hashlib.md5(name + turn).digest(), name, depth + 1, size))

    def _conversations(self, bits: int) -> list[int]:
        return [self._ids[number] for number in members(bits)]


def _walk_blocks(batches: Iterator[pa.RecordBatch], band_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of blocks whose rows follow each other, sorted by band."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []
    held = 0
    for _, of_block in groupby(rows, key=lambda row: row[0]):
        block = Block()
        bands = ((band * band_turns + band_turns - 1, (row[2:] for row in of_band)) for band, of_band in groupby(of_block, key=lambda row: row[1]))
        last = 0
        for last, of_band in bands:
            for node in block.walk(of_band, last):
                found.append(node)
                held += len(node[4]) + 1
                if held > 1 << 17:
                    yield _batch(found)
                    found, held = [], 0
        found.extend(block.walk(iter(()), last + 1))
    if found:
        yield _batch(found)


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    names = ["node", "parent", "depth", "text_bytes", "conversations", "ends"]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*nodes), kinds)], names)


# --- all blocks -----------------------------------------------------------------


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``(node, conv_id)``: ids are hashed as they come, never gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            pairs = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            for node, of_node in groupby(pairs, key=lambda pair: pair[0]):
                text = ",".join(str(conversation) for _, conversation in of_node).encode()
                if node == name:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((name, state.hexdigest()))
                name, state = node, hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": name, "ends_sha256": state.hexdigest()}], DIGESTS)

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``; parents of very many nodes are few, and are broadcast."""
    many = F.col("n_children") >= nodes.count() * MANY_CHILDREN
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), many.alias("many"))
    looked_up = nodes.join(F.broadcast(parents.filter("many").drop("many")), "parent", "left")
    missing = F.col("parent_conv_id").isNull() & F.col("parent").isNotNull()
    others = looked_up.filter(missing).drop("parent_conv_id").join(parents.filter("NOT many").drop("many"), "parent")
    return looked_up.filter(~missing).unionByName(others)


def _subtree_sums(parts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_bytes)`` over each node and all below it.

    A node's own values are given to its smallest conversation, which belongs
    to all nodes above too. So a node's sum is that of its conversations,
    each counted from the node's depth on.
    """
    paths = parts.select("node", "depth", F.explode("conversations").alias("conv_id"))
    leaf = (F.col("n_children") == 0).cast("long").alias("leaf")
    own = nodes.select("node", "conv_id", leaf, ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved"))
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    counted = paths.join(own, ["node", "conv_id"], "left").select(
        "node", F.sum(F.coalesce("leaf", F.lit(0))).over(from_here).alias("leaf"), F.sum(F.coalesce("saved", F.lit(0))).over(from_here).alias("saved")
    )
    return counted.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))


def prefix_trie(turns: DataFrame, block_conversations: int = BLOCK_CONVERSATIONS, band_turns: int = BAND_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0 on.

    ``turns`` has ``conv_id``, ``place`` (0, 1, ... without gaps in each
    conversation), ``role`` and ``text``, as ``number_turns`` gives them. A row
    with a null place stands for a conversation that may have no turns. Rows
    with a null ``conv_id`` are left out; other columns are not used, and
    without rows there are no nodes.

    Returns ``conv_id`` (the smallest of the conversations that start so),
    ``depth``, ``parent_conv_id`` (that of the node one turn shorter),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_bytes`` (text that need not be stored or encoded again from here
    down, because conversations share it) and ``ends_sha256`` (the digest of the ids,
    comma-joined in ascending order, of conversations that end here).
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    keyed = turns.filter("conv_id IS NOT NULL").select("conv_id", "place", turn.alias("turn"), F.octet_length(text).cast("long").alias("text_bytes"))
    keyed = stage(keyed, "conversation-turns")
    blocks = -(-keyed.select("conv_id").distinct().count() // block_conversations)
    block = F.pmod(F.xxhash64("conv_id"), F.lit(max(1, blocks))).alias("block")
    band = F.coalesce(F.floor(F.col("place") / band_turns), F.lit(0)).alias("band")
    dealt = keyed.select(block, band, "*").repartition("block").sortWithinPartitions("block", "band")
    parts = stage(dealt.mapInArrow(lambda batches: _walk_blocks(batches, band_turns), PART_SCHEMA), "conversation-nodes")

    merged = parts.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("text_bytes").alias("text_bytes"),
        F.min(F.array_min("conversations")).alias("conv_id"),
        F.sum(F.size("conversations")).alias("n_convs"),
    )
    children = parts.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = stage(nodes, "merged-conversation-nodes")

    ends = _end_digests(parts.select("node", F.explode("ends").alias("conv_id")))
    no_ends = F.sha2(F.lit(""), 256)
    return (
        _with_parents(nodes)
        .join(_subtree_sums(parts, nodes), "node")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_bytes",
            F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
        )
    )
