"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. After a rotation, which spreads distances evenly, a vector is split
into blocks of few dimensions. If every block of a pair exceeded its share of
the squared distance, so would the whole; hence each pair to be found is
close in at least one block. Every block is range-joined on its own: vectors
meet in slabs along the block's first axis, candidates are those within the
block's share, and each candidate is verified by its full cosine. A pair that
qualifies in several blocks counts in the first of them only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stocklens.llm.pieces import meet_in_pieces
from stocklens.llm.simhash import join_labels
from stocklens.operators.components import connected_components
from stocklens.operators.staging import stage

BLOCK_DIMENSIONS = 16
#: Vectors of a slab beyond which it is split.
SLAB_LIMIT = 2048
#: Pairs verified at once.
PAIRS_AT_ONCE = 1 << 16
#: Room for rounding: in shares of the squared distance, and in single-precision candidates.
ROUNDING, SINGLE_ROUNDING = 1e-9, 1e-5


@functools.cache
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def blocks(dimensions: int) -> list[slice]:
    """The dimensions of each block; their sizes differ by one at most."""
    count = max(1, dimensions // BLOCK_DIMENSIONS)
    bounds = [dimensions * i // count for i in range(count + 1)]
    return [slice(a, b) for a, b in zip(bounds, bounds[1:])]


def share(block: slice, dimensions: int, least_cosine: float) -> float:
    """A block's part of the largest squared distance, in proportion to its dimensions."""
    return (2 - 2 * least_cosine) * (block.stop - block.start) / dimensions + ROUNDING


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _slabs(least_cosine: float):
    """Adds to each vector the number of its slab in every block."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turned = unit_vectors(own.column("vector")) @ rotation(int(size))
                numbers = [np.floor(turned[:, b.start] / (np.sqrt(share(b, size, least_cosine)) + ROUNDING)) for b in blocks(int(size))]
                slabs = pa.array(list(np.stack(numbers, axis=1).astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*own.columns, slabs], [*own.schema.names, "slabs"])

    return place


def _links(least_cosine: float):
    """Compares the vectors that meet in one slab."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, beyond, piece = (table.column(c).to_numpy() for c in ("node", "copies", "beyond", "piece"))
        number, low, high = (table.column(c)[0].as_py() for c in ("block", "low", "high"))
        units = unit_vectors(table.column("vector").chunk(0))
        turned = units @ rotation(units.shape[1])
        parts = blocks(units.shape[1])
        shares = [share(b, units.shape[1], least_cosine) for b in parts]
        left, right = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
        near = turned[:, parts[number]].astype(np.float32)
        squares = (near * near).sum(axis=1)
        distance = squares[left, None] + squares[right] - 2 * near[left] @ near[right].T
        close = (distance <= shares[number] + SINGLE_ROUNDING) & ~(beyond[left, None] & beyond[right])
        if low == high:
            close &= np.tri(*close.shape, -1, dtype=bool)
        i, j = np.nonzero(close)
        i, j = left[i], right[j]
        labels, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for start in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[start : start + PAIRS_AT_ONCE], j[start : start + PAIRS_AT_ONCE]
            found = (units[a] * units[b]).sum(axis=1) >= least_cosine
            a, b = a[found], b[found]
            apart = (turned[a] - turned[b]) ** 2
            within = np.stack([apart[:, p].sum(axis=1) <= s for p, s in zip(parts, shares)], axis=1)
            first = within.argmax(axis=1) == number
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            labels = join_labels(labels, a, b)
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "other": node[labels[linked]], "links": links[linked]})

    return compare


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels: ``(id, n_links, component_id)``.

    One row per input row. ``n_links`` counts the other rows whose cosine with
    this one is at least ``least_cosine``; ``component_id`` is the smallest id
    reachable by such links, its own included. Rows with a null label or a
    vector without a direction (null, empty, zero, with a null or non-finite
    component) link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once and counted as often as they occur; a null id is
    a component's id only where the component has no other.
    """
    given = rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = F.col("label").isNotNull() & comparable("vector")
    distinct = given.filter(usable).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    schema = distinct.drop("first").schema.add("slabs", ArrayType(IntegerType()))
    placed = distinct.drop("first").mapInArrow(_slabs(least_cosine), schema).select("*", F.posexplode("slabs").alias("block", "slab")).drop("slabs")
    meeting = placed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("step")).select(
        "node", "copies", "vector", "label", F.size("vector").alias("size"), "block", (F.col("slab") - F.col("step")).alias("slab"), (F.col("step") == 1).alias("beyond")
    )
    group = ["label", "size", "block", "slab"]
    met = meet_in_pieces(meeting, group, "node", SLAB_LIMIT)
    found = stage(met.groupBy(*group, "low", "high").applyInArrow(_links(least_cosine), "node long, other long, links long"), "vector-links")

    components = connected_components(found, "node", "other").withColumnRenamed("component", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = distinct.join(components, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(smallest, "root").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = given.filter(usable).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = given.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)
