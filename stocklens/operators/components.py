"""Connected components of a graph given as a table of edges.

Edges are rewritten until every node points straight at the smallest node it
can reach. A round has two steps: each node first hands the smallest
neighbour it knows to its larger neighbours, then to its smaller ones. The
number of rounds grows with the logarithm of the longest path, also on a
chain whose smallest names sit at opposite ends. Minima are aggregated
before they are shuffled, and no node's neighbours are ever gathered in one
row, so a node with very many neighbours costs no more memory than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.session import checkpoint_root


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("smaller")).distinct()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest one around it."""
    both = edges.select(F.col("node").alias("via"), F.col("smaller").alias("node")).unionByName(
        edges.select(F.col("smaller").alias("via"), "node")
    )
    least = both.groupBy("via").agg(F.min("node").alias("least"))
    larger = both.filter(F.col("node") > F.col("via"))
    return _distinct_edges(
        larger.join(least, "via").select("node", F.least("via", "least").alias("smaller"))
    )


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("smaller").alias("least"))
    moved = edges.join(least, "node").select(F.col("smaller").alias("node"), F.col("least").alias("smaller"))
    return _distinct_edges(moved.unionByName(least.select("node", F.col("least").alias("smaller"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "smaller"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` names linked nodes in columns ``a`` and ``b``, in any direction
    and with repeats; edges with a null end and loops are ignored. The result
    holds one row per node that reaches a smaller one, so a node without a
    row is its own component. Each round is stored in the shared checkpoint
    folder, which keeps the lineage short and outlives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    current = _distinct_edges(
        edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
            F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller")
        )
    ).checkpoint()
    before = _fingerprint(current)
    while before[0]:
        current = _among_smaller(_towards_smallest(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("smaller").alias("component"))
