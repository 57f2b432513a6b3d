"""Companies grouped by near-identical trends: neighbour components and clusters.

Two companies are neighbours when their whole-percent values differ by at
most one point in every year. Companies with identical values are collapsed
into one node first, so a very common trend (say, all flat funds) is a
single node with a count, and no pairs are formed inside it. Each node looks
up only its 3^k - 1 neighbouring value combinations by equi-join, so the
edge count is bounded by a constant per node and no cross join is needed.
Components of the nodes are found in a number of rounds logarithmic in the
longest chain.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.components import connected_components
from stocklens.plans.shared_trend import TREND_YEARS, company_trends


def _value_cols(years: Sequence[int]) -> list[str]:
    return [f"change_{y}" for y in years]


def trend_nodes(trends: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations: ``node`` (smallest member name) and member count."""
    return trends.groupBy(*value_cols).agg(
        F.min("name").alias("node"), F.count(F.lit(1)).alias("members")
    )


def neighbour_edges(nodes: DataFrame, value_cols: Sequence[str], max_diff: int = 1) -> DataFrame:
    """Directed edges ``(src, dst)`` between distinct neighbouring nodes, both ways."""
    steps = range(-max_diff, max_diff + 1)
    offsets = [o for o in itertools.product(steps, repeat=len(value_cols)) if any(o)]
    shifts = F.explode(
        F.array(*[F.array(*[F.lit(d) for d in o]) for o in offsets])
    ).alias("_shift")
    probes = nodes.select("node", *value_cols, shifts).select(
        F.col("node").alias("src"),
        *[(F.col(c) + F.col("_shift")[i]).alias(c) for i, c in enumerate(value_cols)],
    )
    targets = nodes.select(F.col("node").alias("dst"), *value_cols)
    return probes.join(targets, list(value_cols), "inner").select("src", "dst")


def node_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node id connected to each node."""
    components = connected_components(edges, "src", "dst")
    return nodes.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def trend_neighbour_components(
    prices: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    max_diff: int = 1,
    min_size: int = 2,
) -> DataFrame:
    """One row per company in a component of at least ``min_size`` companies.

    Columns: ``name``, ``component`` (the smallest name in the component) and
    ``component_size`` (its number of companies).
    """
    cols = _value_cols(years)
    trends = company_trends(prices, listings, years).checkpoint()
    nodes = trend_nodes(trends, cols).checkpoint()
    labels = node_components(nodes, neighbour_edges(nodes, cols, max_diff))
    sizes = (
        nodes.join(labels, "node")
        .groupBy("label")
        .agg(F.sum("members").alias("component_size"))
        .filter(F.col("component_size") >= min_size)
    )
    node_of = trends.join(nodes, cols).select("name", "node")
    return (
        node_of.join(labels, "node")
        .join(sizes, "label")
        .select("name", F.col("label").alias("component"), F.col("component_size").cast("bigint"))
    )


def trend_clusters(
    prices: DataFrame,
    listings: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    k: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Cluster companies by their whole-percent yearly change vectors with k-means.

    Uses Spark MLlib's distributed k-means (k-means|| initialisation) on the
    companies that have a value in every year. Columns: ``name``,
    ``cluster``, the value columns, and ``distance`` to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cols = _value_cols(years)
    trends = company_trends(prices, listings, years)
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(
        trends.select("name", *[F.col(c).cast("double").alias(c) for c in cols])
    ).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = features.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    assigned = model.transform(features).join(F.broadcast(centres), "cluster")
    point = vector_to_array("features")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(point, F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select(
        "name",
        F.col("cluster").cast("int").alias("cluster"),
        *[F.col(c).cast("bigint").alias(c) for c in cols],
        distance.alias("distance"),
    )
