"""Connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.ranks import with_group_minimum
from quayside.llm.tables import ScratchSpace


def find_connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges ``a``-``b``.

    Root nodes get no row of their own. Each step reconnects neighbours to the local minimum, which
    never increases the edge count and converges to one star per component, in practice within a
    logarithmic number of iterations. Neighbourhoods are only aggregated to their minimum, never
    collected. The returned DataFrame is backed by ``scratch``.
    """
    oriented = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = scratch.store(oriented.filter("node != root").distinct())
    n_edges = edges.count()
    while not _is_star_forest(edges):
        edges = scratch.store(_large_star(edges), n_edges)
        edges = scratch.store(_small_star(edges), n_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    edges_with_min = with_group_minimum(
        symmetric_edges, "least", "neighbour", group="centre"
    )
    larger_neighbours = edges_with_min.filter("neighbour > centre")
    return larger_neighbours.select("neighbour", F.least("least", "centre")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_minimum(edges, "least", "root", group="node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(source_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()
