"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edge_list`` has two columns of node ids. Each iteration hooks a node's smaller neighbours onto the smallest of
    them, then shortcuts every edge one step towards its root (pointer jumping), until every component is a star. The
    edge count never grows, and no adjacency list is ever collected in one place.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = stored(oriented.filter("node != root").distinct(), "edges")
    while not (nodes := _summarise_nodes(edges)).filter("unsettled").isEmpty():
        parents = nodes.filter("parent IS NOT NULL").select("node", "parent")
        child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("root")
        )
        hooked = edges.join(parents, "node").select(
            child.alias("node"), F.col("parent").alias("root")
        )
        with_grandparents = hooked.join(
            parents.withColumnRenamed("node", "root"), "root", "left"
        )
        edges = stored(
            with_grandparents.select(
                "node", F.coalesce("parent", "root").alias("root")
            ).distinct(),
            "edges",
        )
    return edges


def _summarise_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's smallest lower-id neighbour, and flag nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.unionByName(
        edges.select(F.col("root").alias("node")), allowMissingColumns=True
    )
    unconverged = (F.count("root") > 0) & (F.count("*") > 1)
    return stored(
        endpoints.groupBy("node").agg(
            F.min("root").alias("parent"), unconverged.alias("unsettled")
        ),
        "nodes",
    )
