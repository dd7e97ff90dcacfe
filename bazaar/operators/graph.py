"""Connected components in rounds that grow with the logarithm of a component's width.

Edges are rewired until every node hangs off the smallest node of its
component. One round has two steps. First each node's larger neighbours are
linked to its smallest neighbour, then its smaller neighbours and itself
are. Chains fold up in this way about as fast as stars. Minima are hash
aggregates with map-side combining, so a node with a huge number of edges is
reduced per task before any shuffle. Each round is checkpointed to cut the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import shared_folder


def _with_least(edges: DataFrame) -> DataFrame:
    """Add ``least``, the smallest neighbour of node ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def _edges(frame: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Edges ``a, b`` from pairs of columns; rows stay in their partitions."""
    made = F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))
    return frame.select(made)


def _link_larger(edges: DataFrame) -> DataFrame:
    larger = _with_least(_edges(edges, ("a", "b"), ("b", "a"))).where("b > a")
    return larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    return _edges(_with_least(edges), ("a", "least"), ("b", "least")).where("a > b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component_id`` for every node of an edge between two different nodes.

    ``component_id`` is the smallest node that can be reached. Edges may
    repeat and point either way; those with a null end are ignored.
    """
    shared_folder(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while True:
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        edges = _link_smaller(_link_larger(edges)).checkpoint()
    least = edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(least)


def bipartite_components(nodes: DataFrame, links: DataFrame, node: str, value: str) -> DataFrame:
    """``node, component_id`` for nodes that are linked through shared values (say a phone number).

    ``nodes`` holds every node once; ``links`` holds (node, value) pairs. The
    nodes of a value are linked to its smallest node, never to each other.
    """
    least = links.groupBy(value).agg(F.min(node).alias("__least"))
    found = connected_components(links.join(least, value), node, "__least").withColumnRenamed("node", node)
    return nodes.select(node).join(found, node, "left").withColumn(
        "component_id", F.coalesce("component_id", F.col(node))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id")
