"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from shelfmark.llm.workspace import Workspace


def connected_components(work: Workspace, input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration a node keeps only the edge to its parent (its smallest neighbor), shortcuts that edge to its
    grandparent (pointer jumping), and reconnects its other neighbors to the parent. The edge count never grows, paths
    shrink geometrically, and a node's neighbors are only ever aggregated, never collected into a list.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = work.store(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root", "true AS moved"
        )
    )
    while not edges.filter("moved").isEmpty():
        parents = work.store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_ancestors = edges.join(parents, "node").join(
            parents.toDF("root", "grandparent"), "root", "left"
        )
        updated_edges = edges_with_ancestors.select(
            expr("IF(root = parent, node, root)").alias("node"),
            expr("IF(root = parent, coalesce(grandparent, parent), parent)").alias(
                "root"
            ),
            expr("root != parent OR grandparent IS NOT NULL").alias("moved"),
        )
        edges = work.store(
            updated_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
    return edges.drop("moved")
