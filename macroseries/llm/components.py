"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.operators.saved import Saved


def connected_components(edges_df: DataFrame, inside: str) -> Saved:
    """Find the connected components of undirected edges (``node``, ``parent``).

    Returns each connected node except its component's minimum, with that minimum as ``parent``.

    Each iteration reattaches a node's other edges to its smallest parent, then advances every edge
    to its parent's parent (pointer jumping). Path lengths halve, the edge count never grows, and no
    task collects a node's adjacency list.
    """
    orient_exprs = ("greatest(node, parent) AS node", "least(node, parent) AS parent")
    edges = Saved(
        edges_df.filter("node <> parent").selectExpr(*orient_exprs).distinct(), inside
    )
    while True:
        min_parents = Saved(
            edges.rows.groupBy("node").agg(F.min("parent").alias("least")), inside
        )
        reattached_df = min_parents.join_to(
            edges.rows, ["node"], spread_by="parent"
        ).selectExpr(
            "IF(parent = least, node, least) AS holder",
            "parent AS node",
            "parent <> least AS moved",
        )
        compressed_df = (
            min_parents.join_to(reattached_df, ["node"], "left", spread_by="holder")
            .selectExpr(
                "holder AS node",
                "coalesce(least, node) AS parent",
                "moved OR least IS NOT NULL AS moved",
            )
            .selectExpr(*orient_exprs, "moved")
        )
        grouped_edges = compressed_df.filter("node <> parent").groupBy("node", "parent")
        edges = Saved(
            grouped_edges.agg(F.max("moved").alias("moved")),
            inside,
            moved=F.max("moved"),
        )
        if not edges.totals["moved"]:
            return edges
