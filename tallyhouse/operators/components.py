"""Connected components of nodes linked by shared tokens, directly or transitively.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and the iteration count is logarithmic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.session import materialize


def shared_token_roots(node_tokens: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node connected to it by shared tokens.

    `node_tokens` has the columns `node` and `token`. Nodes sharing a token are linked to the
    smallest of them rather than pairwise, so a token's edge count is linear in its node count.
    """
    roots = node_tokens.groupBy("token").agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    return component_roots(
        lookup(node_tokens, roots.filter("nodes > 1"), "token"), "node", "root"
    )


def component_roots(links: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    endpoints = f"{src_column}, {dst_column}"
    edges = links.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    )
    edges = materialize(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root. Every edge points from a `node` to a smaller `root`."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    roots = _min_roots(edges).withColumnRenamed("node", "root")
    return lookup(edges, roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _min_roots(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, leads_down)"
    )
    nodes = endpoints.groupBy("member").agg(
        F.expr("any(leads_down) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
