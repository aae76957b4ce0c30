"""Traversal of parent-child hierarchies of any depth, with cycle handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import component_roots
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.union import union_all
from tallyhouse.session import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every `ancestor` of each `node`, including the node itself, with its `distance`.

    `edges` has one row per node: its id, then its parent's id. A path's `ending` is 'top' for a
    null parent, 'unknown' for a parent missing from `edges`, and 'ring' for a cycle; `is_last`
    marks the final ancestor on the path.

    Uses pointer jumping: each iteration extends every unfinished path with the path of its next
    node. Path lengths double, so the number of iterations is logarithmic in the depth.
    """
    paths = materialize(
        edges.toDF("node", "ahead").selectExpr(
            "node",
            "array(node) AS path",
            "ahead",
            "CASE WHEN ahead IS NULL THEN 'top' WHEN ahead = node THEN 'ring' END AS ending",
        )
    )
    while not paths.filter("ending IS NULL").isEmpty():
        paths = materialize(_double_paths(paths))
    ancestors = paths.select("*", F.posexplode("path").alias("distance", "ancestor"))
    return ancestors.selectExpr(
        "node", "ancestor", "distance", "distance = size(path) - 1 AS is_last", "ending"
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr(
        "node AS ahead", "struct(path, ahead, ending) AS onward"
    )
    extended = lookup(
        paths.filter("ending IS NULL"), next_paths, "ahead", "left"
    ).selectExpr(
        "node",
        "coalesce(array_union(path, onward.path), path) AS path",
        "onward.ahead",
        """CASE WHEN onward IS NULL THEN 'unknown'
                WHEN array_contains(path, onward.ahead) THEN 'ring'
                ELSE onward.ending END AS ending""",
    )
    # Rebalancing keeps the number of partitions from doubling with every union.
    return paths.filter("ending IS NOT NULL").union(extended).hint("rebalance", "node")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum integer measures over each `node` and all its descendants.

    `nodes` has one row per node; every column except `node` and `parent` is summed. Nodes in a
    cycle share the same totals. Each iteration adds a node's running total to the ancestor in
    `ahead` and then doubles the jump distance. This keeps one row per node, and the number of
    iterations is logarithmic in the depth.
    """
    measures = [column for column in nodes.columns if column not in ("node", "parent")]
    # Totals keep accumulating in a cycle until they are discarded; a wide type avoids overflow.
    sums = [F.expr(f"sum(cast({name} AS decimal(38))) AS {name}") for name in measures]
    totals = nodes.withColumnRenamed("parent", "ahead")
    prev_count = None
    # Once the number of distinct jump targets stops shrinking, all remaining ones are in cycles.
    while (target_count := totals.agg(F.count_distinct("ahead")).first()[0]) not in (
        0,
        prev_count,
    ):
        next_hops = totals.selectExpr("node AS ahead", "ahead AS further")
        own_totals = lookup(totals, next_hops, "ahead", "left").withColumn(
            "is_node", F.lit(True)
        )
        propagated = totals.selectExpr("ahead AS node", *measures)
        merged = union_all([own_totals, propagated]).groupBy("node")
        merged = merged.agg(
            F.max("further").alias("ahead"), F.max("is_node").alias("known"), *sums
        )
        totals = materialize(merged.filter("known").drop("known"))
        prev_count = target_count
    if target_count:
        cycle_nodes = totals.selectExpr("ahead AS node").distinct()
        members = nodes.join(cycle_nodes, "node", "left_semi")
        cycles = members.join(
            component_roots(members, "node", "parent"), "node", "left"
        )
        cycles = cycles.withColumn("ring", F.coalesce("root", "node"))
        totals = totals.join(cycle_nodes, "node", "left_anti")
        branches = totals.join(nodes.select("node", "parent"), "node")
        branches = lookup(
            branches, cycles.selectExpr("node AS parent", "ring"), "parent"
        )
        cycle_totals = union_all([cycles, branches]).groupBy("ring").agg(*sums)
        totals = union_all(
            [totals, lookup(cycles.select("node", "ring"), cycle_totals, "ring")]
        )
    return totals.selectExpr(
        "node", *(f"bigint({name}) AS {name}" for name in measures)
    )
