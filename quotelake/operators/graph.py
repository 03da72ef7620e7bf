"""Path resolution and connected components in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.workspace import stage

# More joins per pass mean fewer intermediate tables to write.
_JOINS_PER_PASS = 3


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow directed ``node, target`` edges from each node to its terminal node.

    The graph must be acyclic, with at most one outgoing edge per node. Returns
    ``node, target, hops`` for each node that has an outgoing edge. Uses pointer jumping: each path
    is extended by its current target's whole path, so every pass multiplies the distance covered.
    """
    paths = edges.selectExpr("node", "target", "1 AS hops", "true AS is_open")
    while True:
        target_paths = paths.toDF("target", "further", "more_hops", "still_open")
        extended = paths.filter("is_open")
        for _ in range(_JOINS_PER_PASS):
            extended = extended.join(target_paths, "target", "left").selectExpr(
                "node",
                "coalesce(further, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(still_open, false) AS is_open",
            )
        paths = stage(paths.filter("NOT is_open").unionByName(extended))
        if paths.filter("is_open").isEmpty():
            return paths.drop("is_open")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``a, b`` edges to the smallest node in its ``component``.

    The smallest node itself is omitted. Each pass links nodes to their smallest neighbour and
    contracts the resulting trees to their roots, which at least halves the graph every two passes.
    """
    roots_by_pass = []
    edges = stage(_canonicalize_edges(edges))
    while not edges.isEmpty():
        parents = edges.groupBy("a").agg(F.min("b")).toDF("node", "target")
        roots = resolve_terminal_nodes(parents).select(
            "node", F.col("target").alias("component")
        )
        roots_by_pass.append(roots)
        edges = stage(
            _canonicalize_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
        )

    components = (
        roots_by_pass.pop() if roots_by_pass else edges.toDF("node", "component")
    )
    for roots in reversed(roots_by_pass):
        components = stage(
            _relabel(roots, "component", components).unionByName(components)
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    return (
        df.join(components.toDF(column, "_label"), column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )
