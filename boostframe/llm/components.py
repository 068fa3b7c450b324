"""Connected components using joins and aggregations, without loading a whole component into a task or the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from boostframe.llm.shapes import aggregate_for_skew_join
from boostframe.plans.lineage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest ID in the node's component.

    Root nodes are excluded. Each iteration assigns a node its smallest neighbor as parent, redirects the edge to that
    parent to the grandparent, and moves every other edge to the parents of its endpoints. Path lengths halve each
    time, so the number of iterations is logarithmic in the component size.
    """
    src, dst = map(col, edges.columns)
    while True:
        directed_edges = edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        directed_edges = stage(
            directed_edges.filter("node != root").distinct(), "links"
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        parents = aggregate_for_skew_join(
            directed_edges, ["node"], F.min("root").alias("parent")
        )
        edges = directed_edges.join(parents, "node").join(
            parents.toDF("root", "root_parent"), "root", "left"
        )
        src = expr("IF(root = parent, node, parent)")
        dst = coalesce("root_parent", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .count()
        == 0
    )
