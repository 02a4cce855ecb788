"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.hierarchy import traverse_to_roots
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, materialize


def connected_components(edges: DataFrame) -> Materialized:
    """Return `(node, component)` for undirected edges `(a, b)`, labeled by minimum node ID.

    The minimum node itself has no row, so apply the result with `relabel`. Each iteration links
    every node to its smallest neighbor with a lower ID, then contracts the resulting trees into
    their roots. Every two iterations at least halve the node count, regardless of path length.
    """
    remaining_edges = materialize(_distinct_edges(edges))
    if not remaining_edges.rows:
        return remaining_edges.select(F.expr("a AS node"), F.expr("b AS component"))
    labels = roots = _contract_trees(remaining_edges.frame)
    while True:
        contracted_edges = relabel(
            relabel(remaining_edges.frame, "a", roots), "b", roots
        )
        remaining_edges = materialize(_distinct_edges(contracted_edges), staged=True)
        if not remaining_edges.rows:
            return labels
        roots = _contract_trees(remaining_edges.frame)
        relabeled_df = relabel(labels.frame, "component", roots)
        labels = materialize(roots.frame.unionByName(relabeled_df))


def relabel(df: DataFrame, column: str, components: Materialized) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs."""
    labels = components.select(
        F.col("node").alias(column), F.expr("component AS _label")
    )
    labeled_df = lookup_join(df, labels, [column])
    return labeled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_trees(edges: DataFrame) -> Materialized:
    """Label each node that has a lower-ID neighbor with the root of its tree."""
    links = edges.groupBy(F.expr("b AS node")).agg(F.expr("min(a) AS parent"))
    # Roots have no row in `links`, so every path ends as dangling with its root in `ahead`.
    return traverse_to_roots(links).finished.select(
        "node", F.expr("ahead AS component")
    )
