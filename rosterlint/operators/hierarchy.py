"""Traverse parent links to any depth, handling dangling references and cycles.

All functions take `(node, parent)` links with unique nodes. Traversal has two phases. First,
leaves are pruned layer by layer while that keeps shrinking a large table, which is enough for a
hierarchy with high fan-out. The remaining core is then resolved by pointer jumping: each pass
extends a node's path with the paths of its ancestors, at least doubling its length. Even a chain
of a million nodes therefore needs at most twenty passes, each with one row per node.

Path columns:
  node         the start node
  last, depth  the last node visited, and the number of links to it
  ahead        the parent of `last`; for a looping path, a node on the cycle
  lowest       the minimum node ID visited
  ending       TOP, DANGLING or LOOPING, or null while unresolved
  cycle        for a looping path, the minimum node ID of the cycle it enters
  joined       the nodes whose paths were appended in the latest pass
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, checkpoint, materialize

TOP = "top"
DANGLING = "dangling"
LOOPING = "looping"

# Pruning stops at this many nodes, or once a layer retains over this fraction of the previous one.
SMALL_CORE = 200_000
_SLOW_SHRINKAGE = 0.6
# Once the paths are broadcast, extra jumps in the same pass need no shuffle or materialization.
_JUMPS_PER_BROADCAST = 3
_PASSES_BETWEEN_STAGES = 4
_UNDECIDED = {"undecided": "ending IS NULL"}


@dataclass(frozen=True)
class HierarchyTraversal:
    """Each node's resolved path toward its root (`finished`), plus intermediate results.

    `layers` holds the initial paths before and after each round of leaf pruning. `passes` holds
    the core's paths before and after each pointer jumping pass.
    """

    finished: Materialized
    layers: Sequence[Materialized]
    passes: Sequence[Materialized]

    def cycle_members(self) -> DataFrame:
        """Return `(node, cycle)` for each node on a cycle.

        All looping paths in the core have the same length, so following them just rotates each
        cycle. Their `ahead` values are therefore exactly the cycle members.
        """
        looping_paths = self.passes[-1].frame.filter(F.col("ending") == LOOPING)
        return looping_paths.selectExpr("ahead AS node", "cycle").distinct()

    def extend_to(self, links: DataFrame) -> DataFrame:
        """Resolve paths for additional nodes whose parents, if they exist, were already traversed."""
        return _extend_paths(_init_paths(links), self.finished)

    def push_up(self, totals: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
        """Roll up per-node `totals` over each traversed node and all of its descendants.

        `agg_exprs` aggregates rows of `totals` into one row with the same columns. A pruned leaf
        propagates its totals to its parent, and a core node to the nodes in its `joined` column.
        Totals propagate repeatedly around a cycle, so they are meaningless for cycle members.
        """
        leaf_totals = []
        for layer, next_layer in pairwise(self.layers):
            parents = layer.select("node", "ahead").broadcast_if_small()
            non_leaves = next_layer.select(
                "node", F.expr("true AS stays")
            ).broadcast_if_small()
            joined_df = checkpoint(
                totals.join(parents, "node").join(non_leaves, "node", "left")
            )
            leaf_totals.append(joined_df.filter("stays IS NULL").drop("ahead", "stays"))
            totals = joined_df.groupBy(F.expr("if(stays, node, ahead) AS node")).agg(
                *agg_exprs
            )
        for paths in self.passes[1:] or self.passes:
            receivers = paths.select(
                "node", F.expr("array_append(joined, node) AS receivers")
            )
            messages = totals.join(receivers.broadcast_if_small(), "node")
            totals = (
                messages.withColumn("node", F.explode("receivers"))
                .groupBy("node")
                .agg(*agg_exprs)
            )
        return reduce(DataFrame.unionByName, leaf_totals, totals)


def traverse_to_roots(links: DataFrame) -> HierarchyTraversal:
    """Extend every path until it reaches a root, a dangling reference or a cycle."""
    layers = _prune_leaf_layers(materialize(_init_paths(links), _UNDECIDED))
    passes = _run_pointer_jumping(layers[-1])
    resolved_paths = passes[-1]
    for layer in reversed(layers[:-1]):
        resolved_paths = materialize(_extend_paths(layer.frame, resolved_paths))
    return HierarchyTraversal(resolved_paths, layers, passes)


def drop_leaves(links: DataFrame, parent_col: str = "parent") -> DataFrame:
    """Keep only the rows of nodes that have at least one child."""
    parents = links.select(F.col(parent_col).alias("node")).distinct()
    return links.join(parents, "node", "left_semi")


def _prune_leaf_layers(paths: Materialized) -> list[Materialized]:
    layers = [paths]
    while layers[-1].rows > SMALL_CORE:
        layers.append(materialize(drop_leaves(layers[-1].frame, "ahead"), _UNDECIDED))
        if layers[-1].rows > layers[-2].rows * _SLOW_SHRINKAGE:
            break
    return layers


def _run_pointer_jumping(core: Materialized) -> list[Materialized]:
    passes = [core]
    while passes[-1].counts["undecided"]:
        known_paths = passes[-1]
        paths = known_paths.frame.withColumn("joined", F.expr("slice(joined, 1, 0)"))
        for _ in range(_JUMPS_PER_BROADCAST if known_paths.fits_in_memory() else 1):
            paths = _extend_paths(paths, known_paths)
        should_stage = len(passes) % _PASSES_BETWEEN_STAGES == 0
        passes.append(materialize(paths, _UNDECIDED, should_stage))
    return passes


def _init_paths(links: DataFrame) -> DataFrame:
    node_type = links.schema["node"].dataType.simpleString()
    return links.selectExpr(
        "node",
        "node AS last",
        "0L AS depth",
        "parent AS ahead",
        "node AS lowest",
        f"if(parent IS NULL, '{TOP}', NULL) AS ending",
        f"CAST(NULL AS {node_type}) AS cycle",
        f"CAST(array() AS array<{node_type}>) AS joined",
    )


def _extend_paths(paths: DataFrame, known_paths: Materialized) -> DataFrame:
    """Extend each path with the known path of its `ahead` node. Terminated paths are unchanged.

    If both segments have the same minimum node, the path has visited that node twice. It has
    therefore completed a cycle, and that node is the cycle's minimum.
    """
    lookup_cols = ("last", "depth", "ahead", "lowest", "ending", "cycle")
    next_paths = known_paths.select(
        F.expr("node AS ahead"),
        *[F.expr(f"{name} AS next_{name}") for name in lookup_cols],
    )
    return lookup_join(paths, next_paths, ["ahead"]).selectExpr(
        "node",
        "coalesce(next_last, last) AS last",
        "depth + coalesce(next_depth + 1, 0) AS depth",
        "if(next_last IS NULL, ahead, next_ahead) AS ahead",
        "least(lowest, next_lowest) AS lowest",
        f"""coalesce(ending, next_ending, CASE
                WHEN next_last IS NULL THEN '{DANGLING}'
                WHEN lowest = next_lowest THEN '{LOOPING}' END) AS ending""",
        "coalesce(cycle, next_cycle, if(lowest = next_lowest, lowest, NULL)) AS cycle",
        "if(next_last IS NULL, joined, array_append(joined, ahead)) AS joined",
    )
