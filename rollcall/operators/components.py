"""Compute the connected components of a graph of any size and diameter.

The graph is contracted until no edges remain: in each iteration, every node merges into the lowest-ranked node among
itself and its neighbours. Odd iterations rank by a freshly seeded hash, which removes a constant fraction of the nodes
on average (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020), so the iteration count
is logarithmic even for a long chain. Even iterations rank by node ID, which collapses a star centred on its minimum
node in one step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import skew_aware_join, with_key_aggregates
from rollcall.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` connected to another with the minimum node ID in its `component`."""
    edges, mappings = _deduplicate_edges(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_merge_targets(edges, len(mappings))))
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    targets = mappings.pop()
    for mapping in reversed(mappings):
        targets = materialize(_relabel_nodes(mapping, "target", targets))
    labelled = with_key_aggregates(
        targets, ["target"], F.min("node").alias("component"), spread_by=["node"]
    )
    return materialize(labelled.select("node", "component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to the `target` it merges into."""

    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(rank_node("a"), rank_node("b")).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, targets: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    mapping = targets.select(
        F.col("node").alias(node_col), F.col("target").alias("moved")
    )
    joined = skew_aware_join(df, mapping, [node_col], spread_by=df.columns)
    return joined.withColumn(node_col, F.coalesce("moved", node_col)).select(
        *df.columns
    )
