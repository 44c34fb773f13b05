"""Connected components."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, min_by, when, xxhash64

from martline.operators.joins import look_up
from martline.workspace import materialized

Join = Callable[..., DataFrame]


def connected_components(edges: DataFrame, broadcast_rows: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for undirected ``edges`` (two columns of integer node IDs).

    Two nodes share a label if and only if a path connects them. Each iteration contracts nearby
    nodes and drops the resulting self-loops, until no edges remain. Merge targets are chosen by a
    hash that is reseeded every iteration, so for any graph a constant fraction of the nodes is
    expected to be eliminated and the iteration count is logarithmic. A high-degree node's edges
    never end up in one task: its target comes from a min aggregate, and its joins are salted.
    Iterations with at most ``broadcast_rows`` nodes broadcast the merge targets instead.
    """
    join = partial(look_up, broadcast_rows=broadcast_rows)
    edges = materialized(_distinct_pairs(edges))
    merges = [_find_merge_targets(edges, join, seed=0)]
    while not (
        edges := materialized(_contract_edges(edges, merges[-1], join))
    ).isEmpty():
        merges.append(_find_merge_targets(edges, join, seed=len(merges)))

    labels = merges.pop()
    for targets in reversed(merges):
        resolved = join(targets, labels.toDF("target", "final"), "target", "left")
        labels = materialized(
            resolved.selectExpr("node", "coalesce(final, target) AS target")
        )
    return labels.toDF("node", "component")


def _distinct_pairs(edges: DataFrame) -> DataFrame:
    node_cols = edges.columns
    return edges.select(
        least(*node_cols).alias("low"), greatest(*node_cols).alias("high")
    ).distinct()


def _find_merge_targets(edges: DataFrame, join: Join, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into.

    The target is the node's lowest-hash neighbour or that neighbour's own lowest-hash neighbour,
    whichever hashes lower. The two-hop lookup contracts a star graph in a single iteration.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = materialized(
        edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
        .groupBy("node")
        .agg(min_by("neighbour", hash_node("neighbour")).alias("near"))
    )
    target = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    two_hop_neighbours = join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    )
    return materialized(two_hop_neighbours.select("node", target.alias("target")))


def _contract_edges(edges: DataFrame, targets: DataFrame, join: Join) -> DataFrame:
    low_remapped = join(edges, targets.toDF("low", "new_low"), "low")
    remapped = join(
        low_remapped, targets.toDF("high", "new_high"), "high", counted=edges
    )
    return _distinct_pairs(
        remapped.select("new_low", "new_high").filter("new_low != new_high")
    )
