"""Iterative graph algorithms as joins and aggregates. Staging truncates lineage, so a lost executor costs one step."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate, join_skewed, union_all
from hoopmart.storage.staging import Staging

_MAX_HOPS = 4


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    iterations: int,
    stage_every: int,
    staging: Staging | None = None,
) -> DataFrame:
    """Apply ``step(state, iteration)`` ``iterations`` times. Use ``stage_every=1`` if a step reads its state twice."""
    staging = staging or Staging(state.sparkSession)
    for iteration in range(iterations):
        if iteration and iteration % stage_every == 0:
            state = staging.stage(state)
        state = step(state, iteration)
    return state


def connected_components(edges: DataFrame, staging: Staging | None = None) -> DataFrame:
    """Assign each ``node`` on an edge (``src``, ``dst``) a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest
    hash in its neighbourhood. Each step shrinks the graph by a constant factor on average, regardless of its diameter.
    As the graph gets smaller and cheaper to process, the neighbourhood radius grows, which saves steps. The result
    reads from tables in ``staging``.
    """
    staging = staging or Staging(edges.sparkSession)
    contractions = []
    for step in count():
        canonical_edges = (
            edges.filter("src <> dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )
        edges, stats = staging.stage_measured(canonical_edges, edges="count(*)")
        if not stats["edges"]:
            break
        contraction = staging.stage(
            _label_by_min_hash(edges, seed=step, hops=min(2**step, _MAX_HOPS))
        )
        contractions.append(contraction)
        edges = (
            edges.join(
                contraction.selectExpr("node AS src", "label AS src_label"), "src"
            )
            .join(contraction.selectExpr("node AS dst", "label AS dst_label"), "dst")
            .selectExpr("src_label AS src", "dst_label AS dst")
        )

    labels = edges.selectExpr("src AS node", "dst AS label")
    for contraction in reversed(contractions):
        later_labels = labels.selectExpr("node AS label", "label AS later_label")
        labels = contraction.join(later_labels, "label", "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    return labels


def _label_by_min_hash(edges: DataFrame, seed: int, hops: int) -> DataFrame:
    """Label each node with the lowest-hash node within ``hops`` hops."""
    adjacency = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, via)"
    )
    min_label_expr = f"min_by(label, xxhash64({seed}, label)) AS label"
    labels = aggregate(
        adjacency.selectExpr("node", "via AS label"), ["node"], min_label_expr
    )
    for _ in range(hops - 1):
        labels = aggregate(
            adjacency.join(labels.selectExpr("node AS via", "label"), "via"),
            ["node"],
            min_label_expr,
        )
    return labels


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, staging: Staging
) -> DataFrame:
    """Find the nearest ``source`` (the smallest on a tie) and its distance in ``hops`` for every reachable ``node``.

    Nodes are neighbours if they share a ``clique``. The breadth-first search expands from nodes to cliques and then to
    their members, so it never enumerates the pairs within a clique. Each step reads ``memberships``, so stage it first.
    """
    frontier = sources.selectExpr("node", "0 AS hops", "node AS source")
    levels = []
    for hops in count(1):
        frontier, stats = staging.stage_measured(frontier, nodes="count(*)")
        levels.append(frontier)
        if not stats["nodes"]:
            break
        # Any already visited clique of the frontier has a member in the previous level, so two levels are enough.
        recent_memberships = memberships.join(union_all(levels[-2:]), "node")
        cliques = aggregate(
            recent_memberships,
            ["clique"],
            "min(source) AS source",
            "min(hops) AS entered",
        )
        members = join_skewed(
            memberships, cliques.filter(f"entered = {hops - 1}"), "clique"
        )
        reached_nodes = aggregate(
            members, ["node"], f"{hops} AS hops", "min(source) AS source"
        )
        frontier = reached_nodes.join(frontier, "node", "left_anti")
    return union_all(levels)
