"""Connected components using union-find on bounded edge chunks, with a shuffle between rounds (Thota et al., 2020).

Each task reduces its edge chunks to spanning forests. The roots of trees that share a node form the next, smaller
graph, until no node belongs to two trees. A chunk emits each node once regardless of its degree, so high-degree nodes
do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmart.llm import arrays
from hoopmart.llm.corpus import Workspace
from hoopmart.operators.frames import aggregate, join_skewed

# Number of edges a task holds in memory at a time (16 MB).
CHUNK_LINKS = 1_000_000


def label_connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` in the edge list (``src``, ``dst``) with a ``label`` unique to its connected component.

    Self-loops and edges with a null endpoint are ignored. Duplicate edges are allowed.
    """
    levels = []
    for iteration in count():
        build_forests = partial(
            _build_spanning_forests, chunk_links=CHUNK_LINKS, seed=iteration
        )
        members = (
            links.filter("src <> dst")
            .select("src", "dst")
            .mapInArrow(build_forests, "node bigint, root bigint")
        )
        roots = aggregate(
            members, ["node"], "collect_set(root) AS roots", "min(root) AS label"
        )
        roots, metrics = workspace.stage_measured(
            roots, shared="count_if(size(roots) > 1)"
        )
        levels.append(roots.select("node", "label"))
        if not metrics["shared"]:
            break
        links = roots.selectExpr("explode(roots) AS src", "label AS dst")

    labels = levels.pop()
    for level in reversed(levels):
        next_labels = labels.selectExpr("node AS label", "label AS later_label")
        labels = level.join(next_labels, "label", "left").selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    return workspace.stage(labels) if levels else labels


def find_min_reachable_nodes(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` in the edge list (``src``, ``dst``) with its smallest reachable node as ``component``."""
    labels = label_connected_components(links, workspace)
    min_nodes = aggregate(labels, ["label"], "min(node) AS component")
    return join_skewed(labels, min_nodes, "label").select("node", "component")


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the given pairs and return the new roots, attaching higher roots to lower ones with path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], chunk_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of each edge chunk with the root of their spanning tree.

    The root is the node with the lowest hash. If roots were chosen by id, a path of increasing ids would shrink by only
    one node per iteration.
    """
    for links in _chunk_batches(batches, chunk_links):
        endpoints = np.concatenate(
            [links["src"].to_numpy(), links["dst"].to_numpy()], dtype=np.int64
        )
        hashes = arrays.mix64(
            endpoints.view(np.uint64) + arrays.generate_odd_multipliers(1, seed)
        )
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    union_roots(np.arange(len(nodes)), *ranks.reshape(2, -1))
                ],
            }
        )


def _chunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        full_chunks_end = len(table) - len(table) % rows
        yield from (
            table.slice(start, rows) for start in range(0, full_chunks_end, rows)
        )
        remainder = table.slice(full_chunks_end).to_batches()
    if any(map(len, remainder)):
        yield pa.Table.from_batches(remainder)
