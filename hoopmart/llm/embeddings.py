"""Near-duplicate vector detection using exact, tiled cosine similarity along principal axes with early stopping.

Unit vectors are rotated so that their leading coordinates account for most of their norm. A tile's dot products are
then accumulated one slab (group of coordinates) at a time. The remaining coordinates contribute at most the product of
the two suffix norms, so a vector is pruned as soon as it cannot reach the threshold with any other in the tile. Most
tiles stop after the first slab.

Each label's vectors are sorted along the first axis and split into blocks. Each task compares two blocks, and pairs too
far apart on that axis are skipped. The task fits the other axes to its own blocks, so any dimensionality is handled the
same way and no model passes through the driver. It emits link counts and a spanning forest instead of the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.llm.components import label_connected_components, union_roots
from hoopmart.llm.corpus import Workspace, persist_result
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.operators.ordered import number_rows

_MAX_BLOCK_VALUES = 1 << 22
_TILE_ROWS = 256
# Number of leading slabs and maximum axes per slab. A vector's residual forms one final slab.
_LEADING_SLABS, _SLAB_AXES = 3, 128
# Exceeds the rounding error of a cosine. Bounds use this margin; borderline pairs are rechecked on the original vectors.
_FLOAT_TOLERANCE = 1e-9
_GROUP_KEY = ["label", "dimensions"]


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per (``vec_id``, ``embedding``, ``label``) row.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at least the
    threshold. No link is missed. ``component_id`` is the smallest id in the connected component, and that vector is
    marked ``kept``.

    A row has no links if its label or vector is null, or the vector is empty, zero, or has a null or non-finite
    element. Vectors of different dimensions are not compared. Each row counts as a separate vector, so duplicate rows
    are linked to each other. Null ids are ignored when choosing ``component_id``. Other columns are ignored, and an
    empty input returns an empty result.

    By default, block size grows with the square root of the label's vector count, up to 32 MB. Set ``block_rows`` to
    use a fixed size instead.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_usable = """label IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    rows = embeddings.selectExpr("vec_id", "label", "embedding AS vector")
    rows = rows.selectExpr("*", f"coalesce({is_usable}, false) AS is_usable")
    usable = rows.filter("is_usable")
    with Workspace(embeddings.sparkSession) as workspace:
        deduplicated = aggregate(
            usable, ["label", "vector"], "count(*) AS copies", "min(vec_id) AS first_id"
        )
        deduplicated = deduplicated.selectExpr("*", "size(vector) AS dimensions")
        nodes = workspace.stage(
            deduplicated.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        matches = workspace.stage(
            _compare_block_pairs(nodes, threshold, block_rows, workspace)
        )
        link_counts = aggregate(matches, ["node"], "sum(links) AS links")
        labels = label_connected_components(
            matches.selectExpr("node AS src", "root AS dst"), workspace
        )
        members = nodes.join(
            labels.withColumnRenamed("label", "root"), "node", "left"
        ).join(link_counts, "node", "left")
        members = workspace.stage(
            members.withColumn("root", F.coalesce("root", "node"))
        )
        component_ids = aggregate(members, ["root"], "min(first_id) AS component_id")
        linked = usable.join(
            join_skewed(members, component_ids, "root"), ["label", "vector"]
        )
        linked = linked.selectExpr(
            "vec_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "bigint(component_id)",
        )
        unusable = rows.filter("NOT is_usable").selectExpr(
            "vec_id", "0L AS n_links", "bigint(vec_id) AS component_id"
        )
        return persist_result(
            linked.unionByName(unusable).selectExpr(
                "*", "vec_id <=> component_id AS kept"
            )
        )


@dataclass(frozen=True)
class ProjectedVectors:
    """Original vectors, their normalised principal-axis projections in slabs, and the residual norm after each slab."""

    vectors: np.ndarray
    slabs: list[np.ndarray]
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> ProjectedVectors:
        unit_vectors = _l2_normalize(vectors)
        slab_width = math.ceil(vectors.shape[1] / (_LEADING_SLABS + 1))
        axes = _compute_principal_axes(
            unit_vectors,
            min(_LEADING_SLABS * min(slab_width, _SLAB_AXES), *unit_vectors.shape),
        )
        projected = unit_vectors @ axes
        slabs = [
            *np.array_split(projected, min(_LEADING_SLABS, axes.shape[1]), axis=1),
            unit_vectors - projected @ axes.T,
        ]
        sq_norms = np.array(
            [*((slab**2).sum(axis=1) for slab in slabs[1:]), np.zeros(len(vectors))]
        )
        return cls(
            vectors,
            list(map(np.ascontiguousarray, slabs)),
            np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1]),
        )

    def links(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with row < column whose cosine similarity is at least the threshold."""
        dots = np.where(rows[:, None] < columns, 0.0, -np.inf)
        for slab, suffix_norm in zip(self.slabs, self.suffix_norms):
            dots += slab[rows] @ slab[columns].T
            is_candidate = (
                dots + np.outer(suffix_norm[rows], suffix_norm[columns])
                >= threshold - _FLOAT_TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            dots = dots[np.ix_(row_mask, column_mask)]
            if not len(rows):
                break
        row_idx, column_idx = np.nonzero(dots >= threshold - _FLOAT_TOLERANCE)
        is_linked = dots[row_idx, column_idx] >= threshold + _FLOAT_TOLERANCE
        src = rows[row_idx]
        dst = columns[column_idx]
        a = self.vectors[src[~is_linked]]
        b = self.vectors[dst[~is_linked]]
        is_linked[~is_linked] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        ) >= threshold
        return src[is_linked], dst[is_linked]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, _l2_normalize(_to_scaled_matrix(vectors.take(rows)))


def _compute_principal_axes(points: np.ndarray, n_axes: int) -> np.ndarray:
    """Estimate the top orthonormal principal axes by subspace iteration, in descending eigenvalue order."""
    axes = np.random.default_rng(0).normal(size=(points.shape[1], n_axes))
    for _ in range(3):
        axes = np.linalg.qr(points.T @ (points @ axes)).Q
    projected = points @ axes
    return axes @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, ::-1]


def _estimate_leading_axes(nodes: DataFrame) -> DataFrame:
    """Estimate the ``axis`` of maximum variance for each dimensionality as a weighted sum of per-batch axes."""

    def compute_batch_axes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, unit_vectors in _group_by_dimension(batch["vector"]):
                (axis,) = _compute_principal_axes(
                    unit_vectors - unit_vectors.mean(axis=0), 1
                ).T
                weighted_axis = (
                    axis * np.sign(axis[np.abs(axis).argmax()]) * len(unit_vectors)
                )
                yield pa.record_batch({"axis": [weighted_axis]})

    axes = nodes.select("vector").mapInArrow(compute_batch_axes, "axis array<double>")
    coordinates = axes.selectExpr(
        "size(axis) AS dimensions", "posexplode(axis) AS (position, value)"
    )
    sums = aggregate(coordinates, ["dimensions", "position"], "sum(value) AS value")
    return aggregate(
        sums,
        ["dimensions"],
        "sort_array(collect_list(struct(position, value))).value AS axis",
    )


def _compare_block_pairs(
    nodes: DataFrame, threshold: float, block_rows: int | None, workspace: Workspace
) -> DataFrame:
    """For each block pair, return every linked ``node`` with its ``links`` count and local spanning tree ``root``."""

    def project_onto_leading_axis(vectors: pa.Array, axes: pa.Array) -> pa.Array:
        projections = np.empty(len(vectors))
        for rows, unit_vectors in _group_by_dimension(vectors):
            projections[rows] = (
                unit_vectors @ _l2_normalize(_to_scaled_matrix(axes.take(rows[:1])))[0]
            )
        return pa.array(projections)

    def compare_blocks(table: pa.Table) -> pa.Table:
        return _compare_blocks(
            table.sort_by([("block", "ascending"), ("lead", "ascending")]), threshold
        )

    default_rows = f"greatest(least(bigint(32 * sqrt(count(*))), {_MAX_BLOCK_VALUES} DIV dimensions), 1)"
    block_sizes = workspace.stage(
        aggregate(nodes, _GROUP_KEY, f"{block_rows or default_rows} AS block_rows")
    )
    projection = F.arrow_udf(project_onto_leading_axis, "double")(
        "vector", "axis"
    ).alias("lead")
    projections = workspace.stage(
        nodes.join(workspace.stage(_estimate_leading_axes(nodes)), "dimensions").select(
            *_GROUP_KEY, "node", projection
        )
    )
    ranked = number_rows(projections, "rank", ["lead", "node"], _GROUP_KEY).join(
        block_sizes, _GROUP_KEY
    )
    members = workspace.stage(
        ranked.selectExpr(
            *_GROUP_KEY, "node", "lead", "(rank - 1) DIV block_rows AS block"
        )
    )

    blocks = aggregate(
        members, [*_GROUP_KEY, "block"], "min(lead) AS low", "max(lead) AS high"
    )
    radius = literal(math.sqrt(2 - 2 * threshold + 2 * _FLOAT_TOLERANCE))
    upper_blocks = blocks.selectExpr(*_GROUP_KEY, "block AS upper", "low")
    pairs = blocks.selectExpr(*_GROUP_KEY, "block AS lower", "high").join(
        upper_blocks, _GROUP_KEY
    )
    pairs = pairs.filter(f"lower <= upper AND low - high <= {radius}")
    pair_blocks = pairs.selectExpr(
        *_GROUP_KEY,
        "lower",
        "upper",
        "explode(array_distinct(array(lower, upper))) AS block",
    )
    pair_vectors = members.join(nodes.select("node", "vector", "copies"), "node").join(
        pair_blocks, [*_GROUP_KEY, "block"]
    )
    schema = "node bigint, links bigint, root bigint"
    return pair_vectors.groupBy(*_GROUP_KEY, "lower", "upper").applyInArrow(
        compare_blocks, schema
    )


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks, or one block with itself, tile by tile. The rows must be sorted by block."""
    projected = ProjectedVectors.of(_to_scaled_matrix(table["vector"]))
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    lower = np.flatnonzero(blocks == blocks[0])
    upper = np.flatnonzero(blocks == blocks[-1])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows in np.split(lower, range(_TILE_ROWS, len(lower), _TILE_ROWS)):
        for columns in np.split(upper, range(_TILE_ROWS, len(upper), _TILE_ROWS)):
            if rows[0] < columns[-1]:
                src, dst = projected.links(rows, columns, threshold)
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                roots = union_roots(roots, src, dst)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": nodes[roots[is_linked]],
        }
    )
