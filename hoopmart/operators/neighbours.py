"""Approximate nearest neighbour search for low-dimensional vectors, with cost linear in the number of points.

Points are sorted along several space-filling curves, each with a different rotation and shift. Every curve is split
into equal-sized blocks, and each block is searched by brute force. Nearby points usually share a block on at least one
curve, and block size stays bounded even when points are dense or identical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate
from hoopmart.operators.ordered import number_rows
from hoopmart.storage.staging import stage

CURVES = 7
BLOCK_POINTS = 512

_BLOCKS_PER_TASK = 2000


def nearest_neighbours(points_df: DataFrame, num_points: int, k: int) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each point, with their ``rank`` and ``distance``.

    Each point has an ``id`` and a standardised ``vector``. Distances are always exact, and the neighbours are exact
    if all points fit in one block.
    """
    num_blocks = max(1, math.ceil(num_points / BLOCK_POINTS))
    indexed_df = points_df.mapInPandas(
        _make_curve_indexer(CURVES),
        "id bigint, vector array<double>, curve int, place binary",
    )
    numbered_df = number_rows(stage(indexed_df), "number", ["place", "id"], ["curve"])
    block_expr = f"curve * {num_blocks}L + (number - 1) * {num_blocks} div {max(num_points, 1)} AS block"
    num_partitions = max(
        points_df.sparkSession.sparkContext.defaultParallelism,
        CURVES * num_blocks // _BLOCKS_PER_TASK,
    )
    pairs_df = (
        numbered_df.selectExpr("id", "vector", block_expr)
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInPandas(
            _make_block_searcher(k), "id bigint, neighbour bigint, distance double"
        )
    )
    # A point has at most k candidates per curve.
    candidates_df = aggregate(
        pairs_df,
        ["id"],
        "sort_array(collect_set(struct(distance, neighbour))) AS candidates",
    )
    nearest_df = candidates_df.selectExpr(
        "id", f"posexplode(slice(candidates, 1, {k})) AS (place, near)"
    )
    return nearest_df.selectExpr(
        "id", "place + 1 AS rank", "near.neighbour", "near.distance"
    )


def _make_curve_indexer(num_curves: int):
    def add_z_order_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compute each point's Z-order key per curve by quantising its coordinates to 32 bits and interleaving them."""
        for batch in batches:
            vectors = np.stack(batch["vector"])
            dimensions = vectors.shape[1]
            for curve in range(num_curves):
                rng = np.random.default_rng(curve)
                rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
                transformed = vectors @ rotation + rng.uniform(-1, 1, dimensions)
                quantised = (
                    (np.arctan(transformed / 3) / np.pi + 0.5) * (2**32 - 1)
                ).astype(">u4")
                bits = np.unpackbits(
                    quantised.view(np.uint8).reshape(len(batch), dimensions, 4), axis=2
                )
                z_order_keys = np.packbits(
                    bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1
                )
                yield batch.assign(curve=curve, place=list(map(bytes, z_order_keys)))

    return add_z_order_keys


def _make_block_searcher(k: int):
    def search_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("id")
        ids = block_pdf["id"].to_numpy()
        vectors = np.stack(block_pdf["vector"])
        num_neighbours = min(k, len(ids) - 1)
        squared_distances = sum(
            np.subtract.outer(coords, coords) ** 2 for coords in vectors.T
        )
        np.fill_diagonal(squared_distances, np.inf)
        nearest_indices = np.argpartition(squared_distances, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        distances = np.sqrt(
            np.take_along_axis(squared_distances, nearest_indices, axis=1)
        )
        return pd.DataFrame(
            {
                "id": ids.repeat(num_neighbours),
                "neighbour": ids[nearest_indices].ravel(),
                "distance": distances.ravel(),
            }
        )

    return search_block
