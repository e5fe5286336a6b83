"""Product quantisation in exact integer arithmetic: each subvector is encoded as the index of a codebook centroid.

Codebooks are fitted on all vectors with k-means. Each subvector's distances to fixed pivots are computed once and
staged with it. Each iteration recomputes only the centroid-to-pivot distances, and the resulting bounds order and prune
the nearest-centroid search (see ``laesa``). Tasks emit partial sums per centroid, so no vector is ever shuffled, and
since those sums are integers the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm import arrays
from hoopmart.llm.corpus import Workspace, persist_result
from hoopmart.llm.laesa import (
    NearestNeighbors,
    PivotIndex,
    choose_pivots,
    compute_pivot_distances,
)
from hoopmart.operators.frames import aggregate, join_skewed

# A centroid index is stored as one byte. This also caps the data collected and sent to tasks at 256 vectors.
MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) and ``pivots``, shaped (subspace, index, dimension), in units of 1 / ``scale``."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the digest of all centroid components, formatted as comma-separated decimal numbers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_pivots(self, points: pa.Array) -> pa.Array:
        """Compute the distances from each vector's subvectors to their pivots."""
        distances = np.hstack(
            [
                compute_pivot_distances(*pair)
                for pair in zip(self._by_part(points), self.pivots)
            ]
        )
        return arrays.to_list_array(
            distances.ravel(), np.full(len(distances), distances.shape[1])
        )

    def assign(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, NearestNeighbors]]:
        """Yield the batch's subvectors and their nearest centroids for each subspace."""
        subvectors = self._by_part(batch["point"])
        distances = self._by_part(batch["to_pivots"])
        for points, pivot_distances, centroids, pivots in zip(
            subvectors, distances, self.entries, self.pivots
        ):
            yield points, PivotIndex(centroids, pivots).nearest(points, pivot_distances)

    def _by_part(self, vectors: pa.Array) -> np.ndarray:
        return (
            vectors.flatten()
            .to_numpy()
            .reshape(len(vectors), len(self.entries), -1)
            .transpose(1, 0, 2)
        )


@dataclass(frozen=True)
class CompressedVectors:
    """The ``codes`` (``vec_id``, ``label``, ``code``, ``error``, ``evaluations``) and the codebooks they refer to.

    ``code`` has one byte per subvector. ``error`` is the squared reconstruction error of the scaled vector, and
    ``evaluations`` counts the exact distances computed during encoding, after pivot pruning.
    """

    codes: DataFrame
    codebooks: Codebooks

    def with_label_errors(self) -> DataFrame:
        """Add ``label_error``, the total error per label (null on overflow). Null labels form one group."""
        keyed_df = self.codes.selectExpr("*", "struct(label) AS label_key")
        errors = aggregate(keyed_df, ["label_key"], "try_sum(error) AS label_error")
        return join_skewed(keyed_df, errors, "label_key").drop("label_key")

    def decoded(self) -> DataFrame:
        """Return the codes with their reconstructed ``embedding``, including padding."""
        centroids = self.codebooks.entries
        scale = self.codebooks.scale

        def decode(codes: pa.Array) -> pa.Array:
            subspaces = range(len(centroids))
            vectors = (
                code and centroids[subspaces, list(code)].ravel() / scale
                for code in codes.to_pylist()
            )
            return pa.array(vectors, pa.list_(pa.float64()))

        return self.codes.withColumn(
            "embedding", F.arrow_udf(decode, "array<double>")("code")
        )


def compress_vectors(
    embeddings: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    pivots: int = 16,
) -> CompressedVectors:
    """Fit codebooks to the rows of (``vec_id``, ``embedding``, ``label``) and encode each row.

    Each component x is quantised to floor(``scale`` * x), and each vector is split into ``parts`` equal subvectors,
    zero-padded if necessary. Each codebook is initialised from the vectors with the ``entries`` smallest ids. Each
    iteration assigns every subvector to its nearest centroid (the first on a tie) and updates the centroid of each
    non-empty cluster to the floor of the cluster mean.

    Rows whose vector is null or has a null or non-finite component are dropped. A vector cannot be encoded if it is
    empty, differs from the most common length (the shorter on a tie), or is so large that a squared distance could
    overflow 64 bits. Such rows are excluded from the fit and returned with a null code and error. Duplicate rows are
    all counted. Null ids sort last, and equal ids are ordered by vector. With fewer vectors than ``entries`` the
    codebooks are smaller, and empty input gives empty output. Other columns are ignored.
    """
    if min(parts, entries, scale, pivots) < 1 or entries > MAX_ENTRIES or rounds < 0:
        raise ValueError(
            f"sizes must be positive, with at most {MAX_ENTRIES} entries, and rounds must not be negative"
        )
    vectors = embeddings.selectExpr("vec_id", "label", "embedding AS vector")
    vectors = vectors.filter(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    dim = (
        vectors.filter("size(vector) > 0")
        .selectExpr("mode(size(vector), true)")
        .first()[0]
        or parts
    )
    max_magnitude = math.isqrt(np.iinfo(np.int64).max // dim) // 2 - 1
    is_encodable = f"size(vector) = {dim} AND forall(vector, x -> abs(double(x)) * {scale} <= {max_magnitude})"
    point_expr = f"concat(transform(vector, x -> floor(double(x) * {scale})), array_repeat(0L, {-dim % parts}))"
    points = vectors.filter(is_encodable).selectExpr(
        "vec_id", "label", f"{point_expr} AS point"
    )
    default_exprs = (
        "binary(NULL) AS code",
        "bigint(NULL) AS error",
        "0L AS evaluations",
    )
    invalid_df = vectors.filter(f"NOT ({is_encodable})").selectExpr(
        "vec_id", "label", *default_exprs
    )

    codebooks = _init_codebooks(points, parts, entries, scale, pivots)
    if not codebooks.entries.size:
        return CompressedVectors(invalid_df, codebooks)
    with Workspace(embeddings.sparkSession) as workspace:
        points = workspace.stage(
            points.withColumn(
                "to_pivots", F.arrow_udf(codebooks.to_pivots, "array<float>")("point")
            )
        )
        for _ in range(rounds):
            codebooks = _update_centroids(codebooks, points)
        return CompressedVectors(
            persist_result(
                _encode_vectors(codebooks, points, invalid_df).unionByName(invalid_df)
            ),
            codebooks,
        )


def _init_codebooks(
    points: DataFrame, parts: int, entries: int, scale: int, pivots: int
) -> Codebooks:
    seed_rows = (
        points.orderBy(F.asc_nulls_last("vec_id"), "point")
        .limit(entries)
        .select("point")
        .collect()
    )
    if not seed_rows:
        return Codebooks(
            np.empty((parts, 0, 0), np.int64), np.empty((parts, 0, 0), np.int64), scale
        )
    centroids = (
        np.array([row.point for row in seed_rows], np.int64)
        .reshape(len(seed_rows), parts, -1)
        .transpose(1, 0, 2)
    )
    return Codebooks(
        np.ascontiguousarray(centroids),
        np.stack([choose_pivots(codebook, pivots) for codebook in centroids]),
        scale,
    )


def _update_centroids(codebooks: Codebooks, points: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each task's output is bounded by the codebook size, regardless of cluster skew."""
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_subspaces * num_centroids, np.int64)
        sums = np.zeros((num_subspaces * num_centroids, subvector_dim), np.int64)
        for batch in filter(len, batches):
            for subspace, (subvectors, nearest) in enumerate(codebooks.assign(batch)):
                np.add.at(counts, subspace * num_centroids + nearest.index, 1)
                np.add.at(sums, subspace * num_centroids + nearest.index, subvectors)
        used_indices = np.flatnonzero(counts)
        sums_array = arrays.to_list_array(
            sums[used_indices].ravel(), np.full(len(used_indices), subvector_dim)
        )
        yield pa.record_batch(
            {"entry": used_indices, "members": counts[used_indices], "sums": sums_array}
        )

    partial_sums = points.select("point", "to_pivots")
    partial_sums = partial_sums.mapInArrow(
        compute_partial_sums, "entry bigint, members bigint, sums array<bigint>"
    )
    component_totals = aggregate(
        partial_sums.selectExpr(
            "entry", "members", "posexplode(sums) AS (position, total)"
        ),
        [f"entry * {subvector_dim} + position AS cell"],
        "sum(members) AS members",
        "sum(CAST(total AS decimal(28, 0))) AS total",
    )
    means = component_totals.selectExpr(
        "cell", "(total - pmod(total, members)) DIV members AS mean"
    ).toArrow()
    new_centroids = codebooks.entries.copy()
    new_centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=new_centroids)


def _encode_vectors(
    codebooks: Codebooks, points: DataFrame, template_df: DataFrame
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            assignments = [nearest for _, nearest in codebooks.assign(batch)]
            indices = np.stack(
                [nearest.index for nearest in assignments], axis=1
            ).astype(np.uint8)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "label": batch["label"],
                    "code": pa.array(map(bytes, indices), pa.binary()),
                    "error": sum(nearest.squared_distance for nearest in assignments),
                    "evaluations": sum(nearest.evaluations for nearest in assignments),
                }
            )

    return points.mapInArrow(encode, template_df.schema.toNullable())
