import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopmart.llm import queries
from hoopmart.llm.laesa import PivotIndex, choose_pivots, compute_pivot_distances
from hoopmart.llm.vector_codes import compress_vectors
from tests.llm.corpora import count_rows, table


def make_embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def compute_squared_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def brute_force_quantization(rows, parts=4, entries=256, rounds=4):
    """Return (id, code, error, label error) rows and codebooks, comparing every subvector with every centroid."""
    rows = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(np.array([row[1] for row in rows]), parts, axis=1):
        codebook = subvectors[:entries].copy()
        for _ in range(rounds):
            assignments = compute_squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster in set(assignments):
                codebook[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebooks.append(codebook)
        codes.append(
            compute_squared_distances(subvectors, codebook).argmin(axis=1).tolist()
        )
        errors += compute_squared_distances(subvectors, codebook).min(axis=1)
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    encoded = zip(rows, zip(*codes), errors.tolist())
    return Counter(
        (row[0], bytes(code).hex(), error, error_by_label[row[2]])
        for row, code, error in encoded
    ), np.array(codebooks)


def collect_codes_and_errors(compressed):
    return count_rows(
        compressed.with_label_errors(),
        "vec_id",
        "lower(hex(code))",
        "error",
        "label_error",
    )


@pytest.mark.parametrize("spread", [1, 3, 500, 150_000_000])
@pytest.mark.parametrize("width", [1, 2, 16])
def test_pivot_search_finds_nearest_centroid_and_breaks_ties_by_index(spread, width):
    rng = np.random.default_rng(spread + width)
    points, centroids = (
        rng.integers(-spread, spread + 1, (count, width)) for count in (1_300, 200)
    )
    pivots = choose_pivots(centroids, 5)
    nearest = PivotIndex(centroids, pivots).nearest(
        points, compute_pivot_distances(points, pivots)
    )
    assert (
        nearest.index.tolist()
        == compute_squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert (
        nearest.squared_distance.tolist()
        == compute_squared_distances(points, centroids).min(axis=1).tolist()
    )


def test_rounding_error_far_from_pivots_does_not_prune_nearest_centroid():
    rng = np.random.default_rng(1)
    points, centroids = (
        150_000_000 + rng.integers(0, 40, (count, 2)) for count in (500, 200)
    )
    pivots = np.array([[0, 0], [-150_000_000, 7]])
    nearest = PivotIndex(centroids, pivots).nearest(
        points, compute_pivot_distances(points, pivots)
    )
    assert (
        nearest.index.tolist()
        == compute_squared_distances(points, centroids).argmin(axis=1).tolist()
    )


@pytest.mark.parametrize(
    "centre", [2_044, 2_047, 2_049, 4_100, 47_453_120, 47_453_140, 95_000_000]
)
def test_distances_are_exact_near_float32_and_float64_precision_limits(centre):
    rng = np.random.default_rng(centre)
    points, centroids = (
        centre + rng.integers(-3, 4, (count, 4)) for count in (600, 256)
    )
    pivots = choose_pivots(centroids, 3)
    nearest = PivotIndex(centroids, pivots).nearest(
        points, compute_pivot_distances(points, pivots)
    )
    assert (
        nearest.index.tolist()
        == compute_squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert (
        nearest.squared_distance.tolist()
        == compute_squared_distances(points, centroids).min(axis=1).tolist()
    )


def test_pivot_search_finds_nearest_centroid_for_outliers():
    rng = np.random.default_rng(4)
    points = rng.integers(-(10**6), 10**6, (300, 3))
    centroids = rng.integers(-9, 10, (100, 3))
    pivots = choose_pivots(centroids, 4)
    nearest = PivotIndex(centroids, pivots).nearest(
        points, compute_pivot_distances(points, pivots)
    )
    assert (
        nearest.index.tolist()
        == compute_squared_distances(points, centroids).argmin(axis=1).tolist()
    )


def test_pivot_pruning_skips_most_distance_computations_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(40, 64))[rng.integers(0, 40, 900)]
        + rng.normal(size=(900, 64)) / 30
    )
    rows = [
        (vec_id, vector.tolist(), vec_id % 3) for vec_id, vector in enumerate(vectors)
    ]
    compressed = compress_vectors(make_embeddings(spark, rows))
    assert collect_codes_and_errors(compressed) == brute_force_quantization(rows)[0]
    assert compressed.codes.selectExpr("avg(evaluations)").first()[0] < 4 * 256 / 10

    for row in compressed.decoded().collect():
        scaled = np.floor(1024 * vectors[row.vec_id].astype(np.float32))
        assert ((scaled - 1024 * np.array(row.embedding)) ** 2).sum() == row.error


def test_handles_ties_duplicates_nulls_and_negative_means(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 3, (120, 6)) / 1024 + 1e-5).tolist()
    rows = [
        (None if i % 17 == 0 else i // 2, vector, (None, 1, 2)[i % 3])
        for i, vector in enumerate(vectors)
    ]
    rows += rows[:30] + [(500, vectors[0], 1)] * 60
    invalid_rows = [
        (-1, None, 1),
        *((-2, [0.0] * 5 + [x], 1) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    compressed = compress_vectors(
        make_embeddings(spark, rows + invalid_rows),
        parts=3,
        entries=20,
        rounds=3,
        pivots=4,
    )
    expected, codebooks = brute_force_quantization(rows, parts=3, entries=20, rounds=3)
    assert collect_codes_and_errors(compressed) == expected
    assert compressed.codebooks.entries.tolist() == codebooks.tolist()


def test_pads_small_input_and_returns_null_codes_for_unencodable_vectors(spark):
    rows = [
        (1, [0.5, 0.25, -1.0], 7),
        (2, [1.0, 0.0, 0.0], 7),
        (3, [1.0], 7),
        (4, [], 8),
        (5, [1e30, 0.0, 0.0], 7),
    ]
    compressed = compress_vectors(make_embeddings(spark, rows), parts=2, rounds=1)
    unencoded_rows = [(3, None, None, 0), (4, None, None, None), (5, None, None, 0)]
    assert collect_codes_and_errors(compressed) == Counter(
        [(1, "0000", 0, 0), (2, "0101", 0, 0), *unencoded_rows]
    )
    decoded = {row.vec_id: row.embedding for row in compressed.decoded().collect()}
    assert decoded == {
        1: [0.5, 0.25, -1, 0],
        2: [1, 0, 0, 0],
        3: None,
        4: None,
        5: None,
    }


def test_empty_input_returns_no_rows(spark):
    for rows in ([], [(1, None, 1)]):
        compressed = compress_vectors(make_embeddings(spark, rows))
        assert not collect_codes_and_errors(compressed)
        assert compressed.codebooks.sha256() == hashlib.sha256(b"").hexdigest()
    with pytest.raises(ValueError, match="at most 256"):
        compress_vectors(make_embeddings(spark, []), entries=257)


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    expected, codebooks = brute_force_quantization(rows)
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    assert count_rows(queries.vector_codes(spark, data_dir)) == Counter(
        (*row, digest) for row in expected.elements()
    )
