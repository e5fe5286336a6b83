from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hoopmart.llm import queries
from hoopmart.llm.embeddings import ProjectedVectors, find_embedding_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    count_rows,
    find_connected_components,
    table,
)


def make_embeddings(spark, rows, element_type=pa.float64()):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(element_type),
        label=pa.int32(),
    )


@pytest.mark.parametrize("block_rows", [None, 40])
def test_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 24)) * np.linspace(2, 0.3, 24)
    vectors = centroids[rng.integers(30, size=900)] + rng.normal(
        size=(900, 24)
    ) * rng.uniform(0.05, 0.3, (900, 1))
    vectors[:50] = vectors[50]
    vectors = (vectors * rng.choice([1, 4], (900, 1))).astype(np.float32)
    labels = rng.choice(3, 900, p=[0.7, 0.2, 0.1])
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = find_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    embeddings_df = make_embeddings(
        spark, zip(range(900), vectors.tolist(), labels.tolist()), pa.float32()
    )
    assert count_rows(
        find_embedding_duplicates(embeddings_df, block_rows=block_rows)
    ) == Counter(
        (vec_id, adjacency[vec_id].sum(), root_id, vec_id == root_id)
        for vec_id, root_id in component_ids.items()
    )


@pytest.mark.parametrize("dimensions", [64, 4_096])
def test_tile_without_matches_exits_after_first_dimension_chunk(dimensions):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(512, dimensions)) / dimensions
    # Concentrate the norm in the last dimensions, so an early exit is only possible after rotation.
    vectors[:, -16:] += rng.normal(size=(512, 16))
    vectors[511] = 2 * vectors[3]
    projected = ProjectedVectors.of(vectors)
    row_indices = np.arange(256)
    for col_indices, expected_edges, n_skipped in (
        (np.arange(256, 511), [], 3),
        (np.arange(256, 512), [[3, 511]], 0),
    ):
        chunks = iter(projected.slabs)
        assert (
            np.column_stack(
                replace(projected, slabs=chunks).links(row_indices, col_indices, 0.98)
            ).tolist()
            == expected_edges
        )
        assert len(list(chunks)) == n_skipped


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (200, [1.0, 0.0], None),
            (201, [1.0, 0.0], None),
            (202, [1.0, 0.0], 2),
            (203, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (5, [1.0, 0.0], 1),
            (5, [1.0, 0.0], 1),
            (None, [1e300, 1e298], 1),
            (4, [1e-300, 0.0], 1),
        ],
        *[(7, [1.0] * 5000, 1), (8, [2.0] * 5000, 1)],
    ]
    assert count_rows(find_embedding_duplicates(make_embeddings(spark, rows))) == {
        **{
            (vec_id, 0, vec_id, True): 1
            for vec_id in (*range(100, 112), *range(200, 204))
        },
        **{
            (5, 3, 4, False): 2,
            (None, 3, 4, False): 1,
            (4, 3, 4, True): 1,
            (7, 1, 7, True): 1,
            (8, 1, 7, False): 1,
        },
    }


def test_cosine_similarity_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings(
        spark, [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 1), (3, [4.0, -3.000000001], 1)]
    )
    assert count_rows(
        find_embedding_duplicates(embeddings_df, threshold=0.8), "vec_id", "n_links"
    ).keys() == {(1, 1), (2, 1), (3, 0)}


def test_empty_input(spark):
    assert find_embedding_duplicates(make_embeddings(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.embedding_dedup(spark, data_dir), "cosine_components", data_dir
    )
