from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from hoopmart.llm import components
from hoopmart.llm.corpus import Workspace
from tests.llm.corpora import count_rows, find_connected_components, table


class RecordingWorkspace(Workspace):
    def __init__(self, spark):
        super().__init__(spark)
        self.tables = []

    def stage_measured(self, rows, **metric_exprs):
        staged_df, metrics = super().stage_measured(rows, **metric_exprs)
        self.tables.append(staged_df)
        return staged_df, metrics


def links(spark, edges):
    return table(spark, edges, src=pa.int64(), dst=pa.int64())


@pytest.mark.parametrize("chunk_links", [7, 1_000_000])
def test_components_match_reference_label_propagation(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(components, "CHUNK_LINKS", chunk_links)
    rng = random.Random(1)
    edges = [
        *(tuple(rng.sample(range(300), 2)) for _ in range(200)),
        *((hub, leaf) for hub in (1000, 2000) for leaf in range(1001, 1060)),
        *[(-(2**63), 2**63 - 1)] * 2,
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        result_df = components.find_min_reachable_nodes(
            links(spark, [*edges, (5000, 5000), (5001, None)]), workspace
        )
        assert count_rows(result_df) == Counter(expected.items())


def test_shuffled_path_graph_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_LINKS", 200)
    edges = random.Random(2).sample(
        [(node, node + 1) for node in range(20_000)], 20_000
    )
    with RecordingWorkspace(spark) as workspace:
        assert count_rows(
            components.find_min_reachable_nodes(links(spark, edges), workspace),
            "component",
        ) == {(0,): 20_001}
        assert len(workspace.tables) <= 15


def test_hub_node_is_shuffled_once_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_LINKS", 10_000)
    star_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id AS src", "-1L AS dst"
    )
    with RecordingWorkspace(spark) as workspace:
        assert count_rows(
            components.find_min_reachable_nodes(star_df, workspace)
            .groupBy("component")
            .count()
        ) == {(-1, 200_001): 1}
        assert workspace.tables[0].selectExpr("max(size(roots))").first()[0] <= 20
        assert workspace.tables[1].count() <= 20


def test_empty_input(spark):
    with Workspace(spark) as workspace:
        assert (
            components.find_min_reachable_nodes(links(spark, []), workspace).count()
            == 0
        )
