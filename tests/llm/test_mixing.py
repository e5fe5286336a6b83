from __future__ import annotations

import random
from collections import Counter

import pytest

from hoopmart.llm import queries
from hoopmart.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    count_rows,
    documents,
    generate_words,
)


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap each source's weighted target at three times its size, redistributing the excess until all targets fit."""
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and scale * weights[s] > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def assert_follows_cyclic_weights(plan: list) -> None:
    sources = sorted(
        {row.source for row in plan}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in sources
    }
    targets = compute_capped_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {
            (row.source_size, round(row.target - target, 6)) for row in source_rows
        } == {(sizes[source], 0)}
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert sum(1 for row in source_rows if row.size and row.taken % row.size) <= 1
    assert all(0 <= row.taken <= 3 * row.size for row in plan)


def sample_sequentially(sorted_rows: list) -> dict:
    """Sample documents in order for up to three epochs, until each source's word budget is exhausted."""
    budgets = {row.source: int(row.target + 0.5) for row in sorted_rows}
    sampled_counts = Counter()
    for row in sorted_rows * 3:
        n_words = min(row.size, budgets[row.source])
        budgets[row.source] -= n_words
        sampled_counts[row.doc_id] += n_words
    return dict(sampled_counts)


def test_each_source_is_sampled_to_its_exact_target(spark):
    rng = random.Random(1)
    doc_counts = {
        "web": 300,
        "Books": 40,
        "code": 3,
        "é": 12,
        None: 25,
        "tiny": 1,
        "": 60,
    }
    rows = [
        (source, " ".join(generate_words(rng.random(), rng.randint(1, 60))))
        for source in Counter(doc_counts).elements()
    ]
    rows += [
        ("blank", None),
        ("blank", " "),
        ("web", ""),
        ("web", "no\u00a0break\x0bhere"),
    ]
    docs_df = documents(
        spark, [(doc_id, text, source) for doc_id, (source, text) in enumerate(rows)]
    )
    weights_df = assign_cyclic_weights(docs_df)
    plan = plan_mix(docs_df, weights_df).collect()
    assert [row.size for row in sorted(plan)] == [
        len((text or "").encode().split()) for _, text in rows
    ]
    assert_follows_cyclic_weights(plan)
    sort_keys = dict(count_rows(docs_df, "doc_id", MixConfig().key).keys())
    assert {row.doc_id: row.taken for row in plan} == sample_sequentially(
        sorted(plan, key=lambda row: sort_keys[row.doc_id])
    )

    mixed_df = mix_sources(
        docs_df.repartition(5).selectExpr("*", "length(text) AS n_chars"), weights_df
    )
    sampled_counts = Counter()
    assert mixed_df.columns == [*docs_df.columns, "n_chars"]
    assert_no_python_udfs(mixed_df)
    for row in mixed_df.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.n_chars == len(row.text)
        sampled_counts[row.doc_id] += len(row.text.encode().split())
    assert sampled_counts == Counter({row.doc_id: row.taken for row in plan})


def test_custom_weights_and_share_with_very_long_text(spark):
    docs_df = documents(
        spark,
        [
            (1, "w " * 300_000, "a"),
            (2, "w " * 50_000, "b"),
            (3, "w " * 50_000, "unlisted"),
        ],
    )
    weights_df = spark.sql(
        "VALUES ('a', 1), ('b', 1), ('b', 2), ('absent', 9), (NULL, NULL) AS t(source, weight)"
    )
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(share=0.5, max_epochs=2))
    word_counts = count_rows(mixed_df, "doc_id", "epoch", "regexp_count(text, 'w')")
    assert word_counts.keys() == {(1, 0, 100_000), (2, 0, 50_000), (2, 1, 50_000)}


def test_edge_case_rows_and_duplicates_at_budget_cutoff(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *[(1, "w " * 10, "a")] * 4])
    assert count_rows(
        plan_mix(docs_df, assign_cyclic_weights(docs_df)), "doc_id", "taken"
    ) == {
        **{(9001, 0): 1, (9002, 0): 1, (9003, 0): 1, (None, 9): 1, (9004, 3): 2},
        (1, 7): 4,
    }


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df)).count() == 0


def test_query_follows_cyclic_weights(spark, data_dir):
    assert_follows_cyclic_weights(queries.source_mix(spark, data_dir).collect())
