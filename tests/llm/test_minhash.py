from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from hoopmart.llm import minhash, queries
from hoopmart.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    count_rows,
    documents,
    generate_words,
    find_connected_components,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts: list[str]) -> Counter:
    shingle_sets = dict(enumerate(map(shingles, texts)))
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in find_connected_components(shingle_sets, edges).items()
    )


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("hoopmart.llm.components.CHUNK_LINKS", 50)
    rng = random.Random(1)
    base = generate_words(1, 120)
    chain = generate_words(2, 500)
    passage = generate_words(3, 100)
    texts = [
        *(replace_random_words(base, rng.randint(0, 5), rng) for _ in range(120)),
        *(chain[pos : pos + 100] for pos in range(0, 400, 11)),
        *(
            passage + generate_words(100 + suffix_len, suffix_len)
            for suffix_len in range(8, 70)
        ),
        # Pairs sharing 75 and 74 of 100 shingles: exactly at the Jaccard threshold and just below it.
        *(generate_words(4, 104)[:size] for size in (104, 79)),
        *(generate_words(5, 104)[:size] for size in (104, 78)),
        *(
            ["Few", "words"],
            ["few\t\r\nWORDS"],
            ["few", "words", "more"],
            ["É"],
            ["é"],
            [],
            [],
        ),
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    assert count_rows(
        find_near_duplicates(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_finds_edges_between_members_without_pivot_pairs(spark, monkeypatch):
    def stub_pivot_pairs(members_df, config):
        return members_df.selectExpr("node AS src", "node AS dst").filter("false")

    monkeypatch.setattr("hoopmart.llm.minhash._pairs_with_pivots", stub_pivot_pairs)
    rng = random.Random(2)
    texts = [
        " ".join(
            replace_random_words(generate_words(i % 4, 90), rng.randint(1, 3), rng)
        )
        for i in range(40)
    ]
    assert count_rows(
        find_near_duplicates(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_edge_case_rows(spark):
    long_text = " ".join(generate_words(6, 200_000))
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (None, long_text),
            (2, long_text),
            (1, long_text + " end"),
            (9004, "other"),
            (9005, "OTHER"),
        ],
    )
    assert count_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == {
        **{(doc_id, doc_id, True): 1 for doc_id in (1, 9001, 9002, 9003)},
        (None, None, True): 2,
        (9004, 9004, True): 3,
        (9005, 9004, False): 1,
        (2, 1, False): 1,
    }
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_rows(deduped_df, "doc_id") == {
        (None,): 2,
        (9004,): 2,
        **{(doc_id,): 1 for doc_id in (1, 9001, 9002, 9003)},
    }
    assert count_rows(deduped_df.filter("doc_id = 9004"), "text").keys() == {
        ("twice",),
        ("other",),
    }


def test_comparisons_scale_linearly_for_templated_texts(spark, monkeypatch):
    def spy_verify_pairs(pairs_df, *args):
        comparison_counts[-1] += pairs_df.count()
        return original_verify_pairs(pairs_df, *args)

    rng = random.Random(3)
    template = generate_words(7, 200)
    original_verify_pairs = minhash._confirmed
    comparison_counts = []
    monkeypatch.setattr(minhash, "_confirmed", spy_verify_pairs)
    for n_docs in (500, 1_000):
        variants = (
            [
                word + rng.choice("01") * (pos % 10 == 5)
                for pos, word in enumerate(template)
            ]
            for _ in range(n_docs)
        )
        texts = list(map(" ".join, variants))
        comparison_counts.append(0)
        assert count_rows(
            find_near_duplicates(documents(spark, enumerate(texts)))
        ) == brute_force_clusters(texts)
    assert comparison_counts[1] < min(
        2.5 * comparison_counts[0], 40 * 1_000
    ), comparison_counts


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_half_key_collision_rate_is_consistent_with_miss_probability():
    texts = [
        " ".join(generate_words(seed, 104)[:size])
        for seed in range(400)
        for size in (104, 79)
    ]
    batches = MinHash().sketch(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    half_keys = pa.Table.from_batches(batches)["halves"].to_pylist()
    collisions = [
        a == b
        for left, right in zip(half_keys[::2], half_keys[1::2])
        for a, b in zip(left, right)
    ]
    assert abs(sum(collisions) / len(collisions) - 0.75**2) < 0.02
    assert MinHash().miss_probability(0.75) < 2e-5


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.minhash_dedup(spark, data_dir), "shingle_components", data_dir
    )
