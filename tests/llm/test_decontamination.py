from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from hoopmart.llm import decontamination, queries
from hoopmart.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    generate_words,
    with_broken_utf8,
)


def make_benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(texts: list[list[str]], items: list[list[str]]) -> Counter:
    overlaps = Counter()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            starts = [
                (pos, item_pos)
                for pos in range(len(text) - 12)
                for item_pos in range(len(item) - 12)
                if text[pos] == item[item_pos]
                or text[pos + 1] == item[item_pos + 1]
                or text[pos + 2] == item[item_pos + 2]
                if sum(
                    a != b
                    for a, b in zip(
                        text[pos : pos + 13], item[item_pos : item_pos + 13]
                    )
                )
                <= 2
            ]
            if starts:
                covered = {
                    item_pos + offset for _, item_pos in starts for offset in range(13)
                }
                overlaps[
                    doc_id,
                    item_id,
                    min(starts)[0],
                    max(starts)[0] + 12,
                    len(item),
                    len(covered),
                ] += 1
    return overlaps


@pytest.mark.parametrize("rare_seed_uses", [16, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, rare_seed_uses):
    monkeypatch.setattr(decontamination, "_RARE_SEED_USES", rare_seed_uses)
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(1)
    items = [generate_words(1, 13), generate_words(2, 40), generate_words(3, 400)]
    edit_positions = [
        *combinations(range(13), 2),
        *rng.sample(list(combinations(range(13), 3)), 20),
    ]
    texts = [
        ["other" if pos in positions else word for pos, word in enumerate(items[0])]
        for positions in edit_positions
    ]
    for i in range(30):
        noisy_copy = [
            word if rng.random() > i / 100 else "other"
            for word in items[1 + i % 2][rng.randrange(30) :]
        ]
        texts.append(
            [
                *generate_words(100 + i, rng.randrange(200)),
                *noisy_copy,
                *generate_words(200 + i, 5),
            ]
        )
    result_df = find_benchmark_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert count_rows(result_df.select(result_df.columns[:6])) == brute_force_overlaps(
        texts, items
    )


def test_handles_edge_cases_short_items_and_reformatted_text(spark):
    item = " ".join(generate_words(4, 20))
    short_item = " ".join(generate_words(5, 9))
    tiny_item = " ".join(generate_words(6, 7))
    benchmark_df = make_benchmark(
        spark,
        [(1, item), (1, item), (None, short_item), (3, tiny_item), (4, None), (5, "")],
    )
    contaminated_rows = [
        (1, item.replace("ß", "ẞ").upper().replace(" ", ",\n")),
        (2, f"“{item.replace(' ', '—')}”"),
        (None, " ".join([*generate_words(7, 300_000), item])),
        *[(3, f"so {short_item} it is")] * 2,
    ]
    split_item_rows = [
        (5, " ".join(item.split()[:10])),
        (6, " ".join(item.split()[10:])),
    ]
    clean_rows = [
        *EDGE_CASE_TEXTS,
        (1, tiny_item),
        (4, short_item[:-1]),
        *split_item_rows,
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    report_df = build_contamination_report(docs_df, benchmark_df)
    assert count_rows(
        report_df.filter("contaminated"), "doc_id", "coverage"
    ) == Counter((doc_id, 1.0) for doc_id, _ in contaminated_rows)
    assert report_df.count() == len(contaminated_rows + clean_rows)
    expected_modes = {
        (1, "tolerant"): 2,
        (None, "verbatim"): 1,
        **{(item_id, "none"): 1 for item_id in (3, 4, 5)},
    }
    assert (
        count_rows(
            decontamination.get_item_check_modes(benchmark_df), "item_id", "check"
        )
        == expected_modes
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, count_rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        Counter(clean_rows),
    )


def test_shared_prefix_does_not_cause_all_pairs_alignment(spark, monkeypatch):
    def spy_diagonals(*args):
        alignment_counts.append(original_diagonals(*args).count())
        return original_diagonals(*args)

    original_diagonals = decontamination._diagonals
    alignment_counts = []
    monkeypatch.setattr(decontamination, "_diagonals", spy_diagonals)
    # The benchmark items are synthetic.
    prefix = "which of the following statements is true about"
    items = [
        *(
            f"{prefix} {' '.join(generate_words(item_id, 9))}"
            for item_id in range(1_000)
        ),
        f"{prefix} owls",
    ]
    texts = [
        f"{' '.join(generate_words(5_000 + doc_id, 9))} {prefix} {' '.join(generate_words(9_000 + doc_id, 9))}"
        for doc_id in range(2_000)
    ]
    # In the first copy, only the prefix contains seven consecutive unchanged words.
    texts += [
        " ".join([prefix, "x", "y", *generate_words(7, 9)[2:5]]),
        f"so {prefix} owls then",
    ]
    result_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert count_rows(result_df, "doc_id", "item_id").keys() == {
        (2_000, 7),
        (2_001, 1_000),
    }
    # About 90 of the 2 million pairs also share the word after the prefix by chance.
    assert alignment_counts[0] < 100


def test_saturated_bloom_filter_and_invalid_utf8_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr("hoopmart.llm.bloom.MAX_CELLS", 1)
    docs_df = with_broken_utf8(
        documents(
            spark,
            [(doc_id, " ".join(generate_words(doc_id, 300))) for doc_id in range(4)],
        )
    )
    benchmark_df = make_benchmark(spark, [(1, " ".join(generate_words(0, 200)))])
    assert count_rows(drop_contaminated(docs_df, benchmark_df), "doc_id").keys() == {
        (1,),
        (2,),
        (3,),
    }


def test_empty_input(spark):
    rows = [(1, " ".join(generate_words(1, 20)))]
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark(spark, [])).count()
        == 1
    )
    assert (
        build_contamination_report(
            documents(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="misses"):
        SpacedSeeds(masks=("1111111",))


def test_query_flags_all_verbatim_matches_and_few_documents_overall(spark, data_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    doc_rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    verbatim_ids = {
        (row.doc_id,) for row in doc_rows if any(item in row.text for item in items)
    }
    flagged_ids = set(
        count_rows(
            queries.decontamination(spark, data_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(doc_rows)
    )
