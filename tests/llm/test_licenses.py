from __future__ import annotations

import random
from collections import Counter

from hoopmart.llm import queries
from hoopmart.llm.license_templates import LicenseTemplate
from hoopmart.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    count_rows,
    documents,
    generate_words,
    with_broken_utf8,
)


def min_edit_distance(pattern: list[str], block: list[str]) -> int:
    row = [0] * (len(block) + 1)
    for word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, block_word in enumerate(block):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (word != block_word),
                )
            )
    return min(row)


def test_similarity_join_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    patterns = [rng.sample(vocabulary, size) for size in (1, 3, 5, 5, 8, 10, 10)]
    texts = [
        rng.choices(vocabulary, range(1, 31), k=rng.randrange(1, 90)) for _ in range(60)
    ]
    expected = Counter(
        (doc_id, start, template_id, overlap / len(pattern))
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 10)
        for template_id, pattern in enumerate(patterns)
        if 100 * (overlap := len(set(pattern) & set(words[start : start + 20])))
        >= 60 * len(pattern)
    )
    templates = [LicenseTemplate("any", " ".join(pattern)) for pattern in patterns]
    result_df = find_matching_blocks(
        documents(spark, enumerate(map(" ".join, texts))), templates, percent=60
    )
    assert (
        count_rows(result_df, "doc_id", "start", "template", "containment") == expected
    )
    for row in result_df.collect():
        pattern = patterns[row.template]
        assert row.similarity == (
            len(pattern) - min_edit_distance(pattern, row.words)
        ) / len(pattern)


def test_detects_phrases_and_notices_and_handles_edge_cases(spark):
    mit_notice = "Permission is hereby granted, free of\ncharge, to any HUMAN obtaining a copy of this software and\n"
    rows = [
        *EDGE_CASE_TEXTS,
        (1, "CC-BY, cc\nby! All rights... RESERVED"),
        (2, "reserved rights all; by cc; écc by"),
        (
            3,
            " ".join(
                [*generate_words(1, 33), mit_notice, "associated documentation files"]
            ),
        ),
        (4, "Licensed under CC BY-NC 4.0."),
        (5, "word " * 300_000 + "General Public License"),
        (6, "cc by " * 100),
        (7, "Text mit Bild. Licensed under the Apache License."),
        (8, "Licensed under CC BY 4.0 by Acme SA"),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert_no_python_udfs(result_df)
    no_match = (0, None, None, "", "", 0.0)
    assert count_rows(result_df) == {
        **{
            (doc_id, n_words, *no_match): 1
            for doc_id, n_words in ((9001, 0), (9002, 0), (9003, 0), (None, 3), (2, 7))
        },
        (9004, 1, *no_match): 2,
        (1, 7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0): 1,
        (3, 53, 0, None, None, "", "mit", 19 / 20): 1,
        (4, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0): 1,
        (5, 300_003, 1, 300_000, 300_000, "gpl", "gpl", 1.0): 1,
        (6, 200, 100, 0, 198, "cc-by", "cc-by", 1.0): 1,
        (7, 8, 0, None, None, "", "apache", 1.0): 1,
        (8, 9, 1, 2, 2, "cc-by", "cc-by", 1.0): 1,
    }


def test_reads_each_document_once(spark):
    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    docs_df = documents(spark, [(1, "All rights reserved"), (2, "nothing of the kind")])
    result_df = scan_licenses(docs_df.mapInArrow(count_reads, docs_df.schema))
    assert count_rows(result_df, "doc_id", "labels").keys() == {
        (1, "reserved"),
        (2, ""),
    }
    assert rows_read.value == 2


def test_invalid_utf8(spark):
    result_df = scan_licenses(
        with_broken_utf8(documents(spark, [(1, "All rights reserved")]))
    )
    assert count_rows(result_df, "n_words", "labels") == {(4, "reserved"): 1}


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.license_scan(spark, data_dir)
    assert_matches_sql(result_df, "license_phrases", data_dir)
    assert {("apache",), ("mit",)} <= count_rows(result_df, "labels").keys()
